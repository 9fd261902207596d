"""Fast exact encoding of whole texts with a public tokenizer file.

Both tokenizers cut a text at white space before they merge anything, so the ids of a
text are the ids of its words in order.  Words repeat, so each worker keeps a bounded
table from word to ids (as little-endian unsigned 32-bit integers) and only asks the
tokenizers library about words it has not met.  Texts whose white space can merge into
tokens of its own are handed to the library whole.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

from barlake.llm.worker_memory import hold

WORD_FILE = "word_bpe_49k.json"
BYTE_FILE = "byte_bpe_50k.json"

#: Words a worker remembers before it starts afresh; bounds its memory to about 150 MB.
REMEMBERED_WORDS = 600_000

#: White space whose neighbours decide how a byte-level tokenizer cuts it.
_MERGING_SPACE = (
    "  ", "\n\n", " \n", "\n ", *"\t\v\f\r\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000", *map(chr, range(0x2000, 0x200B)),
)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def load_tokenizer(path: str):
    """The tokenizer of a file, read once per worker; Spark runs a task per core, so it uses one thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


#: Plain Latin words, which both tokenizers leave in one piece before merging.
_LATIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
_TAIL = (b",", b".")


def _byte_letters() -> dict[int, int]:
    """The public byte-to-letter rule of byte-level tokenizers: printable Latin-1 stays, the rest counts up from 256."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = [b for b in range(256) if b not in printable]
    return {b: b if b in printable else 256 + rest.index(b) for b in range(256)}


class _Remembered(dict):
    """Ids of a word by its bytes, asking the tokenizer for a word it lacks."""

    def __init__(self, tokenizer, prefix: str = "", lower: bool = False) -> None:
        super().__init__()
        self.tokenizer, self.prefix, self.lower = tokenizer, prefix, lower
        self.merge, self.letters = tokenizer.model.tokenize, _byte_letters()
        self.start = prefix.translate(self.letters)
        self.tails = {tail: encode_whole(tokenizer, tail.decode()) for tail in _TAIL}

    def _merged(self, letters: str) -> bytes:
        return array("I", [token.id for token in self.merge(letters)]).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if word.isalpha():
            ids = self._merged(self.start + (text.lower() if self.lower else text))
        elif _LATIN.fullmatch(text):
            text = self.prefix + (text.lower() if self.lower else text)
            letters = text.encode().decode("latin-1").translate(self.letters)
            ids = self._merged(letters)
        elif word[-1:] in _TAIL and _LATIN.fullmatch(text, 0, len(text) - 1):
            ids = self[word[:-1]] + self.tails[word[-1:]]
        else:
            ids = encode_whole(self.tokenizer, self.prefix + text)
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if len(word) <= 64:
            self[word] = ids
        return ids


def encode_whole(tokenizer, text: str) -> bytes:
    """The ids the tokenizers library gives for a text, as little-endian unsigned 32-bit integers."""
    if not text:
        return b""
    return array("I", tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids).tobytes()


class WordEncoder:
    """Encodes with a tokenizer that drops white space and ends words at it."""

    def __init__(self, path: str) -> None:
        self.words = _Remembered(load_tokenizer(path), lower=True)

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.words.__getitem__, (text or "").encode().split()))


class ByteEncoder:
    """Encodes with a byte-level tokenizer, where a word owns the single space before it."""

    def __init__(self, path: str) -> None:
        self.tokenizer = load_tokenizer(path)
        self.spaced, self.bare = _Remembered(self.tokenizer, " "), _Remembered(self.tokenizer)
        self.newline = encode_whole(self.tokenizer, "\n")

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if text[-1] in " \n" or any(space in text for space in _MERGING_SPACE):
            return encode_whole(self.tokenizer, text)
        parts: list[bytes] = []
        for line in text.encode().split(b"\n"):
            first, *rest = line.split(b" ")
            parts += (self.newline, self.bare[first] if first else b"", *map(self.spaced.__getitem__, rest))
        return b"".join(parts[1:])


_encoders: dict[tuple[type, str], WordEncoder | ByteEncoder] = {}


def _encoder(kind: type, path: str) -> WordEncoder | ByteEncoder:
    hold("tokens", _encoders.clear)
    if (kind, path) not in _encoders:
        _encoders[kind, path] = kind(path)
    return _encoders[kind, path]


def word_encoder(path: str) -> WordEncoder:
    """This worker's word encoder for a file."""
    return _encoder(WordEncoder, path)


def byte_encoder(path: str) -> ByteEncoder:
    """This worker's byte-level encoder for a file."""
    return _encoder(ByteEncoder, path)
