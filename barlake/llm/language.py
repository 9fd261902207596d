"""Language identification with unigram piece models that sum over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary.  A word's
probability is the sum over all ways to cut it into pieces, found by a forward pass; a
text's is the product over its words.  Piece probabilities are learned by counting.
"""

from __future__ import annotations

import math
import re
import uuid
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.worker_memory import hold

PIECE_FILE = "piece_bpe_32k.model"
UNKNOWN = "und"
#: Counts added to every piece of every language.
SMOOTHING = 0.1
#: Words a worker remembers before it starts afresh.
REMEMBERED_WORDS = 150_000
#: Letters of words that are scored together.
LETTERS = 250_000
#: Letters after which probabilities are scaled up again, long before they vanish.
RESCALED = 12
#: Texts whose new words are scored together.
TEXTS = 128

_WORDS = re.compile(r"[^\W\d_]+")
_START = "▁"

#: Learned languages, log share of training documents, and log probabilities by piece.
Model = tuple[list[str], list[float], dict[str, list[float]]]


@lru_cache(maxsize=2)
def _pieces(path: str):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path)


def words_of(text: str | None) -> list[str]:
    """Lower-case runs of letters of the whole text."""
    words = _WORDS.findall(text.lower()) if text else []
    if not words or "".join(words).isalpha():
        return words
    # Signs such as ½ and Ⅷ pass for letters in patterns.
    return ["".join(run) for word in words for letters, run in groupby(word, str.isalpha) if letters]


def learn(docs: DataFrame, vocabulary: str) -> Model:
    """Learn from ``text`` and non-null ``lang`` of ``docs``.

    Tasks count pieces, so what reaches the driver is bounded by vocabulary times languages.
    Without labelled letters the model has no language and everything is :data:`UNKNOWN`.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = _pieces(vocabulary)
        pieces: dict[str, Counter] = defaultdict(Counter)
        words: dict[str, Counter] = defaultdict(Counter)

        def cut(lang: str) -> None:
            for word, n in words[lang].items():
                for piece in processor.encode(word, out_type=str):
                    pieces[lang][piece] += n
            words[lang].clear()

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
                found = words_of(text.as_py())
                if found:
                    pieces[lang][""] += 1
                    words[lang].update(found)
                    if len(words[lang]) > REMEMBERED_WORDS // 4:
                        cut(lang)
        for lang in list(words):
            cut(lang)
        rows = [(lang, piece, n) for lang, counts in pieces.items() for piece, n in counts.items()]
        columns = zip(*rows, strict=True) if rows else [[]] * 3
        kinds = (pa.string(), pa.string(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["lang", "piece", "n"])

    labelled = docs.select("lang", "text").where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counted = labelled.mapInArrow(count, "lang string, piece string, n long").groupBy("lang", "piece").agg(F.sum("n").alias("n"))
    table: dict[str, dict[str, int]] = defaultdict(dict)
    for lang, piece, n in counted.toLocalIterator():
        table[lang][piece] = n
    languages = sorted(table)
    documents = [table[lang].pop("") for lang in languages]
    processor = _pieces(vocabulary)
    known = {processor.id_to_piece(k) for k in range(processor.get_piece_size())}
    known = {p for p in known if p.strip(_START).isalpha() or p == _START}
    totals = [sum(table[lang].values()) + SMOOTHING * (len(known) + 1) for lang in languages]
    scored = {
        piece: [math.log((table[lang].get(piece, 0) + SMOOTHING) / total) for lang, total in zip(languages, totals, strict=True)]
        for piece in known | {""}
    }
    return languages, [math.log(n / sum(documents)) for n in documents], scored


class Scorer:
    """Scores texts with a model, remembering each word's log probabilities."""

    def __init__(self, model: Model) -> None:
        self.languages, self.prior, scored = model
        pieces = {piece: np.exp(logs) for piece, logs in scored.items() if piece}
        nodes = {"": 0}
        for piece in pieces:
            for k in range(1, len(piece) + 1):
                nodes.setdefault(piece[:k], len(nodes))
        steps = sorted((nodes[prefix[:-1]] << 21 | ord(prefix[-1]), node) for prefix, node in nodes.items() if prefix)
        self.steps, self.reached = np.array(steps or [(0, 0)], np.int64).T.copy()
        self.chances = np.zeros((len(nodes), len(self.languages)))
        for piece, chance in pieces.items():
            self.chances[nodes[piece]] = chance
        self.letter = np.exp(scored.get("", []))
        self.longest = max(map(len, pieces), default=1)
        self.index: dict[str, int] = {}
        self.table = np.zeros((1024, len(self.languages)))

    def words(self, words: list[str]) -> np.ndarray:
        """Log probability of each word by language, summed over all its segmentations.

        A letter that is no piece counts as a piece never seen.
        """
        parts = [_START + word for word in words]
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        order, total = np.argsort(sizes, kind="stable"), np.zeros((len(words), len(self.languages)))
        # Words of like length go together, as many as make up so many letters.
        blocks = np.cumsum(sizes[order]) // LETTERS
        for rows in np.split(order, np.flatnonzero(np.diff(blocks)) + 1) if len(order) else []:
            total[rows] = self._forward([parts[k] for k in rows], sizes[rows])
        return total

    def _forward(self, parts: list[str], sizes: np.ndarray) -> np.ndarray:
        """The forward pass, for all parts at once: ways[i] sums over the segmentations of the first i letters.

        A piece reaches only so far, so a ring of rows is enough.  The rows of a part are
        scaled up now and then; what was divided out is kept as a logarithm.
        """
        longest, ring = int(sizes.max()), self.longest + 1
        letters = np.array(parts, f"<U{longest}").view("<u4").reshape(len(parts), longest)
        ways = np.zeros((ring, len(parts), len(self.languages)))
        ways[0] = 1
        logs, found = np.zeros(ways.shape[1:]), np.zeros(ways.shape[1:])
        for i in range(longest):
            rows = np.flatnonzero(sizes > i)
            now = ways[i % ring]
            if i and i % RESCALED == 0:
                scale = now[rows]
                logs[rows] += np.log(scale)
                ways[:, rows] /= scale
            node, all_rows = np.zeros(len(rows), np.int64), rows
            for j in range(i, longest):
                inside = sizes[rows] > j
                rows, node = rows[inside], node[inside]
                step = node << 21 | letters[rows, j].astype(np.int64)
                at = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
                known = self.steps[at] == step
                after = ways[(j + 1) % ring]
                if i == j:
                    alone = ~known | (self.chances[self.reached[at], :1] == 0).ravel()
                    after[rows[alone]] += now[rows[alone]] * self.letter
                rows, node = rows[known], self.reached[at[known]]
                if not len(rows):
                    break
                after[rows] += now[rows] * self.chances[node]
            now[:] = 0
            done = all_rows[sizes[all_rows] == i + 1]
            found[done] = logs[done] + np.log(ways[(i + 1) % ring, done])
        return found

    def _learn(self, words: set[str]) -> None:
        if len(self.index) > REMEMBERED_WORDS:
            self.index.clear()
        fresh = [w for w in words if w not in self.index]
        end = len(self.index) + len(fresh)
        if end > len(self.table):
            self.table = np.concatenate((self.table, np.zeros((end, len(self.languages)))))
        self.table[len(self.index) : end] = self.words(fresh)
        self.index.update(zip(fresh, range(len(self.index), end), strict=True))

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """The likeliest language of each text and its probability among the learned ones."""
        found = [words_of(text) if self.languages else [] for text in texts]
        self._learn({word for words in found for word in words})
        results = []
        for words in found:
            if not words:
                results.append((UNKNOWN, 0.0))
                continue
            rows = np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))
            logs = self.table[rows].sum(axis=0) + self.prior
            best = int(logs.argmax())
            results.append((self.languages[best], float(1 / np.exp(logs - logs[best]).sum())))
        return results


_scorers: dict[str, Scorer] = {}


def _scorer(name: str, model: Broadcast) -> Scorer:
    """This worker's scorer of a model, kept from task to task."""
    hold("language", _scorers.clear)
    if name not in _scorers:
        _scorers.clear()
        _scorers[name] = Scorer(model.value)
    return _scorers[name]


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with lang_pred and score (0 to 1), which replace columns of these names.

    A text that is null or has no letter gets :data:`UNKNOWN` and 0.  Only ``text`` is read.
    Every row is kept, repeated ones get the same result, and an empty table stays empty.
    """
    name, shared = uuid.uuid4().hex, docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = _scorer(name, shared)
        for texts in batches:
            found = [row for i in range(0, len(texts), TEXTS) for row in scorer.predict(texts[i : i + TEXTS].tolist())]
            yield pd.DataFrame(found, columns=["lang_pred", "score"])

    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    found = docs.withColumn("lang_pred", predict("text"))
    return found.select(*kept, F.col("lang_pred.lang_pred").alias("lang_pred"), F.col("lang_pred.score").alias("score"))
