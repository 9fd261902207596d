"""Sets of word shingles as sorted 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

from barlake.llm.worker_memory import hold

WORDS = 5
#: Words a worker remembers before it starts afresh.
REMEMBERED_WORDS = 500_000

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(32)


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = _Hashes()


def remember() -> None:
    """Say that this worker's tasks are about shingles."""
    hold("shingles", _hashes.clear)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes evenly."""
    values = (values ^ (values >> _SHIFT)) * _FACTOR
    return values ^ (values >> _SHIFT)


def all_shingles(text: str | None) -> np.ndarray:
    """The shingles of a whole text in order, as hashes.

    Words are runs of characters other than ASCII white space, with A-Z in lower case.  A
    text of fewer words than a shingle is one shingle; one without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    values = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    size = min(WORDS, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        total = total * _FACTOR + values[k : len(values) - size + 1 + k]
    return mixed(total)


def shingles(text: str | None) -> np.ndarray:
    """The distinct shingles of a whole text, sorted."""
    return np.unique(all_shingles(text))


def shared(one: np.ndarray, other: np.ndarray) -> int:
    """Size of the intersection of two sorted sets, neither of them empty."""
    few, many = (one, other) if len(one) < len(other) else (other, one)
    return int((many[np.minimum(np.searchsorted(many, few), len(many) - 1)] == few).sum())
