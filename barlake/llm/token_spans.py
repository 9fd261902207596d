"""Token counts of a document's fields and lines from one encoding of the whole document.

Encoding parts on their own gives other tokens than the model will see.  Here the fields
are joined and encoded once, each token keeps the span of text it covers, and the spans
are matched with those of the sections.

A token that crosses a border counts for the section that holds most of it, the earlier
one when they hold equal parts.  So the counts of a document add up to its tokens.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.tokens import byte_encoder, load_tokenizer

_NAMES = ["doc_id", "field", "line", "start", "end", "n_tokens"]
_KINDS = (pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64())


@lru_cache(maxsize=2)
def _id_sizes(path: str) -> np.ndarray:
    """Bytes of text that each id of a byte-level tokenizer covers: one for each letter of its piece."""
    tokenizer = load_tokenizer(path)
    sizes = np.zeros(tokenizer.get_vocab_size(), np.int64)
    for piece, k in tokenizer.get_vocab().items():
        sizes[k] = len(piece)
    return sizes


def attribute_tokens(ends: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Tokens per section; token i covers ends[i-1]..ends[i], section j covers borders[j]..borders[j+1]."""
    starts = np.concatenate(([0], ends[:-1]))
    first = np.searchsorted(borders, starts, "right") - 1
    last = np.searchsorted(borders, ends, "left") - 1
    for i in np.flatnonzero(first < last):
        edges = np.clip(borders[first[i] : last[i] + 2], starts[i], ends[i])
        first[i] += int(np.diff(edges).argmax())
    return np.bincount(first, minlength=len(borders) - 1)


def section_tokens(docs: DataFrame, tokenizer: str, fields: Sequence[str] = ("text",), by_line: bool = True) -> DataFrame:
    """One row per section: doc_id, field, line (from 0), start, end (characters) and n_tokens.

    The fields are joined by newlines, which belong to the section before them, and each
    is one section, or one per line.  Null fields are empty; an empty last line or field
    keeps its row with no tokens.  Rows that share a doc_id are counted one by one.
    """
    fields = list(fields)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sizes = byte_encoder(tokenizer), _id_sizes(tokenizer)
        for batch in batches:
            columns: list[list] = [[] for _ in _NAMES]
            for row, doc_id in enumerate(batch["doc_id"].to_pylist()):
                texts = [batch[f"f{k}"][row].as_py() or "" for k in range(len(fields))]
                parts = [t.split("\n") if by_line else [t] for t in texts]
                keys = [(name, k) for name, part in zip(fields, parts, strict=True) for k in range(len(part))]
                pieces = [piece + "\n" for part in parts for piece in part]
                pieces[-1] = pieces[-1][:-1]
                ids = np.frombuffer(encoder.encode("\n".join(texts)), "<u4")
                borders = np.cumsum([0, *(len(p.encode()) for p in pieces)])
                n = _spread(np.cumsum(sizes[ids]), borders)
                ends = np.cumsum([len(p) for p in pieces])
                for column, values in zip(columns, (
                    [doc_id] * len(keys), [k[0] for k in keys], [k[1] for k in keys],
                    np.concatenate(([0], ends[:-1])).tolist(), ends.tolist(), n.tolist(),
                ), strict=True):
                    column.extend(values)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _KINDS, strict=True)], _NAMES)

    rows = docs.select(F.col("doc_id").cast("long"), *(F.col(f).cast("string").alias(f"f{k}") for k, f in enumerate(fields)))
    return rows.mapInArrow(count, "doc_id long, field string, line int, start long, end long, n_tokens long")


def _spread(ends: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Like :func:`attribute_tokens`, for sections of which some may be empty."""
    sizes = np.diff(borders)
    n = np.zeros(len(sizes), np.int64)
    if len(ends):
        full = np.flatnonzero(sizes)
        n[full] = attribute_tokens(ends, np.append(borders[full], borders[-1]))
    return n
