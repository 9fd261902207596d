"""Packing documents into training sequences under several limits at once.

Each task packs the documents it scans, so no text is shuffled.  Whole sequences are cut
from long documents first.  What remains of each document is an item with three sizes:
tokens, segments (one) and tokens that bear loss.  A sequence takes the item whose sizes
have the greatest dot product with the room it has left, until none fits; an item cut to
measure fills the rest.  A sequence that cannot be filled is cut back to a power of two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.tokens import byte_encoder

END_ID = 1
MAX_TOKENS = 2048
MAX_SEGMENTS = 64
#: Items a task weighs against each other; bounds its memory, and all items pass through.
POOL = 512

_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_KINDS = (pa.int64(),) * 6 + (pa.binary(),)
_NAMES = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]

#: A piece that waits for a place: doc_id, the document's ids, first and last position, where loss begins.
Item = tuple[int | None, bytes, int, int, int]


class Packer:
    """Places items into sequences; ``limits`` are tokens, segments and loss-bearing tokens."""

    def __init__(self, limits: tuple[int, int, int], first_sequence: int) -> None:
        self.limits = np.array(limits, float)
        self.sequence = first_sequence
        self.items: list[Item] = []
        self.sizes = np.zeros((2 * POOL, 3))
        self.rows: list[tuple] = []

    def add(self, item: Item) -> None:
        """Take a document: whole sequences are cut off at once, the rest waits in the pool."""
        doc_id, ids, start, stop, loss = item
        most = int(min(self.limits[0], self.limits[2]))
        while stop - start >= most:
            self._emit([(doc_id, ids, start, start + most, loss)])
            start += most
        if start < stop:
            self._wait((doc_id, ids, start, stop, loss))
        while len(self.items) >= POOL:
            self._fill()

    def finish(self) -> None:
        """Place everything that still waits."""
        while self.items:
            self._fill()

    def _wait(self, item: Item) -> None:
        self.sizes[len(self.items)] = item[3] - item[2], 1, max(0, item[3] - max(item[2], item[4]))
        self.items.append(item)

    def _take(self, k: int) -> Item:
        item, last = self.items[k], self.items.pop()
        if k < len(self.items):
            self.items[k] = last
            self.sizes[k] = self.sizes[len(self.items)]
        return item

    def _fill(self) -> None:
        room, chosen = self.limits.copy(), []
        while self.items:
            sizes = self.sizes[: len(self.items)]
            fits = (sizes <= room).all(axis=1)
            if not fits.any():
                break
            k = int(np.where(fits, (sizes / self.limits) @ (room / self.limits), -1.0).argmax())
            room -= sizes[k]
            chosen.append(self._take(k))
        if self.items and room.min() >= 1:
            doc_id, ids, start, stop, loss = self._take(int(self.sizes[: len(self.items), 0].argmax()))
            cut = start + int(min(room[0], room[2], stop - start))
            chosen.append((doc_id, ids, start, cut, loss))
            if cut < stop:
                self._wait((doc_id, ids, cut, stop, loss))
        total = sum(stop - start for _, _, start, stop, _ in chosen)
        spare = total - (1 << (total.bit_length() - 1)) if total < self.limits[0] else 0
        while spare:
            doc_id, ids, start, stop, loss = chosen.pop()
            cut = max(start, stop - spare)
            spare -= stop - cut
            self._wait((doc_id, ids, cut, stop, loss))
            if start < cut:
                chosen.append((doc_id, ids, start, cut, loss))
        self._emit(chosen)

    def _emit(self, chosen: list[Item]) -> None:
        offset = 0
        for doc_id, ids, start, stop, _ in chosen:
            self.rows.append((doc_id, start, stop - start, len(ids) // 4, self.sequence, offset, ids[4 * start : 4 * stop]))
            offset += stop - start
        self.sequence += 1


def pack_documents(
    docs: DataFrame, tokenizer: str, prompt: str | None = None,
    max_tokens: int = MAX_TOKENS, max_segments: int = MAX_SEGMENTS, max_loss_tokens: int | None = None,
) -> DataFrame:
    """One row per piece: doc_id, start, length, doc_tokens, sequence_id, offset and its ids.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null text is
    empty, and each document ends with :data:`END_ID`, so an empty one has one token.
    ``prompt`` names a column whose text goes before ``text`` and bears no loss.  Rows that
    share a doc_id are packed as documents of their own.  ``ids`` are little-endian
    unsigned 32-bit integers.  ``max_tokens`` must be a power of two.
    """
    limits = (max_tokens, max_segments, max_loss_tokens or max_tokens)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = byte_encoder(tokenizer), END_ID.to_bytes(4, "little")
        packer = Packer(limits, TaskContext.get().partitionId() << 36)

        def placed() -> pa.RecordBatch:
            columns = zip(*packer.rows, strict=True) if packer.rows else [[]] * len(_NAMES)
            batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _KINDS, strict=True)], _NAMES)
            packer.rows = []
            return batch

        for batch in batches:
            for doc_id, before, text in zip(batch["doc_id"].to_pylist(), batch["prompt"], batch["text"], strict=True):
                head = encoder.encode(before.as_py())
                ids = head + encoder.encode(text.as_py()) + end
                packer.add((doc_id, ids, 0, len(ids) // 4, len(head) // 4))
                if len(packer.rows) >= 4096:
                    yield placed()
        packer.finish()
        yield placed()

    before = F.col(prompt) if prompt else F.lit(None)
    rows = docs.select(F.col("doc_id").cast("long"), before.cast("string").alias("prompt"), "text")
    return rows.mapInArrow(pack, _SCHEMA)
