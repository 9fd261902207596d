"""Token-id files: whole documents as patched frame-of-reference blocks, in document order.

A file set is a Parquet folder with one row per document.  Its ids are cut into blocks
of :data:`BLOCK` ids.  A block stores its smallest id, every id's distance from it packed
at the width that most distances fit, and a list of exceptions for the rest.
``block_starts`` gives the byte at which each block begins, so one block can be read alone.
Parquet carries the rows so that writing is atomic, splittable and works on any storage.

Block layout, little-endian: base u32, count u16, width u8, exceptions u16, packed
distances, exception positions u16 each, exception distances u32 each.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.llm.tokens import word_encoder

BLOCK = 4096
#: Share of a block's distances that the packed width must hold; the rest are exceptions.
PACKED_SHARE = 0.98
END_ID = 2

_HEADER = struct.Struct("<IHBH")
_FILE_SCHEMA = "doc_id long, part int, part_start long, n_tokens long, block_starts array<int>, blocks binary"


def pack_ids(ids: np.ndarray) -> tuple[bytes, list[int]]:
    """Encode ids (unsigned 32-bit) as blocks; returns the bytes and where each block begins."""
    parts: list[bytes] = []
    starts: list[int] = []
    at = 0
    for i in range(0, len(ids), BLOCK):
        block = ids[i : i + BLOCK]
        base = block.min()
        distance = block - base
        rank = min(len(block) - 1, int(PACKED_SHARE * len(block)))
        width = int(np.partition(distance, rank)[rank]).bit_length()
        odd = np.flatnonzero(distance >> width) if width < 32 else np.empty(0, np.int64)
        if width:
            used = (width + 7) // 8
            octets = distance.astype(">u4").view(np.uint8).reshape(-1, 4)[:, 4 - used :]
            packed = np.packbits(np.unpackbits(octets, axis=1)[:, 8 * used - width :]).tobytes()
        else:
            packed = b""
        row = (
            _HEADER.pack(int(base), len(block), width, len(odd))
            + packed + odd.astype("<u2").tobytes() + distance[odd].astype("<u4").tobytes()
        )
        starts.append(at)
        parts.append(row)
        at += len(row)
    return b"".join(parts), starts


def unpack_block(data: bytes, at: int) -> np.ndarray:
    """Decode the block that begins at byte ``at``."""
    base, count, width, n_odd = _HEADER.unpack_from(data, at)
    at += _HEADER.size
    distance = np.zeros(count, "<u4")
    if width:
        size = (count * width + 7) // 8
        used = (width + 7) // 8
        bits = np.unpackbits(np.frombuffer(data, np.uint8, size, at), count=count * width).reshape(count, width)
        wide = np.zeros((count, 8 * used), np.uint8)
        wide[:, 8 * used - width :] = bits
        octets = np.zeros((count, 4), np.uint8)
        octets[:, 4 - used :] = np.packbits(wide, axis=1)
        distance = octets.view(">u4").ravel().astype("<u4")
        at += size
    odd = np.frombuffer(data, "<u2", n_odd, at)
    distance[odd] = np.frombuffer(data, "<u4", n_odd, at + 2 * n_odd)
    return distance + np.uint32(base)


def write_token_files(docs: DataFrame, path: str, tokenizer: str) -> None:
    """Encode every document's whole text and write the file set at ``path``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null text is
    encoded as empty, every document ends with :data:`END_ID`, and rows lie in ascending
    ``doc_id`` order (null first; rows that share an id lie by their text).
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, at = word_encoder(tokenizer), TaskContext.get().partitionId(), 0
        end = END_ID.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = np.frombuffer(encoder.encode(text.as_py()) + end, "<u4")
                blocks, starts = pack_ids(ids)
                rows.append((doc_id, part, at, len(ids), starts, blocks))
                at += len(ids)
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.binary())
            names = ["doc_id", "part", "part_start", "n_tokens", "block_starts", "blocks"]
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names)

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    ordered.sortWithinPartitions("doc_id", "text").mapInArrow(encode, _FILE_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a file set back: doc_id, start (ids of all documents before it), n_tokens, ids.

    ``ids`` holds the document's ids as little-endian unsigned 32-bit integers.  Only one
    row per written part is gathered to find where each part starts.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [
                b"".join(unpack_block(data, at).tobytes() for at in starts)
                for data, starts in zip(batch["blocks"].to_pylist(), batch["block_starts"].to_pylist(), strict=True)
            ]
            kept = [batch[name] for name in ("doc_id", "part", "part_start", "n_tokens")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(ids, pa.binary())], ["doc_id", "part", "part_start", "n_tokens", "ids"])

    files = spark.read.parquet(path)
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    rows = files.mapInArrow(decode, "doc_id long, part int, part_start long, n_tokens long, ids binary")
    return rows.join(F.broadcast(parts), "part").select("doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids")
