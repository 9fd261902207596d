"""How far the wording of sources lies apart, from exact term counts.

Terms are counted in bulk.  The texts of a task are laid end to end; a term of up to eight
bytes becomes one 64-bit number, one of up to sixteen becomes two, and longer ones go to
buckets of similar length as plain bytes.  Numbers are radix-sorted, buckets sorted as
bytes, and equal neighbours counted.

Each language then keeps the terms that enough of its documents use.  Blocks of these terms
are set against all sources of the language, and what the blocks say is added up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm.components import kept

#: A term is kept when this many documents of its language use it.
MIN_DOCUMENTS = 30
#: Terms reported for each source.
TOP_TERMS = 50
#: Added to the count of every kept term.
SMOOTHING = 5
#: Shares are whole numbers of billionths.
SHARES = 1_000_000_000
#: Bytes of text that are counted at once; a longer text is counted by itself.
CHUNK = 8_000_000
#: Counts, one for each source and term, that a block holds.
BLOCK_COUNTS = 1 << 16

_SPACE = 32
#: Letters and all that is not ASCII belong to terms, A-Z in lower case; the rest parts them.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else _SPACE for b in range(256))


def _eight_bytes(text: np.ndarray, at: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The up to eight bytes from each place on as one number, which sorts as the bytes do."""
    numbers = np.ndarray(len(text) - 7, ">u8", text, strides=(1,))[at].astype(np.uint64)
    unused = (64 - 8 * np.clip(size, 1, 8)).astype(np.uint64)
    return numbers >> unused << unused


def _radix_order(numbers: np.ndarray) -> np.ndarray:
    """Stable order of 64-bit numbers, by sixteen bits at a time."""
    order = np.arange(len(numbers))
    for digit in range(4):
        part = (numbers[order] >> np.uint64(16 * digit)).astype(np.uint16)
        if len(part) and (part != part[0]).any():
            order = order[np.argsort(part, kind="stable")]
    return order


def _ordered_buckets(text: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For terms of similar length: their stable order by bytes, and where the term changes."""
    changes = lambda keys: np.concatenate(([True], keys[1:] != keys[:-1]))
    short = np.flatnonzero(sizes <= 8)
    if len(short):
        keys = _eight_bytes(text, starts[short], sizes[short])
        order = _radix_order(keys)
        yield short[order], changes(keys[order])
    middle = np.flatnonzero((sizes > 8) & (sizes <= 16))
    if len(middle):
        first = _eight_bytes(text, starts[middle], sizes[middle])
        second = _eight_bytes(text, starts[middle] + 8, sizes[middle] - 8)
        order = _radix_order(second)
        order = order[_radix_order(first[order])]
        yield middle[order], changes(first[order]) | changes(second[order])
    width = 32
    while width // 2 < sizes.max(initial=0):
        long = np.flatnonzero((sizes > width // 2) & (sizes <= width))
        if len(long):
            places = starts[long, None] + np.arange(width)
            used = np.arange(width) < sizes[long, None]
            keys = np.where(used, text[np.minimum(places, len(text) - 1)], 0).astype(np.uint8).view(f"S{width}").ravel()
            order = np.argsort(keys, kind="stable")
            yield long[order], changes(keys[order])
        width *= 2


def count_terms(texts: list[bytes], groups: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Terms with their group, occurrences and documents; ``groups`` numbers each text's group."""
    by_group = np.argsort(groups, kind="stable")
    ends = np.cumsum([len(texts[k]) + 1 for k in by_group])
    text = np.frombuffer(b" ".join([*(texts[k] for k in by_group), b" " * 16]).translate(_LETTERS), np.uint8)
    inside = np.concatenate(([False], text != _SPACE))
    starts, stops = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
    sizes, document = stops - starts, np.searchsorted(ends, starts, "right")
    found, counts, documents = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for order, fresh in _ordered_buckets(text, starts, sizes):
        owner = document[order]
        group = groups[by_group[owner]]
        fresh[1:] |= group[1:] != group[:-1]
        first = np.flatnonzero(fresh)
        fresh[1:] |= owner[1:] != owner[:-1]
        found.append(order[first])
        counts.append(np.diff(first, append=len(order)))
        documents.append(np.add.reduceat(fresh, first, dtype=np.int64))
    found = np.concatenate(found)
    offsets = np.concatenate(([0], np.cumsum(sizes[found])))
    letters = text[np.repeat(starts[found] - offsets[:-1], sizes[found]) + np.arange(offsets[-1])]
    terms = pa.LargeStringArray.from_buffers(len(found), pa.py_buffer(offsets), pa.py_buffer(letters)).cast(pa.string())
    return terms, groups[by_group[document[found]]], np.concatenate(counts), np.concatenate(documents)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names: dict[tuple[str, str], int] = {}
    texts: list[bytes] = []
    groups: list[int] = []

    def counted() -> pa.RecordBatch:
        terms, group, n, documents = count_terms(texts, np.array(groups, np.int64))
        langs, sources = (pa.array([name[k] for name in names], pa.string()).take(pa.array(group)) for k in (0, 1))
        texts.clear()
        groups.clear()
        return pa.RecordBatch.from_arrays([langs, sources, terms, pa.array(n), pa.array(documents)], ["lang", "source", "term", "n", "documents"])

    size = 0
    for batch in batches:
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"].cast(pa.binary()), strict=True):
            texts.append(text.as_py())
            groups.append(names.setdefault((lang, source), len(names)))
            size += len(texts[-1])
            if size >= CHUNK:
                yield counted()
                size = 0
    if texts:
        yield counted()


def shares(counts: np.ndarray, total: np.ndarray | int, n_terms: int) -> np.ndarray:
    """1 + the smoothed share of each count, in whole :data:`SHARES`, rounded down.

    Divides in three steps of a thousand, so that nothing overflows.
    """
    share, rest, whole = 0, counts + SMOOTHING, total + SMOOTHING * n_terms
    for _ in range(3):
        share, rest = share * 1000 + rest * 1000 // whole, rest * 1000 % whole
    return 1 + share


def _compare(top_terms: int):
    """What one block of a language's terms adds to the report of each of its sources."""

    def compare(terms: pa.Table, groups: pa.Table) -> pa.Table:
        lang, sources, total = groups["lang"][0].as_py(), groups["source"].to_pylist(), groups["total"].to_numpy()
        index = {source: k for k, source in enumerate(sources)}
        names = sorted(set(terms["term"].to_pylist()), key=str.encode)
        place = {name: k for k, name in enumerate(names)}
        counts = np.zeros((len(sources), len(names)), np.int64)
        rows, columns = [index[s] for s in terms["source"].to_pylist()], [place[t] for t in terms["term"].to_pylist()]
        counts[rows, columns] = terms["n"].to_numpy()
        n_terms = groups["n_terms"][0].as_py()
        found: list[tuple] = []
        if n_terms:
            own, all_of_them = shares(counts, total[:, None], n_terms), shares(counts.sum(axis=0), total.sum(), n_terms)
        else:
            own, all_of_them = counts, counts.sum(axis=0)
        for k, source in enumerate(sources):
            apart = np.abs(own - own[k]).sum(axis=1).tolist()
            found += [(source, "pair", other, value) for other, value in zip(sources, apart, strict=True) if other != source]
            above = np.where(counts[k] > 0, own[k] - all_of_them, 0)
            best = np.argsort(-above, kind="stable")[:top_terms]
            found += [(source, "term", names[t], int(above[t])) for t in best if above[t] > 0]
        columns = list(zip(*found, strict=True)) or [()] * 4
        kinds = (pa.string(), pa.string(), pa.string(), pa.int64())
        columns = [pa.array([lang] * len(found), pa.string()), *(pa.array(c, t) for c, t in zip(columns, kinds, strict=True))]
        return pa.Table.from_arrays(columns, ["lang", "source", "part", "item", "value"])

    return compare


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """How each source of a language differs from the others: lang, source, part, item, value, rank.

    ``docs`` needs text, lang and source; nulls count as empty strings, and every row is a
    document, repeated ones too.  Only terms in at least ``min_documents`` documents of the
    language are compared, by their smoothed shares.  In part ``pair`` item is another
    source and value the sum of all differences.  In part ``term`` item is a term that the
    source uses more than its language does and value by how much; the ``top_terms`` first
    are kept.  Sources without terms are compared too.  An empty table gives no rows.
    """
    rows = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counted = rows.mapInArrow(_count, "lang string, source string, term string, n long, documents long")
    # Dealt out once, by language and term: the sums below need no further shuffle.
    counted = counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    using = F.sum("documents").over(Window.partitionBy("lang", "term"))
    terms = kept(counted.withColumn("documents", using).where(F.col("documents") >= min_documents).drop("documents"))

    groups = rows.select("lang", "source").distinct()
    groups = groups.join(terms.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
    groups = groups.join(terms.groupBy("lang").agg(F.count_distinct("term").alias("n_terms")), "lang", "left")
    groups = kept(groups.fillna(0, ["total", "n_terms"]))
    sizes = groups.groupBy("lang").agg(F.count("*").alias("sources"), F.max("n_terms").alias("n_terms"))
    blocks = sizes.agg(F.max(F.ceil(F.col("sources") * F.col("n_terms") / BLOCK_COUNTS))).first()[0] or 1

    terms = terms.withColumn("block", F.pmod(F.xxhash64("term"), F.lit(blocks)))
    groups = groups.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    found = terms.groupBy("lang", "block").cogroup(groups.groupBy("lang", "block")).applyInArrow(
        _compare(top_terms), "lang string, source string, part string, item string, value long"
    )
    found = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = found.withColumn("rank", F.row_number().over(order))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top_terms))
