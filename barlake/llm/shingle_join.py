"""Near-duplicate documents by an exact Jaccard join with a token-group matrix.

Documents with the same shingles are one *set*.  Shingles have a fixed order, common ones
last, and sets that are similar enough share a shingle among the first few of each: its
*prefix*.  Only prefixes are joined.

1. Grouping: a set is compared with the set most of its shared shingles meet first.  Sets
   that are linked form a group, so a family of thousands costs one comparison a member.
2. Matrix: a row for every shingle and group that has it, in the union of its members'
   prefixes.  How many of a set's prefix shingles a foreign group holds bounds its
   overlap with any member; only groups that could hold a partner are opened.  Of two
   groups, the members of the smaller one ask the larger.
3. The pairs that remain are compared by their whole texts.

Every link between sets of different groups is found, so the components are exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm.components import components, kept, sent_if_few
from barlake.llm.shingles import all_shingles, mixed, remember, shared, shingles
from barlake.session import batch_bytes

#: Least intersection in percent of the union.
SIMILARITY = 80
#: Counters for common shingles; the array sent to tasks has a byte for each.
SLOTS = 1 << 22
#: Bytes of the pairs of texts that a worker is given at once.
PAIR_BYTES = 8_000_000


def slots_of(hashes: np.ndarray) -> np.ndarray:
    """The counter of each shingle."""
    return (hashes & np.uint64(SLOTS - 1)).astype(np.int64)


def _common(docs: DataFrame) -> np.ndarray:
    """For each slot the power of two of how often its shingles occur, 0 if they are rare.

    A task reports the slots that stand out among its own; all documents are counted.  The
    order of shingles may be any, so this decides how fast the join is, not what it finds.
    """

    def count(batches):
        remember()
        counts, total = np.zeros(SLOTS, np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                found = slots_of(all_shingles(text.as_py()))
                total += len(found)
                np.add.at(counts, found, 1)
        slots = np.flatnonzero(counts >= 8 + 4 * total / SLOTS)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(counts[slots])], ["slot", "n"])

    found = docs.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    classes = np.zeros(SLOTS, np.uint8)
    for slot, n in found.toLocalIterator():
        classes[slot] = int(n).bit_length()
    return classes


def _needed(size: Column | int, other: Column | int, similarity: int) -> Column:
    """The least intersection of linked sets of these sizes."""
    return F.ceil(similarity * (size + other) / (100 + similarity))


def _rest(size: Column, similarity: int) -> Column:
    """Shingles of a set outside its prefix."""
    return F.ceil(similarity * size / 100) - 1


def _shared_at_least(size: Column, other: Column, similarity: int) -> Column:
    """Prefix shingles that linked sets of these sizes share at least."""
    return _needed(size, other, similarity) - F.greatest(_rest(size, similarity), _rest(other, similarity))


def _shared_with_any(size: Column, low: Column, high: Column, similarity: int) -> Column:
    """Prefix shingles that a set shares at least with a linked one of ``low`` to ``high`` shingles.

    The bound rises up to the set's own size and falls after it, but rounding makes it dip by
    one shortly before ``high``; the sizes looked at are as far as a dip can lie.
    """
    steps = 1 + 100 * (100 + similarity) // similarity**2
    others = [low, *(F.greatest(low, high - k) for k in range(steps))]
    return F.least(*(_shared_at_least(size, other, similarity) for other in others))


def _signatures(docs: DataFrame, common: Broadcast, similarity: int) -> DataFrame:
    """doc_id, n_shingles, a 128-bit fingerprint of the set, and its prefix."""

    def sign(batches):
        remember()
        classes = common.value
        for batch in batches:
            sizes, sums, others, prefixes = [], [], [], []
            for text in batch["text"]:
                found = shingles(text.as_py())
                first = len(found) - -(-similarity * len(found) // 100) + 1 if len(found) else 0
                order = np.lexsort((found, classes[slots_of(found)]))[:first]
                sizes.append(len(found))
                sums.append(found.sum(dtype=np.uint64).astype(np.int64))
                others.append(mixed(found).sum(dtype=np.uint64).astype(np.int64))
                prefixes.append(found[order].view(np.int64))
            columns = [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(sums, pa.int64()), pa.array(others, pa.int64())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(prefixes, pa.list_(pa.int64()))], ["doc_id", "size", "f1", "f2", "prefix"])

    return docs.mapInArrow(sign, "doc_id long, size long, f1 long, f2 long, prefix array<long>")


def _linked(pairs: DataFrame, docs: DataFrame, similarity: int) -> DataFrame:
    """Those pairs (a, b) whose whole texts are similar enough."""

    def compare(batches):
        remember()
        last: tuple = (None, None)
        for batch in batches:
            rows = []
            for k, (b, text, other) in enumerate(zip(batch["b"].to_pylist(), batch["text_a"], batch["text_b"], strict=True)):
                if last[0] != b:
                    last = b, shingles(other.as_py())
                one = shingles(text.as_py())
                both = shared(one, last[1])
                if 100 * both >= similarity * (len(one) + len(last[1]) - both):
                    rows.append(k)
            yield batch.select(["a", "b"]).take(pa.array(rows, pa.int64()))

    pairs = kept(pairs.select("a", "b"))
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = docs.join(sent_if_few(kept(ids)), "doc_id", "left_semi")
    one, other = texts.toDF("a", "text_a"), texts.toDF("b", "text_b")
    both = pairs.join(one, "a").join(other, "b").select("a", "b", "text_a", "text_b")
    with batch_bytes(docs.sparkSession, PAIR_BYTES):
        return kept(both.mapInArrow(compare, "a long, b long"))


def link_documents(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id.

    Two documents are linked when their shingle sets intersect in at least ``similarity``
    percent of their union; component_id is the smallest doc_id reachable by links.  Null
    and wordless texts have no shingles and link with nothing.  Rows that share a doc_id
    count as one document with the links of all of them.  Rows without doc_id keep a null
    component_id.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    common = docs.sparkSession.sparkContext.broadcast(_common(docs))
    signed = kept(_signatures(docs, common, similarity))
    full = signed.where("size > 0 and doc_id is not null")
    sets = full.groupBy("size", "f1", "f2").agg(F.min("doc_id").alias("id"), F.any_value("prefix").alias("prefix"))

    holders = Window.partitionBy("shingle")
    entries = sets.select("id", "size", F.explode("prefix").alias("shingle"))
    entries = entries.withColumn("first", F.min(F.struct("id", "size")).over(holders)).withColumn("last", F.max("id").over(holders))
    entries = kept(entries.where("first.id < last").drop("last"))

    meets = entries.where("id > first.id").groupBy("id", "size", "first").count()
    meets = meets.where(F.col("count") >= _shared_at_least(F.col("size"), F.col("first.size"), similarity))
    leaders = meets.groupBy("id").agg(F.max_by("first.id", "count").alias("leader"))
    near = _linked(leaders.select(F.col("id").alias("a"), F.col("leader").alias("b")), docs, similarity)

    groups = components(near).withColumnRenamed("component_id", "group")
    entries = entries.drop("first").join(groups, "id", "left").withColumn("group", F.coalesce("group", "id"))
    entries = entries.withColumn("least", F.min("group").over(holders)).withColumn("most", F.max("group").over(holders))
    entries = kept(entries.where("least < most").drop("least", "most"))
    # Most groups have one member; the others are few enough to be sent, so no group gathers in a task.
    members = entries.groupBy("group").agg(F.count_distinct("id").alias("members")).where("members > 1")
    entries = entries.join(sent_if_few(kept(members)), "group", "left")
    entries = entries.withColumn("group", F.struct(F.coalesce("members", F.lit(1)).alias("members"), "group")).drop("members")
    matrix = entries.groupBy("shingle", F.col("group").alias("other")).agg(F.min("size").alias("low"), F.max("size").alias("high"))
    size = F.col("size")
    low, high = F.greatest("low", F.ceil(similarity * size / 100)), F.least("high", F.floor(100 * size / similarity))
    overlap = entries.join(matrix, "shingle").where((F.col("group") < F.col("other")) & (low <= high))
    overlap = overlap.groupBy("id", "size", "other").agg(F.count("*").alias("held"), F.min(low).alias("low"), F.max(high).alias("high"))
    opened = overlap.where(F.col("held") >= _shared_with_any(size, F.col("low"), F.col("high"), similarity)).select("id", "other")

    members = entries.select("shingle", F.col("id").alias("b"), F.col("size").alias("size_b"), F.col("group").alias("other"))
    pairs = entries.join(opened, "id").select("shingle", F.col("id").alias("a"), "size", "other").join(members, ["shingle", "other"])
    pairs = pairs.groupBy("a", "b", "size", "size_b").count()
    pairs = pairs.where(F.col("count") >= _shared_at_least(size, F.col("size_b"), similarity))
    far = _linked(pairs, docs, similarity)

    copies = full.join(sets.select("size", "f1", "f2", "id"), ["size", "f1", "f2"]).where("doc_id != id")
    links = near.union(far).union(copies.select(F.col("doc_id").alias("a"), F.col("id").alias("b")))
    found = components(links).withColumnRenamed("id", "doc_id")
    rows = signed.select("doc_id", F.col("size").alias("n_shingles")).join(found, "doc_id", "left")
    return rows.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
