"""Mixing sources to target weights by weighted random order.

Each source has a budget of words.  Every whole time the budget covers a source, all its
documents are taken once.  For the rest, each document draws an exponential key scaled by
its quality weight; documents are taken in the order of their keys until the budget is
met, and the last one gives only the words that still fit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm.components import kept

SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
SEED = 20240301
#: Ranges of keys that a source is dealt into, so that no task orders a whole source.
RANGES = 4096

WORD = "[^ \\t-\\r]+"


def source_targets(sizes: DataFrame, weights: Sequence[int] = SOURCE_WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size).

    Sources in order of code point, null last, take the weights in turn and share the sum
    of all sizes.  A target stops at ``max_epochs`` times its source, and what is over goes
    to the others by weight.  With sources ordered by how soon they fill up, the common
    share per weight is the largest that any source would get once those before it are full.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(order) - 1) % len(weights) + 1
    rows = sizes.withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), turn).cast("double"))
    rows = rows.withColumn("_most", (max_epochs * F.col("source_size")).cast("double"))
    filling = Window.orderBy(F.col("_most") / F.col("_weight"), F.col("source").isNull(), "source")
    before, rest = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("_most").over(before), F.lit(0.0))
    rows = rows.withColumn("_share", left / F.sum("_weight").over(rest))
    share = F.max("_share").over(Window.partitionBy())
    return rows.withColumn("target", F.least("_most", share * F.col("_weight"))).drop("_weight", "_most", "_share")


def mix(docs: DataFrame, weights: Sequence[int] = SOURCE_WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """One row per row of ``docs``: doc_id, source, size, source_size, target, taken.

    ``docs`` needs doc_id, source and text.  Size is the number of words, 0 for a null
    text.  Documents with fewer marks among their words tend to come first.  The order
    depends on ``seed`` and doc_id alone; rows that share a doc_id come one after another.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    marks = F.length(text) - F.length(F.translate(text, "#*$%&|<>{}[]=_", ""))
    rows = docs.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
        (1 / (1 + 20 * marks / F.greatest(F.length(text), F.lit(1)))).alias("_quality"),
    )
    draw = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(2**52)) + 0.5) / 2**52
    rows = kept(rows.withColumn("_key", -F.log(draw) / F.col("_quality")).drop("_quality"))
    sources = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_epochs)
    sources = kept(sources.withColumn("_source", F.monotonically_increasing_id()))
    same = rows["source"].eqNullSafe(sources["source"])
    rows = rows.join(F.broadcast(sources) if _few(sources) else sources, same).drop(sources["source"])

    rows = rows.withColumn("_range", F.floor((1 - F.exp(-F.col("_key"))) * RANGES))
    ranges = rows.groupBy("_source", "_range").agg(F.sum("size").alias("_words"))
    lower = Window.partitionBy("_source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("_source", "_range", F.coalesce(F.sum("_words").over(lower), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_source", "_range").orderBy("_key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_upto", F.sum("size").over(within)).join(ranges, ["_source", "_range"])

    budget, whole = F.round("target").cast("long"), F.greatest("source_size", F.lit(1))
    first = F.col("_before") + F.col("_upto") - F.col("size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), budget % whole - first))
    taken = F.floor(budget / whole) * F.col("size") + part
    return rows.select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))


def _few(sources: DataFrame) -> bool:
    """Whether a table of sources is small enough to send to every task."""
    return len(sources.take(10_001)) <= 10_000
