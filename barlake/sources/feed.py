"""The recorded price feed and the slot grid.

The feed table has one row per fetch attempt: ``response_id, slot, page,
fetched_at, status, body``.  Rows that share a ``response_id`` are copies of
one attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake.schema import FEED_START, SLOT_SECONDS

FEED_COLUMNS = ("response_id", "slot", "page", "fetched_at", "status", "body")


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Feed attempts from a Parquet table, parsed where they are scanned."""
    return spark.read.parquet(path).select(*FEED_COLUMNS)


def feed_now(feed: DataFrame) -> int:
    """Default *now* of a recorded feed: its greatest slot plus one slot."""
    top = feed.agg(F.max("slot")).first()[0]
    return FEED_START if top is None else int(top) + SLOT_SECONDS


def slot_grid(spark: SparkSession, start: int = FEED_START, now: int | None = None, step: int = SLOT_SECONDS) -> DataFrame:
    """Slots ``start + step*k`` below ``now``, anchored at ``start`` and never realigned."""
    if now is None:
        raise ValueError("now is required")
    return spark.range(start, max(start, now), step).select(F.col("id").alias("slot"))


def last_grid_slot(start: int, now: int, step: int = SLOT_SECONDS) -> int | None:
    """Greatest grid slot below ``now``, or None for an empty grid."""
    if start >= now:
        return None
    return start + ((now - 1 - start) // step) * step


def first_slot_at_or_after(start: int, now: int, step: int = SLOT_SECONDS) -> int:
    """First grid slot at or after ``now``."""
    if now <= start:
        return start
    return start + -(-(now - start) // step) * step


# Grid slots generated per task when a grid is spread over the cluster.
GRID_BLOCK = 4096


def page_grid(pages: DataFrame, start: int, now: int, step: int = SLOT_SECONDS) -> DataFrame:
    """``slot, page`` for every grid slot and every page in ``pages``.

    Each page expands to blocks of at most :data:`GRID_BLOCK` slots, the
    blocks are spread round-robin over the cluster, and each task generates
    its blocks' slots with a sequence, so a long grid over many pages is
    built in parallel and without a join.
    """
    last = last_grid_slot(start, now, step)
    if last is None:
        schema = T.StructType([T.StructField("slot", T.LongType()), T.StructField("page", T.IntegerType())])
        return pages.sparkSession.createDataFrame([], schema)
    n_slots = (last - start) // step + 1
    n_blocks = -(-n_slots // GRID_BLOCK)
    blocks = pages.select(
        F.col("page").cast("int").alias("page"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n_blocks - 1).cast("bigint"))).alias("block"),
    )
    cores = pages.sparkSession.sparkContext.defaultParallelism
    blocks = blocks.repartition(cores)
    first = F.lit(start).cast("bigint") + F.col("block") * F.lit(GRID_BLOCK * step).cast("bigint")
    final = F.least(first + F.lit((GRID_BLOCK - 1) * step).cast("bigint"), F.lit(last).cast("bigint"))
    return blocks.select(F.explode(F.sequence(first, final, F.lit(step).cast("bigint"))).alias("slot"), "page")


def known_pages(*tables: DataFrame) -> DataFrame:
    """Distinct non-null ``page`` values of the given tables."""
    parts = [t.select(F.col("page").cast("int").alias("page")) for t in tables]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.where(F.col("page").isNotNull()).distinct()
