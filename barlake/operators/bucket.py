"""Buckets: append-only Parquet folders of points, merged when read.

A write appends one batch under a single ``write_seq`` and returns after the
file commit, so the batch is durable.  Files are partitioned by the UTC
``day`` of ``_time`` and sorted by measurement, item and time inside each
file, so time bounds prune whole days and item filters skip row groups.
Plain Parquet has no in-place update, so a replayed slot only adds rows that
:func:`barlake.operators.points.merge_points` folds away on read.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.functions.timefn import utc_day
from barlake.operators.points import merge_batch, merge_points
from barlake.schema import FIELDS, KEY, STORED_SCHEMA

STORED_COLUMNS = list(KEY) + list(FIELDS) + ["write_seq"]


def clock_seq() -> int:
    """The write clock: the current time in epoch microseconds."""
    return time.time_ns() // 1000


def next_write_seq(stored: DataFrame | None) -> int:
    """A ``write_seq`` above every one in ``stored`` and no earlier than the clock."""
    seq = clock_seq()
    if stored is not None:
        top = stored.agg(F.max("write_seq")).first()[0]
        if top is not None:
            seq = max(seq, top + 1)
    return seq


def with_day(points: DataFrame) -> DataFrame:
    """Add the ``day`` partition column when it is missing."""
    if "day" in points.columns:
        return points
    return points.withColumn("day", utc_day(F.col("_time")))


def clustered(points: DataFrame) -> DataFrame:
    """Points range-partitioned by day, item and time.

    Each task then holds a contiguous stretch of one or two days, so a write
    adds about one file per task instead of one per task and day, and a
    popular item's day is split by time across tasks.  Writes merge first, so
    repeats are combined before anything is shuffled.
    """
    return with_day(points).repartitionByRange("day", "itemID", "_time")


def write_rows(rows: DataFrame, bucket_dir: str, mode: str = "append") -> None:
    """Write stored rows, sorted by day and key inside each file, partitioned by day."""
    rows.select(*STORED_COLUMNS, "day").sortWithinPartitions("day", *KEY).write.mode(mode).partitionBy(
        "day"
    ).parquet(bucket_dir)


def write_batch(points: DataFrame, bucket_dir: str, write_seq: int) -> None:
    """Write points as one batch: shared keys merge to the larger value, empty points are dropped."""
    merged = merge_batch(points.select(*KEY, *FIELDS))
    write_rows(clustered(merged.withColumn("write_seq", F.lit(write_seq))), bucket_dir)


def read_bucket(spark: SparkSession, bucket_dir: str) -> DataFrame:
    """The stored rows of a bucket folder, read afresh so new files are seen."""
    return spark.read.schema(STORED_SCHEMA).parquet(bucket_dir)


def read_points_table(spark: SparkSession, path: str) -> DataFrame:
    """Stored rows of a points table: a bucket folder or a single Parquet file of stored rows."""
    df = spark.read.parquet(path)
    return df.select(*STORED_COLUMNS, *(["day"] if "day" in df.columns else []))


def compact(stored: DataFrame, target_dir: str) -> DataFrame:
    """Rewrite stored rows as a new bucket of one merged row per point.

    Each row keeps the greatest ``write_seq`` of its point, so reading the new
    bucket gives the same merged points as reading the old one.  The source is
    left as it is.  Returns the new bucket's rows.
    """
    merged = merge_points(stored.select(*STORED_COLUMNS), keep_seq=True)
    write_rows(clustered(merged), target_dir, mode="errorifexists")
    return read_bucket(stored.sparkSession, target_dir).select(*STORED_COLUMNS)


def day_bounds(start: dt.datetime, stop: dt.datetime) -> tuple[dt.date, dt.date]:
    """The UTC days a half-open time range ``[start, stop)`` touches."""
    first = start.astimezone(dt.timezone.utc).date()
    last = (stop.astimezone(dt.timezone.utc) - dt.timedelta(microseconds=1)).date()
    return first, last
