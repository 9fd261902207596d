"""A stored table of daily bars, kept up to date while writes reach a bucket.

Writes may come late, repeated, in any order, or correct earlier ones, so a day's bars cannot
be added to: each batch first appends its writes to a bucket and then computes the days it
touched anew from all their writes.  The new bars are stored beside the old ones, and a
reader takes each day's latest.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barlake.operators.bucket import STORED_COLUMNS, clustered, read_bucket, with_day, write_rows
from barlake.operators.points import merge_points
from barlake.schema import ITEM_TAG

BAR_COLUMNS = ("_measurement", ITEM_TAG, "day", "n_points", "high_price", "low_price", "volume", "mean_price")


def _traded(price: str, volume: str) -> tuple[Column, Column]:
    """Volume and value of a side that traded: both its price and its volume are above zero."""
    both = (F.col(price) > 0) & (F.col(volume) > 0)
    value = F.col(price).cast("double") * F.col(volume).cast("double")
    return F.when(both, F.col(volume).cast("decimal(38,0)")).otherwise(0), F.when(both, value).otherwise(0.0)


def summarise_days(merged: DataFrame) -> DataFrame:
    """One row per series and UTC day of merged points, with :data:`BAR_COLUMNS`.

    high_price and low_price span both sides.  volume counts sides that traded, and
    mean_price weighs their prices by it; it is null for a day without trades.
    """
    high, low = _traded("avgHighPrice", "highPriceVolume"), _traded("avgLowPrice", "lowPriceVolume")
    bars = with_day(merged).groupBy("_measurement", ITEM_TAG, "day").agg(
        F.count("*").alias("n_points"),
        F.max(F.greatest("avgHighPrice", "avgLowPrice")).alias("high_price"),
        F.min(F.least("avgHighPrice", "avgLowPrice")).alias("low_price"),
        (F.sum(high[0]) + F.sum(low[0])).cast("decimal(38,0)").alias("volume"),
        F.sum(high[1] + low[1]).alias("value"),
    )
    return bars.withColumn("mean_price", F.when(F.col("volume") > 0, F.col("value") / F.col("volume").cast("double"))).select(*BAR_COLUMNS)


def keep_batch(batch: DataFrame, batch_id: int, bucket_dir: str, bars_dir: str) -> None:
    """Store one batch of writes and renew the bars of the days it touches."""
    rows = with_day(batch.select(*STORED_COLUMNS))
    write_rows(clustered(rows), bucket_dir)
    days = [row.day for row in rows.select("day").distinct().collect()]
    touched = read_bucket(batch.sparkSession, bucket_dir).where(F.col("day").isin(days))
    bars = summarise_days(merge_points(touched, by=("day",)))
    bars.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("append").partitionBy("day", "batch").parquet(bars_dir)


def start_daily_bars(writes: DataFrame, bucket_dir: str, bars_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Start keeping daily bars from a stream of stored rows; returns the running query."""
    writer = writes.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        lambda batch, batch_id: keep_batch(batch, batch_id, bucket_dir, bars_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_daily_bars(spark: SparkSession, bars_dir: str) -> DataFrame:
    """The latest bars of every day; a batch that was written twice counts once."""
    stored = spark.read.parquet(bars_dir)
    latest = stored.groupBy("day").agg(F.max("batch").alias("batch"))
    current = stored.join(latest, ["day", "batch"]).dropDuplicates(["_measurement", ITEM_TAG, "day"])
    return current.select(*BAR_COLUMNS)


def compact_daily_bars(spark: SparkSession, bars_dir: str, target_dir: str) -> None:
    """Write each day's latest bars to a new folder, which can take the place of the old one."""
    last = spark.read.parquet(bars_dir).agg(F.max("batch")).first()[0]
    current = read_daily_bars(spark, bars_dir).withColumn("batch", F.lit(last))
    current.write.mode("errorifexists").partitionBy("day", "batch").parquet(os.fspath(target_dir))
