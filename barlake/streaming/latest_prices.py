"""A board of every item's latest known prices, kept while feed answers arrive.

Each batch appends, per item, the newest quote of either price side that it holds, with
all that decides between quotes.  Reading the board takes the newest again, so answers may
come late, out of order or more than once, and a batch that is written twice changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barlake.functions.timefn import epoch_instant
from barlake.operators.snapshots import parsed
from barlake.schema import ITEM_TAG


def _quote(price: Column) -> Column:
    """A price with what ranks it: document time, arrival, answer, then the price itself."""
    return F.when(price.isNotNull(), F.struct(F.col("time").alias("time"), "fetched_at", "response_id", price.alias("price")))


def _newest(quotes: DataFrame) -> DataFrame:
    newest = quotes.groupBy(ITEM_TAG).agg(F.max("high").alias("high"), F.max("low").alias("low"))
    return newest.where(F.col("high").isNotNull() | F.col("low").isNotNull())


def newest_quotes(answers: DataFrame) -> DataFrame:
    """``itemID, high, low``: the newest quote of each side in the valid answers."""
    rows = parsed(answers).select(
        "fetched_at", "response_id", epoch_instant(F.col("snapshot.timestamp")).alias("time"),
        F.explode("snapshot.data").alias(ITEM_TAG, "item"),
    )
    rows = rows.where(F.col("time").isNotNull())
    return _newest(rows.select(ITEM_TAG, _quote(F.col("item.avgHighPrice")).alias("high"), _quote(F.col("item.avgLowPrice")).alias("low")))


def start_latest_prices(answers: DataFrame, board_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Start keeping the board from a stream of answers; returns the running query."""
    writer = answers.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        lambda batch, _batch_id: newest_quotes(batch).write.mode("append").parquet(board_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_latest_prices(spark: SparkSession, board_dir: str) -> DataFrame:
    """``itemID, avgHighPrice, high_time, avgLowPrice, low_time``: one row per item with any price."""
    return _newest(spark.read.parquet(board_dir)).select(
        ITEM_TAG,
        F.col("high.price").alias("avgHighPrice"), F.col("high.time").alias("high_time"),
        F.col("low.price").alias("avgLowPrice"), F.col("low.time").alias("low_time"),
    )
