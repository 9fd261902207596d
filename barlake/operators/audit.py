"""Checking a stored bucket against the feed that it was loaded from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.merge import latest_value
from barlake.operators.snapshots import chosen_snapshots, points_of_snapshots
from barlake.schema import BAR_MEASUREMENT, FIELDS, ITEM_TAG


def bucket_feed_audit(feed: DataFrame, stored: DataFrame, ledger: DataFrame) -> DataFrame:
    """``itemID, _time, _field, feed_value, bucket_value, committed`` where feed and bucket differ.

    The feed's side is the chosen valid answer of each slot and page, the bucket's side its
    merged ``itemData`` points; a point that one side lacks counts as four nulls there.
    ``committed`` tells whether the ledger holds the slot and page of an answer with the
    point.  Both sides meet in one aggregate, so neither is merged or shuffled by itself.
    """
    done = ledger.select("slot", "page", F.lit(True).alias("committed")).distinct()
    chosen = chosen_snapshots(feed).join(done, ["slot", "page"], "left")
    points = points_of_snapshots(chosen, keep=("committed",))
    fed = points.select(ITEM_TAG, "_time", "committed", *[F.col(f).alias(f"feed_{f}") for f in FIELDS])
    held = stored.where(F.col("_measurement") == BAR_MEASUREMENT).select(ITEM_TAG, "_time", "write_seq", *FIELDS)
    both = fed.unionByName(held, allowMissingColumns=True).groupBy(ITEM_TAG, "_time").agg(
        F.coalesce(F.bool_or("committed"), F.lit(False)).alias("committed"),
        *[F.max(f"feed_{f}").alias(f"feed_{f}") for f in FIELDS],
        *[latest_value(f) for f in FIELDS],
    )
    values = F.inline(F.array(*[
        F.struct(F.lit(f).alias("_field"), F.col(f"feed_{f}").alias("feed_value"), F.col(f).alias("bucket_value")) for f in FIELDS
    ]))
    rows = both.select(ITEM_TAG, "_time", values, "committed")
    return rows.where(~F.col("feed_value").eqNullSafe(F.col("bucket_value")))
