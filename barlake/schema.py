"""Names and schemas shared by every job.

A *point* is one bar or print of one item: a measurement name, the ``itemID``
tag, a time and four integer fields.  A *bucket* is an append-only Parquet
folder of points, partitioned by ``day``; a point written twice is merged when
the bucket is read (see :mod:`barlake.operators.points`).
"""

from __future__ import annotations

from pyspark.sql import types as T

# The four integer fields of a price bar, in the order the feed lists them.
FIELDS = ("avgHighPrice", "avgLowPrice", "highPriceVolume", "lowPriceVolume")

# The only tag the store uses.
ITEM_TAG = "itemID"

# Measurement names: five-minute bars from the feed, and single trade prints.
BAR_MEASUREMENT = "itemData"
PRINT_MEASUREMENT = "itemPrice"

# Identity of a point.
KEY = ("_measurement", ITEM_TAG, "_time")

# Feed slots are epoch seconds on this grid.
SLOT_SECONDS = 300

# Default start of the recorded feed: 2024-03-01 00:00:00 UTC.
FEED_START = 1709251200

FIELD_TYPE = T.LongType()

POINT_SCHEMA = T.StructType(
    [
        T.StructField("_measurement", T.StringType()),
        T.StructField(ITEM_TAG, T.StringType()),
        T.StructField("_time", T.TimestampType()),
    ]
    + [T.StructField(f, FIELD_TYPE) for f in FIELDS]
)

STORED_SCHEMA = T.StructType(
    POINT_SCHEMA.fields
    + [T.StructField("write_seq", T.LongType()), T.StructField("day", T.DateType())]
)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("slot", T.LongType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("n_points", T.LongType()),
        T.StructField("write_seq", T.LongType()),
    ]
)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("slot", T.LongType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

RAW_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("data", T.StringType()),
    ]
)

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("slot", T.LongType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("reason", T.StringType()),
    ]
)

HISTORY_COLUMNS = ("_time", ITEM_TAG) + FIELDS
