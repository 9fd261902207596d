"""Late and repeated answers in the raw archive, times at the edges, and the newest time in any zone."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from barlake.functions.snapshot_json import is_json_object
from barlake.functions.timefn import bound_column, normalize_time
from barlake.plans.history import bucket_now

UTC = dt.timezone.utc


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Tokyo"])
def test_newest_time_does_not_depend_on_the_local_zone(spark, zone):
    before = os.environ.get("TZ")
    try:
        os.environ["TZ"] = zone
        time.tzset()
        stored = spark.range(1).select(F.timestamp_seconds(F.lit(1709251200)).alias("_time"))
        assert bucket_now(stored) == dt.datetime(2024, 3, 1, 0, 0, 1, tzinfo=UTC)
    finally:
        os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
        time.tzset()


@pytest.mark.parametrize("body", ["{} junk", "{}{}", "{}] x", "{},0] x", "{'a': 1}", "[]", "", None])
def test_only_one_json_object_counts(spark, body):
    rows = spark.createDataFrame([(body,), ('{"a": 1}',)], "body string")
    assert [r[0] for r in rows.select(is_json_object(F.col("body"))).collect()] == [False, True]


def test_times_truncate_exactly_and_far_times_are_null(spark):
    rows = spark.sql("SELECT CAST(NULL AS BIGINT) AS e, TIMESTAMP_NTZ'2300-01-01 00:00:00.999999' AS w UNION ALL SELECT 1709251200000000, NULL")
    found = [r[0] for r in rows.select(F.unix_micros(normalize_time(F.col("e"), F.col("w")))).collect()]
    assert found == [10413792000000000, None]


def test_bounds_match_whole_arguments(spark):
    asked = F.timestamp_seconds(F.lit(0))
    rows = spark.createDataFrame([("-10h\n",), ("1709251200000000",), ("99999999999999999999",), ("60",)], "arg string")
    found = [r[0] for r in rows.select(F.unix_seconds(bound_column(F.col("arg"), asked))).collect()]
    assert found == [None, None, None, 60]
