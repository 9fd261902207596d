"""Times, bounds, filters and the parameterised query."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barlake.functions.timefn import bound_column, resolve_bound
from barlake.operators import points as pt
from barlake.operators import query as qy
from barlake.operators.bucket import read_bucket, write_batch
from barlake.plans import history as hs

UTC = dt.timezone.utc
RECORD_SCHEMA = (
    "record_id bigint, measurement string, tags map<string,string>, fields map<string,bigint>, "
    "time_epoch bigint, time_wall timestamp_ntz"
)
FIELDS = {"avgHighPrice": 8907, "avgLowPrice": 7890, "highPriceVolume": 5675756, "lowPriceVolume": 5675744}


def records(spark):
    wall = dt.datetime(2024, 1, 30, 23, 0, 0, 999999)
    rows = [
        (1, "itemPrice", {"itemID": "itemID"}, FIELDS, None, wall),
        (2, "itemPrice", {"itemID": "diffitemID"}, FIELDS, None, wall),
        (3, "itemPrice", {"source": "x"}, FIELDS, 1706655600, None),
        (4, "itemPrice", {"itemID": "itemID"}, {}, None, None),
        (5, "itemPrice", {"itemID": "itemID"}, {"avgHighPrice": 1}, 1706655600, wall),
    ]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def test_wall_time_is_utc_whatever_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = {r.record_id: r._time for r in pt.record_times(records(spark)).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got[1].astimezone(UTC) == dt.datetime(2024, 1, 30, 23, 0, 0, tzinfo=UTC)
    assert got[5].astimezone(UTC) == dt.datetime(2024, 1, 30, 23, 0, 0, tzinfo=UTC)
    assert got[4] is None


def test_records_to_points_and_back(spark, work_dir):
    pts = pt.points_from_records(records(spark), precision="s")
    assert sorted(r.record_id for r in pts.collect()) == [1, 2, 5]
    assert {r.record_id: r.reason for r in pt.unusable_records(records(spark)).collect()} == {3: "no_item_tag", 4: "no_time"}
    bucket = f"{work_dir}/bucket"
    write_batch(pts.drop("record_id"), bucket, 1)
    now = dt.datetime(2024, 1, 31, 0, 0, tzinfo=UTC)
    hist = hs.series_history(read_bucket(spark, bucket), "itemID", "-10h", now=now).collect()
    assert [(r.itemID, r.avgHighPrice, r.lowPriceVolume) for r in hist] == [("itemID", 8907, 5675744)]
    assert hist[0]._time.astimezone(UTC) == dt.datetime(2024, 1, 30, 23, 0, tzinfo=UTC)


@pytest.mark.parametrize(
    "arg, seconds",
    [("-10h", -36000), ("-90s", -90), ("5m", 300), ("-2w", -1209600), ("1709251200", None), ("2024-03-02T06:00:00Z", None),
     ("-10H", "bad"), (" -10h", "bad"), ("-1.5h", "bad"), ("yesterday", "bad"), ("1709251200.5", "bad")],
)
def test_bounds(spark, arg, seconds):
    asked = dt.datetime(2024, 3, 1, 12, 0, tzinfo=UTC)
    df = spark.createDataFrame([(arg, asked)], "arg string, asked timestamp")
    got = df.select(bound_column(F.col("arg"), F.col("asked")).alias("b")).first().b
    if seconds == "bad":
        assert got is None
        with pytest.raises(ValueError):
            resolve_bound(arg, asked)
        return
    want = resolve_bound(arg, asked)
    assert got.astimezone(UTC) == want
    if isinstance(seconds, int):
        assert want == asked + dt.timedelta(seconds=seconds)


def test_tag_filter_is_exact_and_keep_ignores_absent(spark):
    df = spark.createDataFrame([("2",), ("02",), (" 2",), ("6",)], "itemID string")
    assert sorted(r.itemID for r in qy.tag_filter(df, [2, "6"]).collect()) == ["2", "6"]
    assert qy.keep_columns(df, ["spread", "itemID"]).columns == ["itemID"]


def test_empty_or_reversed_range_gives_no_rows(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 1, tzinfo=UTC),)], "_time timestamp")
    assert qy.range_absolute(df, "2024-03-02T00:00:00Z", "2024-03-01T00:00:00Z").count() == 0
    assert qy.range_relative(df, "10h", now=dt.datetime(2024, 3, 1, tzinfo=UTC)).count() == 0


def test_parameters_are_data(spark):
    t = dt.datetime(2024, 3, 1, tzinfo=UTC)
    # An item id made up for the test that would change the query if pasted into its text.
    rows = [("itemData", "2' OR '1'='1", t, 1, 1, 1, 1, 1), ("itemData", "2", t, 2, 2, 2, 2, 1)]
    stored = spark.createDataFrame(
        rows, "_measurement string, itemID string, _time timestamp, avgHighPrice bigint, avgLowPrice bigint, "
        "highPriceVolume bigint, lowPriceVolume bigint, write_seq bigint",
    )
    now = t + dt.timedelta(hours=1)
    got = hs.parameterized_query(spark, stored, "2' OR '1'='1", "-10h", now=now).collect()
    assert [r.avgHighPrice for r in got] == [1]
    assert [r.avgHighPrice for r in hs.parameterized_query(spark, stored, "2", "-10h", now=now).collect()] == [2]
    assert hs.parameterized_query(spark, stored, "3", "-10h", now=now).columns == [
        "_time", "itemID", "avgHighPrice", "avgLowPrice", "highPriceVolume", "lowPriceVolume"
    ]


def test_requests_for_one_item_are_answered_by_many_tasks(spark):
    stored = spark.range(400).selectExpr(
        "'itemData' AS _measurement", "'2' AS itemID", "timestamp_seconds(60 * id) AS _time", "id AS avgHighPrice", "id AS avgLowPrice",
        "id AS highPriceVolume", "id AS lowPriceVolume", "1L AS write_seq",
    )
    requests = spark.range(50).selectExpr(
        "id AS request_id", "'2' AS item_arg", "cast(null AS string) AS measurement", "'0' AS start_arg", "cast(null AS string) AS stop_arg",
        "timestamp_seconds(60 * 400) AS asked_at",
    )
    found = hs.history_request_batch(requests, stored, pairs_per_task=1000)
    sizes = [row["count"] for row in found.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 400 * 50 and max(sizes) < 400 * 50 / 2
    assert found.select("request_id", "_time").distinct().count() == 400 * 50
