"""Merging repeated writes, long and wide forms, compaction and conflicts, on rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from barlake.operators import bucket as bk
from barlake.operators import points as pt
from barlake.plans.history import series_history

T = 1615188900
SCHEMA = (
    "write_seq bigint, _measurement string, itemID string, _time timestamp, "
    "avgHighPrice bigint, avgLowPrice bigint, highPriceVolume bigint, lowPriceVolume bigint"
)


def ts(seconds):
    return dt.datetime.fromtimestamp(seconds, dt.timezone.utc)


def repeated_writes(spark):
    write2 = [
        (2, "itemData", "2", ts(T), 185, None, None, None),
        (2, "itemPrice", "2", ts(T), 8907, 7890, 5675756, 5675744),
    ]
    rows = [
        (1, "itemData", "2", ts(T), 180, 175, 1000, 400),
        (1, "itemData", "6", ts(T), None, 190000, 0, 3),
        (1, "itemData", "2", ts(T + 300), 181, None, 3000000000, 0),
    ] + write2 + write2
    return spark.createDataFrame(rows, SCHEMA)


def merged(df):
    return {(r._measurement, r.itemID, int(r._time.timestamp())): tuple(r)[3:] for r in pt.merge_points(df).collect()}


def test_merge_keeps_latest_non_null(spark):
    got = merged(repeated_writes(spark))
    assert len(got) == 4
    assert got[("itemData", "2", T)] == (185, 175, 1000, 400)
    assert got[("itemData", "6", T)] == (None, 190000, 0, 3)


def test_long_rows_and_pivot_restore_points(spark):
    stored = repeated_writes(spark)
    long = pt.long_rows(pt.merge_points(stored))
    assert long.count() == 14
    back = pt.pivot_fields(long)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, pt.merge_points(stored).collect()))


def test_merge_laws(spark):
    stored = repeated_writes(spark)
    once = merged(stored)
    assert merged(stored.unionByName(stored)) == once
    remerged = pt.merge_points(stored).withColumn("write_seq", F.lit(1).cast("bigint"))
    assert merged(remerged) == once


def test_ties_go_to_larger_value_and_zero_is_a_value(spark):
    rows = [
        (5, "itemData", "9", ts(T), 10, 0, None, None),
        (5, "itemData", "9", ts(T), 12, None, None, None),
        (6, "itemData", "9", ts(T), None, None, None, None),
        (1, "itemData", "8", ts(T), None, None, None, None),
    ]
    got = merged(spark.createDataFrame(rows, SCHEMA))
    assert got == {("itemData", "9", T): (12, 0, None, None)}


def test_history_over_repeated_writes(spark):
    stored = repeated_writes(spark)
    assert series_history(stored, "2", ts(T), ts(T + 600), now=ts(T + 600)).count() == 3
    assert series_history(stored, "2", ts(T), ts(T + 300), now=ts(T + 600)).count() == 2
    assert series_history(stored, 2, ts(T), ts(T + 300), now=ts(T + 600)).count() == 2
    assert series_history(stored, "02", ts(T), ts(T + 300), now=ts(T + 600)).count() == 0


def test_compaction_reads_the_same(spark, work_dir):
    stored = repeated_writes(spark)
    out = bk.compact(stored, f"{work_dir}/compacted")
    assert out.count() == 4
    assert merged(out) == merged(stored)
    assert {r.write_seq for r in out.where("itemID = '2' and _measurement = 'itemData'").collect()} == {1, 2}


def test_replay_conflicts(spark):
    rows = pt.replay_conflicts(repeated_writes(spark)).collect()
    assert [(r.itemID, r._field, r.n_values, r.kept_value) for r in rows] == [("2", "avgHighPrice", 2, 185)]


def test_batch_write_merges_and_drops_empty_points(spark, work_dir):
    rows = [
        (0, "itemData", "2", ts(T), 1, None, 5, None),
        (0, "itemData", "2", ts(T), 3, None, 4, None),
        (0, "itemData", "3", ts(T), None, None, None, None),
    ]
    pts = spark.createDataFrame(rows, SCHEMA).drop("write_seq")
    bucket = f"{work_dir}/bucket"
    bk.write_batch(pts, bucket, 7)
    back = bk.read_bucket(spark, bucket).collect()
    assert [(r.itemID, r.avgHighPrice, r.highPriceVolume, r.write_seq, str(r.day)) for r in back] == [
        ("2", 3, 5, 7, "2021-03-08")
    ]
