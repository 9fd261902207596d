"""Backfill runs: resuming, recovering from a stop between writes, and repeat runs."""

import datetime as dt
import json

import pytest
from barlake.plans.backfill import incremental_backfill, read_merged

START = 1709251200
FEED_SCHEMA = "response_id bigint, slot bigint, page int, fetched_at timestamp, status int, body string"


def body(slot, items, ts=None):
    data = {k: dict(zip(("avgHighPrice", "avgLowPrice", "highPriceVolume", "lowPriceVolume"), v)) for k, v in items.items()}
    return json.dumps({"data": data, "timestamp": slot if ts is None else ts})


def at(slot, extra):
    return dt.datetime.fromtimestamp(slot + extra, dt.timezone.utc)


def feed(spark):
    # Answers made up for the test, including an error page and a copied row.
    rows = [
        (1, START, 0, at(START, 5), 200, body(START, {"2": (10, 9, 1, 1)})),
        (2, START, 0, at(START, 9), 200, body(START, {"2": (11, None, 2, 0)})),
        (3, START + 300, 0, at(START, 400), 503, "<html>busy</html>"),
        (4, START + 600, 0, at(START, 700), 200, body(START + 600, {})),
        (5, START + 900, 0, at(START, 1000), 200, body(START + 900, {"2": (12, 8, 1, 1), "7": (None, None, None, None)})),
        (5, START + 900, 0, at(START, 1000), 200, body(START + 900, {"2": (12, 8, 1, 1), "7": (None, None, None, None)})),
        (6, START + 300, 0, at(START, 99000), 200, body(START + 300, {"2": (13, 13, 3, 3)})),
    ]
    return spark.createDataFrame(rows, FEED_SCHEMA)


def merged_rows(spark, bucket):
    return sorted((r.itemID, int(r._time.timestamp()), r.avgHighPrice, r.avgLowPrice) for r in read_merged(spark, bucket).collect())


def test_split_backfill_equals_single(spark, work_dir):
    f = feed(spark)
    incremental_backfill(spark, f, f"{work_dir}/one", f"{work_dir}/l1", START, START + 1200)
    incremental_backfill(spark, f, f"{work_dir}/two", f"{work_dir}/l2", START, START + 600)
    incremental_backfill(spark, f, f"{work_dir}/two", f"{work_dir}/l2", START, START + 1200)
    assert merged_rows(spark, f"{work_dir}/two") == merged_rows(spark, f"{work_dir}/one")


def test_answers_with_unusable_times_are_reported(spark, work_dir):
    # Made-up answers: one has a time far beyond what a timestamp can hold.
    rows = [(k, START + 300 * k, 0, at(START, 900), 200, body(START + 300 * k, {"2": (10, 9, 1, 1)}, ts)) for k, ts in enumerate((None, 10**17))]
    bucket, ledger, quarantine = f"{work_dir}/b", f"{work_dir}/l", f"{work_dir}/q"
    answers = spark.createDataFrame(rows, FEED_SCHEMA)
    report = incremental_backfill(spark, answers, bucket, ledger, START, START + 600, quarantine_dir=quarantine)
    assert (report.pairs_loaded, report.rejected) == (2, 1)
    assert merged_rows(spark, bucket) == [("2", START, 10, 9)]
    assert [(r.response_id, r.reason) for r in spark.read.parquet(quarantine).collect()] == [(1, "unusable_time")]
