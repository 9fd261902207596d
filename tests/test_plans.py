"""Plan checks: filters reach the scan, days prune folders, no Python runs in the core jobs."""

import datetime as dt
import os

from barlake.operators.bucket import read_bucket, read_points_table
from barlake.plans import jobs
from barlake.plans.backfill import seed_bucket
from barlake.plans.history import series_history

UTC = dt.timezone.utc


def plan(df):
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_history_filters_reach_the_scan(spark, data_root):
    stored = read_points_table(spark, os.path.join(data_root, "sf0.001", "bucket_points.parquet"))
    text = plan(series_history(stored, "2", "-7d", now=dt.datetime(2024, 3, 2, tzinfo=UTC)))
    assert "PushedFilters" in text
    assert "EqualTo(itemID,2)" in text
    assert "GreaterThanOrEqual(_time" in text and "LessThan(_time" in text


def test_bucket_days_prune_partitions(spark, data_root, work_dir):
    stored = read_points_table(spark, os.path.join(data_root, "sf0.001", "bucket_points.parquet"))
    bucket = f"{work_dir}/bucket"
    seed_bucket(stored, bucket)
    text = plan(series_history(read_bucket(spark, bucket), "2", "-1h", now=dt.datetime(2024, 3, 1, 3, tzinfo=UTC)))
    assert "PartitionFilters" in text and "day" in text.split("PartitionFilters")[1][:200]


def test_no_python_in_feed_jobs(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    for name in ("feed_to_points", "snapshot_parse", "slot_commit_rows", "history_request_batch", "points_upsert"):
        text = plan(getattr(jobs, name)(spark, tables))
        assert "Python" not in text and "ArrowEval" not in text, name


def test_reports_aggregate_partially_before_shuffling(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    for name in ("item_daily_bars", "stale_items", "price_moves"):
        text = plan(getattr(jobs, name)(spark, tables))
        assert "partial_" in text, name
        assert "Python" not in text and "ArrowEval" not in text, name
    assert "partial_sum" in plan(jobs.item_daily_bars(spark, tables))


def test_answer_choice_combines_before_shuffling(spark, data_root):
    # Refetches and copies of one slot and page are reduced in each task, never gathered in one.
    text = plan(jobs.feed_to_points(spark, os.path.join(data_root, "sf0.001")))
    assert "Window" not in text
    assert "partial_max_by" in text.split("Exchange")[-1]


def test_merge_combines_before_the_first_shuffle(spark, data_root):
    # The text below the last exchange in the plan runs where rows are scanned.
    text = plan(jobs.points_upsert(spark, os.path.join(data_root, "sf0.001")))
    assert text.count("Exchange") == 1 and "partial_max" in text.split("Exchange")[-1]


def test_price_moves_need_no_join_or_window(spark, data_root):
    # Each bar meets the bar one slot earlier in a group of at most two rows.
    text = plan(jobs.price_moves(spark, os.path.join(data_root, "sf0.001")))
    assert "Join" not in text and "Window" not in text
