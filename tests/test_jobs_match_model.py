"""Every table job against the row-by-row model, on the small and the odd tables."""

import os

import pytest

from barlake.plans import jobs
from tests import model
from tests.compare import rows_of, same_rows

JOBS = [
    "points_from_records", "time_normalize", "points_write", "records_write_readback", "bucket_scan",
    "points_upsert", "pivot_fields", "bucket_compaction", "replay_conflicts", "incremental_backfill",
    "feed_to_points", "snapshot_series_history", "slot_grid", "snapshot_fetch", "ingest_cursor",
    "ledger_gaps", "slot_commit_rows", "series_history", "parameterized_query", "request_bounds",
    "history_request_batch", "range_relative", "range_absolute", "tag_filter", "keep_columns",
    "multi_series_history", "snapshot_raw_table", "snapshot_parse", "snapshot_rejects",
    "snapshot_explode", "snapshot_keys", "snapshot_item_lookup", "points_build", "response_time_drift",
    "duplicate_item_keys", "fetch_attempts", "item_daily_bars", "spread_history", "stale_items",
    "price_moves", "live_backfill", "bucket_feed_audit",
]
ORDERED = {"series_history", "parameterized_query", "snapshot_series_history", "records_write_readback"}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_model(spark, data_root, scale, name):
    tables = os.path.join(data_root, scale)
    if not os.path.isdir(tables):
        pytest.skip(f"no {scale} tables")
    got = rows_of(getattr(jobs, name)(spark, tables))
    expected = [tuple(r) for r in getattr(model, name)(tables)]
    assert same_rows(got, expected) == ""
    if name in ORDERED:
        assert [r[0] for r in got] == sorted(r[0] for r in got)
