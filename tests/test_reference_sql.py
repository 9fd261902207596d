"""Jobs against their DuckDB reference SQL, and the SQL against the row model."""

import os

import duckdb
import pytest

from barlake.plans import jobs, jobs_sql
from tests import model
from tests.compare import plain, rows_of, same_rows

REFERENCE_SQL = {
    "points_upsert": jobs_sql.MERGED_POINTS_SQL,
    "pivot_fields": jobs_sql.MERGED_POINTS_SQL,
    "bucket_scan": jobs_sql.LONG_ROWS_SQL,
    "bucket_compaction": jobs_sql.COMPACTED_BUCKET_SQL,
    "replay_conflicts": jobs_sql.REPLAY_CONFLICTS_SQL,
    "range_relative": jobs_sql.RECENT_ROWS_SQL,
    "range_absolute": jobs_sql.RANGE_ROWS_SQL,
    "tag_filter": jobs_sql.TAGGED_ROWS_SQL,
    "keep_columns": jobs_sql.KEPT_COLUMNS_SQL,
    "series_history": jobs_sql.ITEM_WEEK_HISTORY_SQL,
    "parameterized_query": jobs_sql.ITEM_RECENT_HISTORY_SQL,
    "multi_series_history": jobs_sql.ITEMS_RANGE_HISTORY_SQL,
    "time_normalize": jobs_sql.RECORD_TIMES_SQL,
    "points_from_records": jobs_sql.RECORD_POINTS_SQL,
    "points_write": jobs_sql.WRITTEN_RECORDS_SQL,
    "records_write_readback": jobs_sql.RECORDS_READBACK_SQL,
    "request_bounds": jobs_sql.REQUEST_BOUNDS_SQL,
    "history_request_batch": jobs_sql.REQUEST_BATCH_SQL,
    "slot_grid": jobs_sql.SLOT_GRID_SQL,
    "ledger_gaps": jobs_sql.LEDGER_GAPS_SQL,
    "ingest_cursor": jobs_sql.INGEST_CURSOR_SQL,
    "snapshot_fetch": jobs_sql.RECORDED_FETCH_SQL,
    "item_daily_bars": jobs_sql.DAILY_BARS_SQL,
    "spread_history": jobs_sql.SPREADS_SQL,
    "stale_items": jobs_sql.STALE_SERIES_SQL,
    "price_moves": jobs_sql.PRICE_MOVES_SQL,
}
TABLES = ("feed_responses", "bucket_points", "ingest_ledger", "point_records", "history_requests")


def duck(tables_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return [tuple(plain(v) for v in r) for r in con.execute(sql).fetchall()]


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, data_root, name):
    tables = os.path.join(data_root, "sf0.001")
    expected = duck(tables, REFERENCE_SQL[name])
    assert same_rows(rows_of(getattr(jobs, name)(spark, tables)), expected) == ""
    assert same_rows(expected, [tuple(r) for r in getattr(model, name)(tables)]) == ""
