"""Slot grid, pending pairs and the cursor."""

import pytest
from barlake.sources.feed import slot_grid

C = 1617465900
FEED_SCHEMA = "response_id bigint, slot bigint, page int, fetched_at timestamp, status int, body string"
LEDGER_SCHEMA = "slot bigint, page int, n_points bigint, write_seq bigint"


def test_grid_is_half_open_and_anchored(spark):
    assert [r.slot for r in slot_grid(spark, C, C + 900).collect()] == [C, C + 300, C + 600]
    assert [r.slot for r in slot_grid(spark, C + 7, C + 608).collect()] == [C + 7, C + 307, C + 607]
    assert slot_grid(spark, C, C).count() == 0
    assert slot_grid(spark, C, C - 300).count() == 0


def test_long_grid_over_pages_is_exact(spark):
    pages = spark.createDataFrame([(0,), (3,)], "page int")
    from barlake.sources.feed import page_grid

    got = sorted(map(tuple, page_grid(pages, C, C + 5000 * 300 + 1).collect()))
    assert got == sorted((C + 300 * k, p) for k in range(5001) for p in (0, 3))
    assert page_grid(pages, C, C).count() == 0
