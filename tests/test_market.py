"""The market index, prints beside bars and price forecasts, on rows built here and on the small tables."""

import datetime as dt
import math
import os

import pytest

from barlake.operators.market import market_index, price_forecast, prints_against_bars
from barlake.operators.points import merge_points
from barlake.plans import jobs, jobs_sql
from tests.compare import rows_of
from tests.test_reference_sql import duck

START = 1709251200  # 2024-03-01 00:00:00 UTC
SCHEMA = (
    "_measurement string, itemID string, _time timestamp, avgHighPrice bigint, avgLowPrice bigint, "
    "highPriceVolume bigint, lowPriceVolume bigint"
)


def points(spark, rows):
    """Made-up points: (measurement, item, seconds after the start, high, low, high volume, low volume)."""
    at = lambda s: dt.datetime.fromtimestamp(START + s, dt.timezone.utc)
    return spark.createDataFrame([(m, i, at(s), *f) for m, i, s, *f in rows], SCHEMA)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["market_index", "prints_against_bars"])
def test_job_matches_reference_sql(spark, data_root, scale, name):
    tables = os.path.join(data_root, scale)
    got = sorted(rows_of(getattr(jobs, name)(spark, tables)), key=lambda r: r[:2])
    expected = sorted(duck(tables, getattr(jobs_sql, f"{name.upper()}_SQL")), key=lambda r: r[:2])
    assert len(got) == len(expected)
    for row, other in zip(got, expected, strict=True):
        assert row == tuple(pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in other)


def test_index_chains_hours_and_skips_empty_ones(spark):
    big = 2**62
    rows = [
        ("itemData", "2", 0, 100, None, big, 0), ("itemData", "2", 3600, 110, None, 5, 0),
        # Nobody trades from 2:00 to 5:00; then only a newcomer does, then it rises by half.
        ("itemData", "8", 18000, None, 10, None, 1), ("itemData", "8", 21600, None, 15, None, 1),
        # No volume, no price, or not a bar.
        ("itemData", "9", 7200, 5, 0, 0, 3), ("itemPrice", "2", 7200, 5, 5, 5, 5),
    ]
    found = market_index(points(spark, rows)).orderBy("hour").collect()
    assert [(r.price_index, r.n_items) for r in found] == [(100.0, 0), (pytest.approx(110), 1), (pytest.approx(110), 0), (pytest.approx(165), 1)]
    assert market_index(points(spark, rows).limit(0)).count() == 0


def test_prints_take_the_last_finished_bar_however_old(spark):
    bars = [("itemData", "2", 0, 100, 0, 1, 1), ("itemData", "2", 300, None, 50, 1, 1)]
    prints = [("itemPrice", "2", s, 110, 60, 1, 1) for s in (299, 300, 599, 600, 500_000)]
    found = prints_against_bars(points(spark, [*bars, *prints, ("itemPrice", "02", 900, 1, 1, 1, 1)])).orderBy("_time").collect()
    seen = [(r.itemID, r.bar_high, r.bar_low, r.high_gap, r.low_gap) for r in found]
    first, second = ("2", 100, 0, pytest.approx(0.1), None), ("2", None, 50, None, pytest.approx(0.2))
    assert seen == [("2", None, None, None, None), first, first, second, ("02", None, None, None, None), second]


def test_forecast_beats_repeating_the_last_price(spark, data_root):
    path = os.path.join(data_root, "sf0.01", "bucket_points.parquet")
    merged = merge_points(spark.read.parquet(path)).persist()
    series = {}
    for r in merged.where("_measurement = 'itemData' and avgHighPrice > 0 and avgLowPrice > 0").collect():
        series.setdefault(r.itemID, []).append((r._time, (r.avgHighPrice + r.avgLowPrice) / 2))
    times = [t for bars in series.values() for t, _ in bars]
    cut = min(times) + (max(times) - min(times)) * 4 / 5
    last = {}
    for item, bars in series.items():
        bars.sort()
        last |= {(item, t): (mid, before) for (_, before), (t, mid) in zip(bars, bars[1:]) if t >= cut}
    found = {(r.itemID, r._time): (r.mid, r.predicted) for r in price_forecast(merged).collect()}
    assert {k: v[0] for k, v in found.items()} == {k: v[0] for k, v in last.items()}
    error = lambda rows: sum(abs(math.log(p / mid)) for mid, p in rows.values()) / len(rows)
    assert error(found) < error(last)


def test_forecast_ignores_prices_from_its_own_time_on(spark):
    rows = [("itemData", "2", 300 * k, 100 + k % 3, 90, 1, 1) for k in range(20)]
    changed = [*rows[:18], *[(*r[:3], 5000, 4000, 1, 1) for r in rows[18:]]]
    one, other = ([r.predicted for r in price_forecast(points(spark, p)).orderBy("_time").collect()] for p in (rows, changed))
    assert len(one) == 4 and one[:3] == other[:3]
    assert price_forecast(points(spark, rows).limit(0)).count() == 0
