"""Price levels and items that move together, against plain searches over all cuts and all pairs."""

import math
import os
import random
import statistics

import numpy as np
import pytest

from barlake.operators import companions
from barlake.operators.companions import comoving_items
from barlake.operators.levels import LEVEL_COST, MIN_BARS, cut_levels, price_level_shifts
from barlake.operators.points import merge_points
from tests.compare import rows_of
from tests.test_alerts_and_episodes import merged_rows, series_of
from tests.test_market import points

SCALES = ["sf0.001", "odd"]


def cost_of(logs):
    level = statistics.median(logs)
    return LEVEL_COST + sum(abs(x - level) for x in logs)


def least_cost(logs):
    """Cost of the best cuts, by trying every place for the last one."""
    if len(logs) < 2 * MIN_BARS:
        return cost_of(logs)
    best = [0.0] + [math.inf] * len(logs)
    for stop in range(MIN_BARS, len(logs) + 1):
        best[stop] = min(best[start] + cost_of(logs[start:stop]) for start in range(stop - MIN_BARS + 1) if best[start] < math.inf)
    return best[-1]


@pytest.mark.parametrize("seed", range(6))
def test_cuts_cost_the_least(seed):
    # Made-up prices: levels of random length with single spikes, few and many distinct values.
    rng = random.Random(seed)
    logs = []
    while len(logs) < 23 + 30 * seed:
        level = rng.uniform(3, 4)
        logs += [round(level + rng.gauss(0, 0.05) + (rng.random() < 0.05), 1 + seed % 3) for _ in range(rng.randrange(5, 40))]
    bounds = cut_levels(np.array(logs))
    assert [a for a, _ in bounds] == [0, *(b for _, b in bounds[:-1])] and bounds[-1][1] == len(logs)
    assert len(bounds) == 1 or min(b - a for a, b in bounds) >= MIN_BARS
    assert math.isclose(sum(cost_of(logs[a:b]) for a, b in bounds), least_cost(logs), rel_tol=1e-9)


@pytest.mark.parametrize("scale", SCALES)
def test_levels_cover_every_bar_at_the_least_cost(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    levels = {}
    for item, start, end, n, price in rows_of(price_level_shifts(merge_points(spark.read.parquet(f"{tables}/bucket_points.parquet")))):
        levels.setdefault(item, []).append((start, end, n, price))
    series = series_of(merged_rows(tables))
    assert levels.keys() == series.keys()
    for item, bars in series.items():
        total, at = 0.0, 0
        for start, end, n, price in sorted(levels[item]):
            part = bars[at : at + n]
            logs = [math.log(p / 2) for _, p in part]
            assert (part[0][0], part[-1][0]) == (start, end) and math.isclose(price, math.exp(statistics.median(logs)))
            total, at = total + cost_of(logs), at + n
        assert at == len(bars) and math.isclose(total, least_cost([math.log(p / 2) for _, p in bars]), rel_tol=1e-9)


def test_a_spike_is_no_level(spark):
    # Made-up prices: one spike, then a lasting rise.
    prices = [100] * 20 + [900] + [100] * 9 + [200] * 30
    merged = points(spark, [("itemData", "2", 300 * k, p, p, 1, 1) for k, p in enumerate(prices)])
    found = price_level_shifts(merged).orderBy("start_time").collect()
    assert [(r.n_bars, round(r.level_price, 6)) for r in found] == [(30, 100), (30, 200)]
    assert price_level_shifts(merged.limit(0)).count() == 0


def pairs_by_hand(series):
    """All pairs of items whose quarterly moves correlate at 0.9 or more."""
    quarter = 900_000_000
    times = [at for bars in series.values() for at, _ in bars]
    if not times:
        return {}
    moves = {}
    for item, bars in series.items():
        if len(bars) >= 10:
            prices = []
            for end in range(min(times) // quarter + 1, max(times) // quarter + 2):
                seen = [price for at, price in bars if at < end * quarter]
                prices.append(seen[-1] if seen else bars[0][1])
            if len(set(prices)) > 1:
                moves[item] = np.diff(np.log(prices))
    names = sorted(moves)
    table = np.atleast_2d(np.corrcoef([moves[x] for x in names])) if names else np.empty((0, 0))
    return {(a, b): table[i, j] for i, a in enumerate(names) for j, b in enumerate(names) if i < j and table[i, j] >= 0.9}


def check_pairs(found, expected):
    found = {(a, b): correlation for a, b, correlation in rows_of(found)}
    assert found.keys() <= expected.keys() and len(found) >= 0.95 * len(expected)
    assert all(math.isclose(found[pair], expected[pair], abs_tol=1e-9) for pair in found)


@pytest.mark.parametrize("scale", SCALES)
def test_companions_are_those_of_all_pairs(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    found = comoving_items(merge_points(spark.read.parquet(f"{tables}/bucket_points.parquet")))
    check_pairs(found, pairs_by_hand(series_of(merged_rows(tables))))


def test_companions_among_families(spark):
    # Made-up prices: families follow a price of their own more or less closely; some items start late or never move.
    rng = random.Random(5)
    rows = []
    for family in range(6):
        base = [10_000]
        for _ in range(119):
            base.append(base[-1] * math.exp(rng.gauss(0, 0.05)))
        for member in range(8):
            late = 40 if member == 7 else 0
            for k in range(late, 120):
                price = int(base[k] * math.exp(rng.gauss(0, 0.004 * member))) + 1
                rows.append(("itemData", f"{family}{member}", 300 * k, price, price, 1, 1))
    rows += [("itemData", "still", 300 * k, 5, 5, 1, 1) for k in range(50)] + [("itemData", "short", 300 * k, 5 + k, 5, 1, 1) for k in range(9)]
    merged = points(spark, rows)
    expected = pairs_by_hand(series_of([((m, item, 1_000_000 * at), values) for m, item, at, *values in rows]))
    assert 40 < len(expected) < 300
    check_pairs(comoving_items(merged), expected)
    assert comoving_items(merged.limit(0)).count() == comoving_items(merged.where("itemID = 'still'")).count() == 0


def test_workers_are_given_few_items_at_once(spark, monkeypatch):
    sign = companions._sign

    def watched(*args):
        def checked(frames):
            for frame in frames:
                assert len(frame) <= 5
                yield from sign(*args)(iter([frame]))

        return checked

    monkeypatch.setattr(companions, "_sign", watched)
    monkeypatch.setattr(companions, "_BATCH_BYTES", 2000)
    prices = spark.range(40 * 60).selectExpr(
        "'itemData' AS _measurement", "cast(id % 40 AS string) AS itemID", "timestamp_seconds(900 * (id div 40)) AS _time",
        "1000 + (id div 40) * (id div 40) % 17 AS avgHighPrice", "1000L AS avgLowPrice",
    )
    assert comoving_items(prices.coalesce(1)).count() == 40 * 39 // 2
