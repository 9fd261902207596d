"""Late-slot alerts, kept daily bars and price spikes against plain versions."""

import datetime as dt
import math
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from barlake.operators.bucket import STORED_COLUMNS
from barlake.operators.episodes import price_spikes
from barlake.operators.points import merge_points
from barlake.schema import STORED_SCHEMA
from barlake.streaming import daily_bars
from tests import model
from tests.compare import rows_of, same_rows
from tests.test_market import points

SCALES = ["sf0.001", "odd"]


def late_by_hand(tables):
    feed = model.table(tables, "feed_responses")
    top, clock = max(r["slot"] for r in feed), max(model.micros(r["fetched_at"]) for r in feed)
    tried, answered = defaultdict(set), set()
    for r in feed:
        pair = r["slot"], r["page"]
        if model.micros(r["fetched_at"]) <= (r["slot"] + 900) * 1_000_000:
            tried[pair].add(r["response_id"])
            if model.classify(r["body"])[0] is None:
                answered.add(pair)
    grid = [(slot, page) for slot in range(model.START, top + 1, 300) for page in {r["page"] for r in feed}]
    return [(*pair, len(tried[pair])) for pair in grid if (pair[0] + 900) * 1_000_000 < clock and pair not in answered]


def bars_by_hand(tables):
    days = defaultdict(list)
    for (measurement, item, at), fields in merged_rows(tables):
        days[measurement, item, dt.datetime.fromtimestamp(at // 1_000_000, dt.timezone.utc).date()].append(fields)
    for key, rows in days.items():
        prices = [p for high, low, *_ in rows for p in (high, low) if p is not None]
        sides = [(p, v) for high, low, hv, lv in rows for p, v in ((high, hv), (low, lv)) if (p or 0) > 0 and (v or 0) > 0]
        volume = sum(v for _, v in sides)
        mean = sum(p * v for p, v in sides) / volume if volume else None
        yield *key, len(rows), max(prices, default=None), min(prices, default=None), volume, mean


def merged_rows(tables):
    found = defaultdict(lambda: [None] * 4)
    for r in model.table(tables, "bucket_points"):
        best = found[r["_measurement"], r["itemID"], model.micros(r["_time"])]
        for k, field in enumerate(model.FIELDS):
            if r[field] is not None:
                best[k] = max(best[k] or (r["write_seq"], r[field]), (r["write_seq"], r[field]))
    return [(key, [b and b[1] for b in best]) for key, best in found.items() if any(best)]


@pytest.mark.parametrize("scale", SCALES)
def test_daily_bars_equal_a_full_recompute(spark, data_root, work_dir, scale):
    stored = spark.read.parquet(os.path.join(data_root, scale, "bucket_points.parquet")).select(*STORED_COLUMNS)
    mixed = F.pmod(F.xxhash64(*STORED_COLUMNS), F.lit(3))
    for part in (stored.where(mixed == 1), stored.where(mixed != 1), stored.where(mixed == 2)):
        part.write.mode("append").parquet(f"{work_dir}/landing")
        stream = spark.readStream.schema(STORED_SCHEMA).parquet(f"{work_dir}/landing")
        daily_bars.start_daily_bars(stream, f"{work_dir}/bucket", f"{work_dir}/bars", f"{work_dir}/checkpoint").awaitTermination()
    daily_bars.compact_daily_bars(spark, f"{work_dir}/bars", f"{work_dir}/compacted")
    expected = sorted(bars_by_hand(os.path.join(data_root, scale)))
    for path in ("bars", "compacted"):
        found = sorted(map(tuple, daily_bars.read_daily_bars(spark, f"{work_dir}/{path}").collect()))
        assert [row[:-1] for row in found] == [row[:-1] for row in expected]
        assert [row[-1] for row in found] == [pytest.approx(row[-1]) for row in expected]


def test_only_touched_days_are_computed_again(spark, work_dir):
    # Made-up writes: two days at first, then a correction of the second.
    rows = points(spark, [("itemData", "2", 0, 10, 8, 1, 1), ("itemData", "2", 86400, 20, 18, 1, 3)]).withColumn("write_seq", F.lit(1).cast("long"))
    fixed = points(spark, [("itemData", "2", 86400, 30, None, None, None)]).withColumn("write_seq", F.lit(2).cast("long"))
    for k, batch in enumerate((rows, fixed)):
        daily_bars.keep_batch(batch, k, f"{work_dir}/bucket", f"{work_dir}/bars")
    assert sorted(r["count"] for r in spark.read.parquet(f"{work_dir}/bars").groupBy("day").count().collect()) == [1, 2]
    found = daily_bars.read_daily_bars(spark, f"{work_dir}/bars").orderBy("day").collect()
    assert [(r.high_price, r.low_price, r.volume, r.mean_price) for r in found] == [(10, 8, 2, 9.0), (30, 18, 4, 21.0)]


def spikes_by_hand(series):
    for item, bars in series.items():
        k = 0
        while k + 1 < len(bars):
            start, price = bars[k]
            end = None
            if 4 * bars[k + 1][1] >= 5 * price or 5 * bars[k + 1][1] <= 4 * price:
                near = (j for j in range(k + 2, len(bars)) if 19 * price <= 20 * bars[j][1] <= 21 * price)
                end = next((j for j in near if bars[j][0] <= start + 3_600_000_000), None)
            if end is None:
                k += 1
                continue
            peak = max(bars[k + 1 : end], key=lambda bar: abs(math.log(bar[1] / price)))
            yield item, start, bars[end][0], price / 2, peak[0], peak[1] / 2
            k = end


def series_of(rows):
    series = defaultdict(list)
    for (measurement, item, at), (high, low, *_) in sorted(rows):
        if measurement == "itemData" and (high or 0) > 0 and (low or 0) > 0:
            series[item].append((at, high + low))
    return series


@pytest.mark.parametrize("scale", SCALES)
def test_spikes_match_a_plain_search(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    found = price_spikes(merge_points(spark.read.parquet(f"{tables}/bucket_points.parquet")))
    assert same_rows(rows_of(found), list(spikes_by_hand(series_of(merged_rows(tables))))) == ""


def test_spikes_that_touch_and_spikes_at_the_limits(spark):
    # Made-up prices: limits are met exactly, gaps vary, and many episodes could overlap.
    rng = random.Random(4)
    prices = {"2": [100, 125, 105, 84, 100, 100], "3": [rng.choice((80, 100, 104, 125, 200)) for _ in range(300)]}
    rows = [("itemData", item, 300 * k * (1 + (item == "3")), p, p, 1, 1) for item, ps in prices.items() for k, p in enumerate(ps)]
    rows += [("itemData", "4", at, p, p, 1, 1) for at, p in ((0, 100), (300, 200), (3600, 100), (7200, 150), (10801, 100))]
    merged = points(spark, rows)
    plain = [((r[0], r[1], model.micros(r[2])), r[3:]) for r in merged.collect()]
    expected = list(spikes_by_hand(series_of(plain)))
    assert same_rows(rows_of(price_spikes(merged)), expected) == ""
    assert len([e for e in expected if e[0] == "3"]) > 20 and len([e for e in expected if e[0] == "4"]) == 1
    assert price_spikes(merged.limit(0)).count() == 0
