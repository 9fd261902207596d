"""Daily bars, spreads and stale series on rows built here, odd ones included."""

import datetime as dt
from decimal import Decimal

from barlake.operators import points as pt
from barlake.operators import rollups as ru
from tests.model import micros

UTC = dt.timezone.utc
DAY = 1709251200  # 2024-03-01 00:00:00 UTC
SCHEMA = (
    "write_seq bigint, _measurement string, itemID string, _time timestamp, "
    "avgHighPrice bigint, avgLowPrice bigint, highPriceVolume bigint, lowPriceVolume bigint"
)
BIG = 2**63 - 1


def ts(seconds):
    return dt.datetime.fromtimestamp(seconds, UTC)


def stored_rows(spark):
    rows = [
        # Item 2, first day: the 00:00 bar is written twice, the later write wins.
        (1, "itemData", "2", ts(DAY), 100, 90, 10, 20),
        (2, "itemData", "2", ts(DAY), 105, None, None, None),
        (1, "itemData", "2", ts(DAY + 300), None, 80, 5, None),
        (1, "itemData", "2", ts(DAY + 600), 120, 95, None, 7),
        # Last second of the first day and first second of the next.
        (1, "itemData", "2", ts(DAY + 86399), 110, 99, 1, 1),
        (1, "itemData", "2", ts(DAY + 86400), 130, 0, 2, 2),
        # Item 6: one bar, only volumes; then a row with no field, which makes no point.
        (1, "itemData", "6", ts(DAY + 300), None, None, 3, 4),
        (1, "itemData", "6", ts(DAY + 900), None, None, None, None),
        # Volumes near the top of the 64-bit range must not overflow when summed.
        (1, "itemData", "8", ts(DAY), -5, 5, BIG, BIG),
        (1, "itemData", "8", ts(DAY + 300), BIG, -BIG, BIG, BIG),
        # Trade prints keep their own measurement.
        (1, "itemPrice", "2", ts(DAY + 7), 101, 100, 1, 1),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_daily_bars(spark):
    bars = ru.daily_bars(pt.merge_points(stored_rows(spark))).select(*ru.DAILY_BAR_COLUMNS)
    got = {(r._measurement, r.itemID, r.day.isoformat()): tuple(r)[3:] for r in bars.collect()}
    first, second = dt.date(2024, 3, 1).isoformat(), dt.date(2024, 3, 2).isoformat()
    assert set(got) == {
        ("itemData", "2", first), ("itemData", "2", second), ("itemData", "6", first),
        ("itemData", "8", first), ("itemPrice", "2", first),
    }
    # 00:00 takes 105 (later write) but keeps low 90 from the first write; 00:05 has no high.
    day_one = got[("itemData", "2", first)]
    assert day_one[0] == 4
    assert (micros(day_one[1]), micros(day_one[2])) == (DAY * 10**6, (DAY + 86399) * 10**6)
    assert day_one[3:] == (105, 110, 120, 90, 99, 80, Decimal(16), Decimal(28))
    assert got[("itemData", "2", second)][3:] == (130, 130, 130, 0, 0, 0, Decimal(2), Decimal(2))
    assert got[("itemData", "6", first)][0] == 1
    assert got[("itemData", "6", first)][3:] == (None, None, None, None, None, None, Decimal(3), Decimal(4))
    assert got[("itemData", "8", first)][3:] == (-5, BIG, BIG, 5, -BIG, -BIG, Decimal(2 * BIG), Decimal(2 * BIG))
    assert got[("itemPrice", "2", first)][0] == 1


def test_spreads(spark):
    rows = ru.spreads(pt.merge_points(stored_rows(spark))).collect()
    got = {(r._measurement, r.itemID, int(r._time.replace(tzinfo=UTC).timestamp()) - DAY): r for r in rows}
    # Bars missing a side (item 2 at 00:05, item 6) give no spread.
    assert set(got) == {
        ("itemData", "2", 0), ("itemData", "2", 600), ("itemData", "2", 86399), ("itemData", "2", 86400),
        ("itemData", "8", 0), ("itemData", "8", 300), ("itemPrice", "2", 7),
    }
    assert (got[("itemData", "2", 0)].spread, got[("itemData", "2", 0)].spread_ratio) == (15, 15 / 90)
    assert got[("itemData", "2", 86400)].spread == 130 and got[("itemData", "2", 86400)].spread_ratio is None
    assert got[("itemData", "8", 0)].spread == -10 and got[("itemData", "8", 0)].spread_ratio == -2.0
    assert got[("itemData", "8", 300)].spread == Decimal(2 * BIG)


def test_stale_series(spark):
    # Newest itemData point is DAY + 86400; items 6 and 8 last reported at DAY + 300, and
    # item 6's all-null row at DAY + 900 does not count.
    stale = ru.stale_series(stored_rows(spark), age_seconds=86100)
    got = {(r._measurement, r.itemID): r.lag_seconds for r in stale.collect()}
    assert got == {("itemData", "6"): 86100.0, ("itemData", "8"): 86100.0}
    assert ru.stale_series(stored_rows(spark), age_seconds=86101).count() == 0
    everything = ru.stale_series(stored_rows(spark), age_seconds=0).collect()
    assert len(everything) == 4


def test_price_moves(spark):
    rows = [
        # Item 2: +50% high at 00:05; at 00:10 the low side was zero one slot before.
        (1, "itemData", "2", ts(DAY), 100, 0, 1, 1),
        (1, "itemData", "2", ts(DAY + 300), 150, 80, 1, 1),
        (1, "itemData", "2", ts(DAY + 600), 150, 20, 1, 1),
        # A gap of two slots is not a move from the slot before.
        (1, "itemData", "2", ts(DAY + 1200), 10, 20, 1, 1),
        # Exactly -25% across midnight counts; the later write of the earlier bar is the one compared.
        (1, "itemData", "6", ts(DAY + 86100), 400, None, 1, 1),
        (2, "itemData", "6", ts(DAY + 86100), 200, None, None, None),
        (1, "itemData", "6", ts(DAY + 86400), 150, 7, 1, 1),
        # Trade prints are not bars.
        (1, "itemPrice", "2", ts(DAY), 100, 100, 1, 1),
        (1, "itemPrice", "2", ts(DAY + 300), 900, 900, 1, 1),
    ]
    moves = ru.price_moves(pt.merge_points(spark.createDataFrame(rows, SCHEMA)), 0.25)
    got = {(r.itemID, micros(r._time) // 10**6 - DAY, r._field): (r.prev_value, r._value, r.move) for r in moves.collect()}
    assert got == {
        ("2", 300, "avgHighPrice"): (100, 150, 0.5),
        ("2", 600, "avgLowPrice"): (80, 20, -0.75),
        ("6", 86400, "avgHighPrice"): (200, 150, -0.25),
    }
