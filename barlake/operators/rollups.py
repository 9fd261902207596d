"""Reports over merged points: daily bars, bid-ask spreads, stale series and price moves.

Daily bars, spreads and price moves start from the merged bucket (one row
per point, see :func:`barlake.operators.points.merge_points`), so replayed
writes count once; stale series need no merge, as explained below.

* :func:`daily_bars` rolls the five-minute bars of each item up to UTC days:
  first and last price of each side, the day's extremes and summed volumes.
  The merge shuffles by point key, so a popular item is spread over many
  tasks; the daily aggregate then combines partial rows on the map side and
  shuffles one row per task and (series, day).
* :func:`spreads` is the margin between the two price sides of each bar where
  both traded.  It is a projection of the merged points and adds no shuffle.
* :func:`stale_series` finds series whose last point lags the newest point of
  their measurement.  Whether a point exists after the merge only depends on
  whether some write of it set a field, so it reads the stored rows without
  merging: a partial ``max`` per series, then a join to one row per
  measurement.
* :func:`price_moves` compares each five-minute bar's prices with the same
  item's bar one slot earlier.  Each merged bar is sent out twice, once as
  the current bar at its own time and once as the earlier bar of the slot
  after, and the two meet in a group of at most two rows keyed by series and
  time.  No window per series and no self-join: a popular item's bars stay
  spread over tasks by time and the bucket is merged once.

Volumes are summed as ``DECIMAL(38,0)`` and spreads taken as ``DECIMAL(20,0)``
so no sum or difference of 64-bit values can overflow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.merge import any_field_set
from barlake.functions.timefn import utc_day
from barlake.schema import BAR_MEASUREMENT, ITEM_TAG, SLOT_SECONDS

SERIES = ("_measurement", ITEM_TAG)

# The two price fields of a bar.
PRICE_FIELDS = ("avgHighPrice", "avgLowPrice")

DAILY_BAR_COLUMNS = (
    "_measurement", ITEM_TAG, "day", "n_bars", "first_time", "last_time",
    "open_high_price", "close_high_price", "max_high_price",
    "open_low_price", "close_low_price", "min_low_price",
    "high_volume", "low_volume",
)


def _first(field: str) -> F.Column:
    """``field`` at the earliest time where it is set."""
    return F.min_by(F.col(field), F.when(F.col(field).isNotNull(), F.col("_time")))


def _last(field: str) -> F.Column:
    """``field`` at the latest time where it is set."""
    return F.max_by(F.col(field), F.when(F.col(field).isNotNull(), F.col("_time")))


def _total(field: str) -> F.Column:
    return F.sum(F.col(field).cast("decimal(38,0)"))


def daily_bars(merged: DataFrame) -> DataFrame:
    """One row per series and UTC day of merged points.

    ``open_*`` and ``close_*`` are a price side's first and last set value in
    time order (null when the side never traded that day), ``max_high_price``
    and ``min_low_price`` the day's extremes, ``*_volume`` the summed volumes
    and ``n_bars`` the number of points.
    """
    rows = merged.withColumn("day", utc_day(F.col("_time")))
    return rows.groupBy(*SERIES, "day").agg(
        F.count(F.lit(1)).alias("n_bars"),
        F.min("_time").alias("first_time"),
        F.max("_time").alias("last_time"),
        _first("avgHighPrice").alias("open_high_price"),
        _last("avgHighPrice").alias("close_high_price"),
        F.max("avgHighPrice").alias("max_high_price"),
        _first("avgLowPrice").alias("open_low_price"),
        _last("avgLowPrice").alias("close_low_price"),
        F.min("avgLowPrice").alias("min_low_price"),
        _total("highPriceVolume").alias("high_volume"),
        _total("lowPriceVolume").alias("low_volume"),
    )


def spreads(merged: DataFrame) -> DataFrame:
    """``_measurement, itemID, _time, avgHighPrice, avgLowPrice, spread, spread_ratio``.

    One row per merged point where both prices are set.  ``spread`` is high
    minus low; ``spread_ratio`` is the spread as a fraction of the low price,
    null when the low price is zero.
    """
    both = merged.where(F.col("avgHighPrice").isNotNull() & F.col("avgLowPrice").isNotNull())
    spread = F.col("avgHighPrice").cast("decimal(20,0)") - F.col("avgLowPrice").cast("decimal(20,0)")
    ratio = F.when(
        F.col("avgLowPrice") != F.lit(0),
        spread.cast("double") / F.col("avgLowPrice").cast("double"),
    )
    return both.select(
        *SERIES, "_time", "avgHighPrice", "avgLowPrice", spread.alias("spread"), ratio.alias("spread_ratio")
    )


def stale_series(stored: DataFrame, age_seconds: int) -> DataFrame:
    """Series whose last point is ``age_seconds`` or more behind their measurement's newest.

    Columns: ``_measurement, itemID, last_time, newest_time, lag_seconds``.
    Rows whose fields are all null make no point and are ignored.
    """
    present = stored.where(any_field_set()).select(*SERIES, "_time")
    last = present.groupBy(*SERIES).agg(F.max("_time").alias("last_time"))
    newest = last.groupBy("_measurement").agg(F.max("last_time").alias("newest_time"))
    lag_micros = F.unix_micros(F.col("newest_time")) - F.unix_micros(F.col("last_time"))
    joined = last.join(newest, "_measurement")
    return joined.where(lag_micros >= F.lit(age_seconds * 1_000_000)).select(
        *SERIES, "last_time", "newest_time", (lag_micros / F.lit(1_000_000.0)).alias("lag_seconds")
    )


def price_moves(merged: DataFrame, min_move: float, measurement: str = BAR_MEASUREMENT) -> DataFrame:
    """Bars whose price moved by at least ``min_move`` (a share) since the slot before.

    Columns: ``_measurement, itemID, _time, _field, prev_value, _value, move``,
    one row per bar and price field where both bars set the field and the
    earlier value is not zero; ``move`` is ``(value - prev_value) / prev_value``.
    """
    bars = merged.where(F.col("_measurement") == F.lit(measurement))
    shift = F.make_dt_interval(secs=F.lit(SLOT_SECONDS))
    roles = F.inline(F.array(
        F.struct(F.col("_time").alias("_pair_time"), F.lit(False).alias("_earlier")),
        F.struct((F.col("_time") + shift).alias("_pair_time"), F.lit(True).alias("_earlier")),
    ))
    sent = bars.select(*SERIES, *PRICE_FIELDS, roles)
    pairs = sent.groupBy(*SERIES, F.col("_pair_time").alias("_time")).agg(
        *[F.max(F.when(~F.col("_earlier"), F.col(f))).alias(f) for f in PRICE_FIELDS],
        *[F.max(F.when(F.col("_earlier"), F.col(f))).alias(f"prev_{f}") for f in PRICE_FIELDS],
    )
    per_field = pairs.select(
        *SERIES,
        "_time",
        F.inline(F.array(*[
            F.struct(F.lit(f).alias("_field"), F.col(f"prev_{f}").alias("prev_value"), F.col(f).alias("_value"))
            for f in PRICE_FIELDS
        ])),
    )
    valid = per_field.where(
        F.col("_value").isNotNull() & F.col("prev_value").isNotNull() & (F.col("prev_value") != F.lit(0))
    )
    change = F.col("_value").cast("decimal(20,0)") - F.col("prev_value").cast("decimal(20,0)")
    move = change.cast("double") / F.col("prev_value").cast("double")
    scored = valid.select(*SERIES, "_time", "_field", "prev_value", "_value", move.alias("move"))
    return scored.where(F.abs(F.col("move")) >= F.lit(float(min_move)))
