"""The market as a whole, and single trades and prices measured against it.

* :func:`market_index` chains the hourly price level of all items, each weighted by the
  volume it traded in the hour before.
* :func:`prints_against_bars` sets every trade print beside its item's last finished bar.
* :func:`price_forecast` learns from early bars what an item's next price will be.

All start from merged points (see :func:`barlake.operators.points.merge_points`).  Prints
may pile up on one item without limit, so they are matched within a day, and only one row
per item and day is carried from day to day.  Bars of an item are at most one per slot
after the merge, so a window may order them item by item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.timefn import utc_day
from barlake.schema import BAR_MEASUREMENT, ITEM_TAG, PRINT_MEASUREMENT, SLOT_SECONDS

HOUR_SECONDS = 3600
FIRST_INDEX = 100.0

#: Numbers of earlier prices whose median a forecast may lean to, and how far it may.
FORECAST_SPANS = (3, 5, 9, 15)
FORECAST_WEIGHTS = tuple(k / 10 for k in range(11))


def _hourly_prices(merged: DataFrame) -> DataFrame:
    """``itemID, hour, price, volume``: volume-weighted price of an item in a UTC hour."""
    sides = [(F.col(f"avg{s}Price").cast("double"), F.col(f"{s.lower()}PriceVolume").cast("double")) for s in ("High", "Low")]
    traded = [F.when((price > 0) & (volume > 0), F.struct((price * volume).alias("value"), volume.alias("volume"))) for price, volume in sides]
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("_time") / HOUR_SECONDS) * HOUR_SECONDS)
    rows = merged.where(F.col("_measurement") == BAR_MEASUREMENT).select(ITEM_TAG, hour.alias("hour"), F.explode(F.array_compact(F.array(*traded))).alias("side"))
    sums = rows.groupBy(ITEM_TAG, "hour").agg(F.sum("side.value").alias("value"), F.sum("side.volume").alias("volume"))
    return sums.select(ITEM_TAG, "hour", (F.col("value") / F.col("volume")).alias("price"), "volume")


def market_index(merged: DataFrame) -> DataFrame:
    """``hour, price_index, n_items``: one row per UTC hour in which any item traded.

    The first hour has index 100.  Each later one multiplies the index of the row before by
    the change in price of the ``n_items`` items that traded in both, weighted by their
    earlier volume; without such items the index stays.
    """
    prices = _hourly_prices(merged)
    # One row per hour of history: few, however many items trade.
    hours = prices.select("hour").distinct().withColumn("n", F.row_number().over(Window.orderBy("hour")))
    prices = prices.join(hours, "hour")
    # Each price is sent out for its own hour and as the earlier price of the next one.
    roles = F.inline(F.array(
        F.struct(F.col("n").alias("at"), F.lit(False).alias("earlier")),
        F.struct((F.col("n") + 1).alias("at"), F.lit(True).alias("earlier")),
    ))
    pairs = prices.select(ITEM_TAG, "price", "volume", roles).groupBy(ITEM_TAG, "at").agg(
        F.max(F.when(~F.col("earlier"), F.col("price"))).alias("price"),
        F.max(F.when(F.col("earlier"), F.col("price"))).alias("before"),
        F.max(F.when(F.col("earlier"), F.col("volume"))).alias("volume"),
    )
    both = pairs.where(F.col("price").isNotNull() & F.col("before").isNotNull())
    changes = both.groupBy(F.col("at").alias("n")).agg(
        (F.sum(F.col("price") * F.col("volume")) / F.sum(F.col("before") * F.col("volume"))).alias("change"),
        F.count("*").alias("n_items"),
    )
    so_far = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    return hours.join(changes, "n", "left").select(
        "hour",
        (FIRST_INDEX * F.product(F.coalesce("change", F.lit(1.0))).over(so_far)).alias("price_index"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
    )


def _gap(price: str, bar_price: str) -> Column:
    """How far a price lies above the bar's, as a share of the bar's."""
    return F.when(F.col(bar_price) != 0, F.col(price).cast("double") / F.col(bar_price).cast("double") - 1)


def prints_against_bars(merged: DataFrame) -> DataFrame:
    """One row per trade print with the last bar of its item that had ended by then.

    Columns: ``itemID, _time, avgHighPrice, avgLowPrice, bar_time, bar_high, bar_low,
    high_gap, low_gap``.  A bar ends a slot after its time and may be any age; a print
    without one keeps its row.
    """
    is_bar = F.col("_measurement") == BAR_MEASUREMENT
    ended = F.col("_time") + F.make_dt_interval(secs=F.lit(SLOT_SECONDS))
    rows = merged.where(F.col("_measurement").isin(BAR_MEASUREMENT, PRINT_MEASUREMENT)).select(
        ITEM_TAG, "_time", "avgHighPrice", "avgLowPrice", (~is_bar).alias("is_print"),
        F.when(is_bar, ended).otherwise(F.col("_time")).alias("at"),
        F.when(is_bar, F.struct(F.col("_time").alias("time"), F.col("avgHighPrice").alias("high"), F.col("avgLowPrice").alias("low"))).alias("bar"),
    )
    rows = rows.withColumn("day", utc_day(F.col("at")))

    # The bar that each day starts with: the last of the days before.
    last_of_day = rows.groupBy(ITEM_TAG, "day").agg(F.max("bar").alias("bar"))
    before = Window.partitionBy(ITEM_TAG).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening = last_of_day.select(ITEM_TAG, "day", F.last("bar", ignorenulls=True).over(before).alias("opening"))

    # A bar that ends just as a print is made counts, so it comes first.
    same_day = Window.partitionBy(ITEM_TAG, "day").orderBy("at", "is_print").rowsBetween(Window.unboundedPreceding, 0)
    prints = rows.withColumn("bar", F.last("bar", ignorenulls=True).over(same_day)).where("is_print")
    found = prints.join(opening, [ITEM_TAG, "day"]).withColumn("bar", F.coalesce("bar", "opening"))
    found = found.select(
        ITEM_TAG, "_time", "avgHighPrice", "avgLowPrice",
        F.col("bar.time").alias("bar_time"), F.col("bar.high").alias("bar_high"), F.col("bar.low").alias("bar_low"),
    )
    return found.select("*", _gap("avgHighPrice", "bar_high").alias("high_gap"), _gap("avgLowPrice", "bar_low").alias("low_gap"))


def _median(values: Column) -> Column:
    ordered, n = F.sort_array(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def price_forecast(merged: DataFrame) -> DataFrame:
    """``itemID, _time, mid, predicted`` for the bars of the last fifth of the time span.

    ``mid`` is the mean of a bar's two prices, both above zero.  The forecast lies between
    the item's previous mid and the median of its last few, on a log scale; how many, and
    how far it leans to them, is what did best on the bars before that fifth.  Only bars
    before a bar's own time tell its forecast.  An item's first bar has none and no row.
    """
    bars = merged.where((F.col("_measurement") == BAR_MEASUREMENT) & (F.col("avgHighPrice") > 0) & (F.col("avgLowPrice") > 0))
    mid = (F.col("avgHighPrice").cast("double") + F.col("avgLowPrice").cast("double")) / 2
    earlier = Window.partitionBy(ITEM_TAG).orderBy("_time").rowsBetween(-max(FORECAST_SPANS), -1)
    bars = bars.select(ITEM_TAG, "_time", mid.alias("mid"))
    seen = bars.withColumn("past", F.reverse(F.collect_list(F.log("mid")).over(earlier))).withColumn(
        "last", F.lag("mid").over(Window.partitionBy(ITEM_TAG).orderBy("_time"))
    ).where(F.size("past") > 0)

    def forecast(span: int, weight: float) -> Column:
        last = F.get("past", F.lit(0))
        return last + weight * (_median(F.slice("past", 1, span)) - last)

    first, last = bars.agg(F.min(F.unix_micros("_time")), F.max(F.unix_micros("_time"))).first()
    if first is None:
        return bars.withColumn("predicted", F.col("mid"))
    late = 5 * (F.unix_micros("_time") - first) >= 4 * (last - first)
    choices = [(span, weight) for span in FORECAST_SPANS for weight in FORECAST_WEIGHTS]
    errors = seen.where(~late).agg(*[F.avg(F.abs(forecast(*c) - F.log("mid"))) for c in choices]).first()
    best = min(zip(errors, choices), key=lambda e: e[0])[1] if errors[0] is not None else (1, 0.0)
    predicted = F.exp(forecast(*best)) if best[1] else F.col("last")
    return seen.where(late).select(ITEM_TAG, "_time", "mid", predicted.alias("predicted"))
