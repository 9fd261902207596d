"""Short price jumps: episodes in which an item's price leaps and soon comes back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.schema import BAR_MEASUREMENT, ITEM_TAG

#: Seconds within which a price must be back.
BACK_SECONDS = 3600

_EPISODES = "array<struct<start_time:timestamp,end_time:timestamp,start_price:double,peak_time:timestamp,peak_price:double>>"


def _jumped(start: Column, price: Column) -> Column:
    """At least 1.25 times or at most 0.8 times the start, in whole numbers."""
    return (4 * price >= 5 * start) | (5 * price <= 4 * start)


def _is_back(start: Column, price: Column) -> Column:
    """0.95 to 1.05 times the start."""
    return (20 * price >= 19 * start) & (20 * price <= 21 * start)


def price_spikes(merged: DataFrame) -> DataFrame:
    """One row per episode: ``itemID, start_time, end_time, start_price, peak_time, peak_price``.

    An episode starts at a bar whose next bar's price is a quarter higher or a fifth lower,
    and ends at the first bar after that one that is within 5% of the start, at most
    :data:`BACK_SECONDS` later.  The peak is the bar in between that lies furthest from the
    start, by ratio.  Episodes of an item don't overlap; the earliest is taken first, and
    the next may start where it ended.  Only bars with both prices above zero count; a
    bar's price is their mean.

    Every bar looks ahead an hour only.  An item's possible episodes are then taken in turn;
    they are few beside its bars, of which a slot has one.
    """
    bars = merged.where((F.col("_measurement") == BAR_MEASUREMENT) & (F.col("avgHighPrice") > 0) & (F.col("avgLowPrice") > 0))
    # Twice the mean price is a whole number, so limits are met exactly.
    price = F.col("avgHighPrice").cast("decimal(20,0)") + F.col("avgLowPrice").cast("decimal(20,0)")
    bars = bars.select(ITEM_TAG, F.unix_micros("_time").alias("at"), F.struct("_time", price.cast("decimal(21,0)").alias("price")).alias("bar"))
    series = Window.partitionBy(ITEM_TAG).orderBy("at")
    bars = bars.withColumn("next", F.lead("bar").over(series))
    hour = series.rangeBetween(Window.currentRow, BACK_SECONDS * 1_000_000)
    bars = bars.withColumn("ahead", F.collect_list("bar").over(hour)).where(_jumped(F.col("bar.price"), F.col("next.price")))

    start = F.col("bar.price")
    back = F.transform("ahead", lambda x, k: F.when((k > 1) & _is_back(start, x["price"]), k))
    bars = bars.withColumn("length", F.array_min(back)).where(F.col("length").isNotNull())
    away = lambda x: F.abs(F.log(x["price"].cast("double") / start.cast("double")))
    between = F.transform(F.slice("ahead", F.lit(2), F.col("length") - 1), lambda x, k: F.struct(away(x).alias("away"), (-k).alias("k"), x.alias("bar")))
    peak, mean = F.array_max(between)["bar"], lambda x: x.cast("double") / 2
    episode = F.struct(
        F.col("bar._time").alias("start_time"), F.get("ahead", "length")["_time"].alias("end_time"), mean(start).alias("start_price"),
        peak["_time"].alias("peak_time"), mean(peak["price"]).alias("peak_price"),
    )
    items = bars.groupBy(ITEM_TAG).agg(F.array_sort(F.collect_list(episode)).alias("possible"))

    def take(taken: Column, x: Column) -> Column:
        free = (F.size(taken) == 0) | (x["start_time"] >= F.try_element_at(taken, F.lit(-1))["end_time"])
        return F.when(free, F.concat(taken, F.array(x))).otherwise(taken)

    taken = F.aggregate("possible", F.array().cast(_EPISODES), take)
    return items.select(ITEM_TAG, F.inline(taken))
