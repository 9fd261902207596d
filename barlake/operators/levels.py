"""Lasting price levels: each item's history cut where its price moved to stay.

The cuts are the best possible ones, not a search for large steps, so a single spike never
opens a level and a slow rise is followed by as many levels as it is worth.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.operators.points import priced_bars
from barlake.schema import ITEM_TAG

#: Bars that a level lasts at least.
MIN_BARS = 12
#: What a level costs, in the unit of differences between log prices.
LEVEL_COST = 0.5

_LEVELS = f"{ITEM_TAG} string, start long, end long, n_bars long, level_price double"


def cut_levels(logs: np.ndarray, min_bars: int = MIN_BARS, level_cost: float = LEVEL_COST) -> list[tuple[int, int]]:
    """Bounds [start, stop) of the stretches that fit a series of log prices at the least cost.

    A stretch costs ``level_cost`` and every bar's distance from the stretch's median.  The
    median is as good as any level, and some price of the series is as good as the median,
    so it is enough to follow each distinct price as a possible level of the running stretch.
    """
    n = len(logs)
    if n < 2 * min_bars:
        return [(0, n)] if n else []
    prices = np.unique(logs)
    total = np.zeros(len(prices))  # distance of all bars so far from each price
    earlier = np.zeros((min_bars, len(prices)))  # the same at each of the last few bars
    running = np.full(len(prices), np.inf)  # least cost so far with each price as the level, less its total
    since = np.zeros(len(prices), np.int64)  # where that level began
    cost, begin = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64)
    cost[0] = 0
    for stop in range(1, n + 1):
        slot, start = stop % min_bars, stop - min_bars
        if start >= 0 and cost[start] < np.inf:
            opened = cost[start] + level_cost - earlier[slot]
            better = opened < running
            running[better], since[better] = opened[better], start
        total += np.abs(prices - logs[stop - 1])
        earlier[slot] = total
        if start >= 0:
            whole = running + total
            best = int(whole.argmin())
            cost[stop], begin[stop] = whole[best], since[best]
    bounds, stop = [], n
    while stop:
        bounds.append((int(begin[stop]), stop))
        stop = int(begin[stop])
    return bounds[::-1]


def _levels(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for item, times, prices in zip(frame[ITEM_TAG], frame["at"], frame["prices"], strict=True):
            logs = np.log(prices)
            rows += [(item, times[a], times[b - 1], b - a, np.exp(np.median(logs[a:b]))) for a, b in cut_levels(logs)]
        yield pd.DataFrame(rows, columns=[ITEM_TAG, "start", "end", "n_bars", "level_price"])


def price_level_shifts(merged: DataFrame) -> DataFrame:
    """One row per lasting level: ``itemID, start_time, end_time, n_bars, level_price``.

    Every priced bar lies in exactly one level of at least :data:`MIN_BARS` bars; an item
    with fewer than twice as many has one level.  ``level_price`` is the median price, on a
    log scale.  Times are those of the level's first and last bar.

    Items are cut independently.  The merge leaves an item one bar per slot, some 105,000 a
    year, so a task's share grows with the length of history and not with the writes.
    """
    bar = F.struct(F.unix_micros("_time").alias("at"), "price")
    items = priced_bars(merged).groupBy(ITEM_TAG).agg(F.array_sort(F.collect_list(bar)).alias("bars"))
    levels = items.select(ITEM_TAG, "bars.at", F.col("bars.price").alias("prices")).mapInPandas(_levels, _LEVELS)
    start, end = (F.timestamp_micros(c).alias(f"{c}_time") for c in ("start", "end"))
    return levels.select(ITEM_TAG, start, end, "n_bars", "level_price")
