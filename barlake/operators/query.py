"""Row filters and projections of the history query: time range, tag filter, keep."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.timefn import resolve_bound, utc_now
from barlake.operators.bucket import day_bounds
from barlake.schema import ITEM_TAG


def time_range(df: DataFrame, start: dt.datetime, stop: dt.datetime, column: str = "_time") -> DataFrame:
    """Rows with ``start <= column < stop``; ``start >= stop`` gives none.

    Both bounds are literals, so Parquet receives them as pushed filters; when
    the rows carry the ``day`` partition column the touched days prune folders.
    """
    if start >= stop:
        return df.where(F.lit(False))
    cond = (F.col(column) >= F.lit(start)) & (F.col(column) < F.lit(stop))
    if "day" in df.columns and column == "_time":
        first, last = day_bounds(start, stop)
        cond = (F.col("day") >= F.lit(first)) & (F.col("day") <= F.lit(last)) & cond
    return df.where(cond)


def range_absolute(df: DataFrame, start, stop=None, now: dt.datetime | None = None) -> DataFrame:
    """Rows from ``start`` up to ``stop``; without a stop, up to the moment of the query."""
    now = now or utc_now()
    return time_range(df, resolve_bound(start, now), resolve_bound(stop, now) if stop is not None else now)


def range_relative(df: DataFrame, start="-10h", now: dt.datetime | None = None, stop=None) -> DataFrame:
    """Rows in a look-back period such as ``-10h`` ending at ``now`` (or at ``stop``)."""
    now = now or utc_now()
    end = resolve_bound(stop, now) if stop is not None else now
    return time_range(df, resolve_bound(start, now), end)


def tag_values(values) -> list[str]:
    """Tag values as strings; a single value may be given alone."""
    if isinstance(values, (str, int)):
        values = [values]
    return [str(v) for v in values]


def tag_filter(df: DataFrame, values, tag: str = ITEM_TAG) -> DataFrame:
    """Rows whose ``tag`` equals one of ``values`` exactly; numbers are compared as strings."""
    return df.where(F.col(tag).isin(tag_values(values)))


def keep_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Project to the listed columns that exist, in list order; absent names are ignored."""
    present = set(df.columns)
    return df.select(*[F.col(f"`{n}`") for n in names if n in present])
