"""Turning Spark results into plain tuples comparable with the Python model."""

from __future__ import annotations

import datetime as dt

from tests.model import micros


def plain(value):
    if isinstance(value, dt.datetime):
        return micros(value)
    return value


def rows_of(df):
    return [tuple(plain(v) for v in r) for r in df.collect()]


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def same_rows(actual, expected):
    """Multiset equality of row tuples; returns a short difference report or ''."""
    a = sorted(actual, key=_sort_key)
    e = sorted(expected, key=_sort_key)
    if a == e:
        return ""
    sa, se = set(a), set(e)
    missing = [r for r in e if r not in sa][:5]
    extra = [r for r in a if r not in se][:5]
    return f"{len(a)} rows vs {len(e)} expected; missing {missing}; extra {extra}"
