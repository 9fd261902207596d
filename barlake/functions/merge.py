"""Aggregate expressions that merge repeated writes of a point.

Stored rows carry a ``write_seq``; later writes have larger values.  Per field,
the merged value is the non-null value of the row with the greatest
``write_seq``, ties going to the larger value, so a later write carrying null
never erases an earlier value and replaying a write changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barlake.schema import FIELDS


def latest_value(field: str, order: tuple[str, ...] = ("write_seq",)) -> Column:
    """Non-null ``field`` of the row that is greatest by ``order`` and then by ``field``."""
    candidate = F.when(F.col(field).isNotNull(), F.struct(*order, F.col(field).alias("v")))
    return F.max(candidate)["v"].alias(field)


def largest_value(field: str) -> Column:
    """Larger non-null value of ``field`` in the group: the rule inside one write."""
    return F.max(F.col(field)).alias(field)


def any_field_set(fields=FIELDS) -> Column:
    """True when at least one of ``fields`` is not null."""
    return F.greatest(*[F.col(f).isNotNull() for f in fields])
