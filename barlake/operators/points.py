"""Points: building them from records, merging repeated writes, long and wide forms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.merge import any_field_set, largest_value, latest_value
from barlake.functions.timefn import normalize_time
from barlake.schema import BAR_MEASUREMENT, FIELDS, ITEM_TAG, KEY


def record_times(records: DataFrame, precision: str = "s") -> DataFrame:
    """``record_id, _time`` per record: epoch seconds win, else the naive UTC wall time."""
    return records.select(
        "record_id",
        normalize_time(F.col("time_epoch"), F.col("time_wall"), precision).alias("_time"),
    )


def points_from_records(records: DataFrame, precision: str = "us") -> DataFrame:
    """Wide point rows from record-form writes, one per usable record.

    ``records`` has ``record_id, measurement, tags, fields, time_epoch,
    time_wall``.  The measurement and the ``itemID`` tag are kept exactly as
    typed; each field is looked up under its exact name.  Records without an
    ``itemID`` tag or without a time give no point (see
    :func:`unusable_records`).
    """
    pts = records.select(
        "record_id",
        F.col("measurement").alias("_measurement"),
        F.try_element_at("tags", F.lit(ITEM_TAG)).alias(ITEM_TAG),
        normalize_time(F.col("time_epoch"), F.col("time_wall"), precision).alias("_time"),
        *[F.try_element_at("fields", F.lit(f)).alias(f) for f in FIELDS],
    )
    return pts.where(F.col(ITEM_TAG).isNotNull() & F.col("_time").isNotNull())


def unusable_records(records: DataFrame) -> DataFrame:
    """Records that give no point, with the reason: ``no_item_tag`` or ``no_time``."""
    reason = F.when(F.try_element_at("tags", F.lit(ITEM_TAG)).isNull(), F.lit("no_item_tag")).when(
        F.col("time_epoch").isNull() & F.col("time_wall").isNull(), F.lit("no_time")
    )
    return records.select("record_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def merge_batch(points: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per key for points of a single write: each field takes its larger non-null value.

    Points whose fields are all null are dropped, as a store keeps no empty point.
    ``by`` adds grouping columns that depend on the key only (such as ``day``).
    """
    merged = points.groupBy(*by, *KEY).agg(*[largest_value(f) for f in FIELDS])
    return merged.where(any_field_set())


def merge_points(
    stored: DataFrame, keep_seq: bool = False, by: tuple[str, ...] = (), order: tuple[str, ...] = ("write_seq",)
) -> DataFrame:
    """Merge the rows of a bucket into one row per point.

    Per field, the non-null value from the row with the greatest ``write_seq``
    wins, ties to the larger value; points left with no field are dropped.
    With ``keep_seq`` the result also has ``write_seq``, the greatest among all
    rows of the point.  The aggregate is partial on the map side, so repeats are
    combined before the shuffle.  ``by`` adds grouping columns that depend on
    the key only (such as ``day``), and ``order`` names other columns that rank writes.
    """
    aggs = [latest_value(f, order) for f in FIELDS]
    if keep_seq:
        aggs.append(F.max("write_seq").alias("write_seq"))
    return stored.groupBy(*by, *KEY).agg(*aggs).where(any_field_set())


def _field_values() -> Column:
    """Generator of one ``(_field, _value)`` row per field.

    A generator keeps its input's partitioning, so a merge followed by a pivot
    back to wide rows shuffles once.
    """
    return F.inline(F.array(*[F.struct(F.lit(f).alias("_field"), F.col(f).alias("_value")) for f in FIELDS]))


def long_rows(points: DataFrame) -> DataFrame:
    """One row per point and non-null field: ``KEY, _field, _value``."""
    return points.select(*KEY, _field_values()).where(F.col("_value").isNotNull())


def pivot_fields(long: DataFrame) -> DataFrame:
    """Long rows back to one wide row per point, null where a field has no row."""
    return long.groupBy(*KEY).agg(
        *[F.max(F.when(F.col("_field") == F.lit(f), F.col("_value"))).alias(f) for f in FIELDS]
    )


def replay_conflicts(stored: DataFrame) -> DataFrame:
    """Points and fields whose stored rows hold two or more distinct non-null values.

    Columns: ``KEY, _field, n_values`` and ``kept_value``, the value the merge keeps.
    One pass over all rows finds, per point, the fields whose least and
    greatest values differ; only the rows of those few points are then
    counted value by value.
    """
    spread = stored.groupBy(*KEY).agg(
        F.greatest(*[(F.min(f) != F.max(f)) for f in FIELDS]).alias("conflict")
    )
    conflicting = spread.where(F.col("conflict")).select(*KEY)
    rows = stored.join(conflicting, list(KEY), "left_semi")
    values = rows.select(*KEY, "write_seq", _field_values()).where(F.col("_value").isNotNull())
    per_field = values.groupBy(*KEY, "_field").agg(
        F.count_distinct("_value").alias("n_values"),
        F.max(F.struct("write_seq", "_value"))["_value"].alias("kept_value"),
    )
    return per_field.where(F.col("n_values") >= 2)


def priced_bars(merged: DataFrame) -> DataFrame:
    """``itemID, _time, price`` of the merged bars with both prices above zero; the price is their mean."""
    high, low = F.col("avgHighPrice"), F.col("avgLowPrice")
    bars = merged.where((F.col("_measurement") == BAR_MEASUREMENT) & (high > 0) & (low > 0))
    return bars.select(ITEM_TAG, "_time", ((high.cast("double") + low.cast("double")) / 2).alias("price"))
