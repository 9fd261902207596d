"""Column functions that read feed answers as JSON snapshots.

A feed answer is *valid* when its body is one JSON object with an integer
``timestamp`` and an object ``data`` whose every value is an object holding
the four field keys, each an integer (no fraction or exponent) or null.  Other
keys are ignored.  Everything here is a built-in expression, so parsing runs
inside the JVM on the executors that scan the feed.

Spark's JSON reader keeps every entry of an object read as a map, so a key
repeated in ``data`` gives one map entry per occurrence.  Each body is read
once with an integer-map schema; only bodies that reading cannot fit (broken
ones, or valid ones whose extra item keys hold other types) are read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.schema import FIELDS

_ITEM_STRUCT = "struct<" + ", ".join(f"{f}: bigint" for f in FIELDS) + ">"
_CORRUPT = "_corrupt_record"
_STRICT = {"allowSingleQuotes": "false"}
_PERMISSIVE = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, **_STRICT}

# Fast reading: every item value as a map of integers.  It fits any valid
# document whose extra item keys also hold integers, and tells a missing
# field key (absent from the map) from a null.
FAST_SCHEMA = f"timestamp bigint, data map<string, map<string, bigint>>, {_CORRUPT} string"
# Typed reading: a fraction, an exponent, a quoted number or a non-object item
# does not fit and marks the record corrupt.
TYPED_SCHEMA = f"timestamp bigint, data map<string, {_ITEM_STRUCT}>, {_CORRUPT} string"
# Key reading: tells a missing field key from an explicit null.
ITEM_KEYS_SCHEMA = "data map<string, map<string, string>>"
# Top-level reading: an integer timestamp and an object data, items unchecked.
ENVELOPE_SCHEMA = f"timestamp bigint, data map<string, string>, {_CORRUPT} string"

REJECT_REASONS = ("no_body", "not_json", "not_snapshot", "bad_item")


def is_one_value(body: Column) -> Column:
    """True when ``body`` is a single JSON value with nothing after it.

    Spark's readers stop after the first value.  Inside brackets, alone and before
    another element, a second value, trailing text or a closing bracket changes the count.
    """
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]")))
    followed = F.json_array_length(F.concat(F.lit("["), body, F.lit(",0]")))
    return F.coalesce((alone == 1) & (followed == 2), F.lit(False))


def is_json_object(body: Column) -> Column:
    """True when ``body`` is a single JSON object, whatever its keys."""
    strict = F.from_json(body, f"timestamp string, {_CORRUPT} string", _PERMISSIVE)
    return F.json_object_keys(body).isNotNull() & is_one_value(body) & strict[_CORRUPT].isNull()


def is_json(body: Column) -> Column:
    """True when ``body`` is one JSON value of any kind."""
    return (F.try_parse_json(body).isNotNull() & is_one_value(body)) | is_json_object(body)


def _has_all_fields(item_keys: Column) -> Column:
    present = F.map_contains_key(item_keys, FIELDS[0])
    for f in FIELDS[1:]:
        present = present & F.map_contains_key(item_keys, f)
    return present


def _is_snapshot(typed: Column, keyed: Column, single: Column) -> Column:
    valid = (
        single
        & typed[_CORRUPT].isNull()
        & typed["timestamp"].isNotNull()
        & typed["data"].isNotNull()
        & F.coalesce(F.forall(F.map_values(keyed["data"]), _has_all_fields), F.lit(False))
    )
    return F.coalesce(valid, F.lit(False))


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` plus ``columns``, each computed once however many later columns and filters use it.

    They come out of a generator, so filters on them stay above it and the optimizer cannot
    copy their expressions.
    """
    return df.select("*", F.inline_outer(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def _fields_of(item_map: Column) -> Column:
    return F.struct(*[item_map[f].alias(f) for f in FIELDS])


def with_snapshot(df: DataFrame, body: str = "body", name: str = "snapshot") -> DataFrame:
    """``df`` plus a ``snapshot`` column: ``struct<valid, timestamp, data>``.

    ``timestamp`` and ``data`` are null unless the answer is valid; ``data``
    maps item id to the four typed fields and keeps repeated keys.

    Each body is read once with :data:`FAST_SCHEMA`, which settles every
    document except those it cannot fit (broken ones, and valid ones whose
    extra item keys hold non-integers); only those are read again with the
    typed and key readings.  Readings and validity are computed once
    (:func:`with_computed`); ``data`` is built where a query uses it.
    """
    b = F.col(body)
    fast = with_computed(df, _fast=F.from_json(b, FAST_SCHEMA, _PERMISSIVE), _single=is_one_value(b))
    fast_fits = F.col("_fast").isNotNull() & F.col("_fast")[_CORRUPT].isNull()
    unread = ~fast_fits & b.isNotNull()
    both = with_computed(
        fast,
        _typed=F.when(unread, F.from_json(b, TYPED_SCHEMA, _PERMISSIVE)),
        _keyed=F.when(unread, F.from_json(b, ITEM_KEYS_SCHEMA, _STRICT)),
    )

    fast_data = F.col("_fast")["data"]
    fast_valid = (
        fast_fits
        & F.col("_single")
        & F.col("_fast")["timestamp"].isNotNull()
        & fast_data.isNotNull()
        & F.coalesce(F.forall(F.map_values(fast_data), lambda m: F.coalesce(_has_all_fields(m), F.lit(False))), F.lit(False))
    )
    slow_valid = _is_snapshot(F.col("_typed"), F.col("_keyed"), F.col("_single"))
    judged = with_computed(both, _valid=F.when(fast_fits, F.coalesce(fast_valid, F.lit(False))).otherwise(slow_valid))
    fast_items = F.transform_values(fast_data, lambda _k, m: _fields_of(m))
    snapshot = F.struct(
        F.col("_valid").alias("valid"),
        F.when(F.col("_valid"), F.when(fast_fits, F.col("_fast")["timestamp"]).otherwise(F.col("_typed")["timestamp"])).alias("timestamp"),
        F.when(F.col("_valid"), F.when(fast_fits, fast_items).otherwise(F.col("_typed")["data"])).alias("data"),
    )
    return judged.select(*[F.col(c) for c in df.columns], snapshot.alias(name))


def reject_reason(body: Column, valid: Column) -> Column:
    """The first reason an answer is not a valid snapshot, or null when ``valid``.

    ``valid`` is the answer's ``snapshot.valid``.  The reasons, in order:
    ``no_body``, ``not_json``, ``not_snapshot`` (JSON, but no integer
    timestamp and object data) and ``bad_item``.  The further readings run
    only for answers already known to be invalid.
    """
    envelope = F.from_json(body, ENVELOPE_SCHEMA, _PERMISSIVE)
    envelope_ok = (
        envelope[_CORRUPT].isNull()
        & envelope["timestamp"].isNotNull()
        & envelope["data"].isNotNull()
    )
    return (
        F.when(valid, F.lit(None).cast("string"))
        .when(body.isNull(), F.lit("no_body"))
        .when(~is_json(body), F.lit("not_json"))
        .when(~F.coalesce(envelope_ok, F.lit(False)), F.lit("not_snapshot"))
        .otherwise(F.lit("bad_item"))
    )


def item_entry(data: Column, item: str) -> Column:
    """The fields of ``item`` in a parsed ``data`` map; the later entry when the key repeats."""
    matches = F.filter(F.map_entries(data), lambda e: e["key"] == F.lit(item))
    return F.try_element_at(matches, F.lit(-1))["value"]
