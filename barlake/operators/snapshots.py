"""Operators over feed answers read as JSON snapshots.

Every operator takes the feed (``response_id, slot, page, fetched_at,
status, body``).  Bodies are parsed once per row where the table is scanned
(:func:`barlake.functions.snapshot_json.with_snapshot`) and only the small
results travel through shuffles.  Copies of one attempt share a
``response_id``; operators whose output is per answer drop copies with a
hash ``distinct`` on their narrow result rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.snapshot_json import is_json_object, item_entry, reject_reason, with_computed, with_snapshot
from barlake.functions.timefn import epoch_instant
from barlake.schema import BAR_MEASUREMENT, FIELDS, ITEM_TAG

_ID = ("response_id", "slot", "page")


def parsed(feed: DataFrame) -> DataFrame:
    """The feed with a ``snapshot`` struct column: ``valid, timestamp, data``."""
    return with_snapshot(feed)


def _valid_once(feed: DataFrame) -> DataFrame:
    """Valid answers with their ``snapshot``, without copies, so that only documents are shuffled and never their entries."""
    rows = parsed(feed.select(*_ID, "body")).select(*_ID, "snapshot")
    return rows.where("snapshot.valid").dropDuplicates(["response_id"])


def snapshot_parse(feed: DataFrame) -> DataFrame:
    """One row per answer: ``response_id, slot, page, valid, timestamp, n_items``.

    ``n_items`` counts the entries of ``data`` as written, a repeated key each
    time; it and ``timestamp`` are null unless the answer is valid.
    """
    return parsed(feed).select(
        *_ID,
        F.col("snapshot.valid").alias("valid"),
        F.col("snapshot.timestamp").alias("timestamp"),
        F.when(F.col("snapshot.valid"), F.size("snapshot.data")).cast("bigint").alias("n_items"),
    ).distinct()


def snapshot_rejects(feed: DataFrame) -> DataFrame:
    """Answers that are not valid snapshots, with the first reason that applies.

    Reasons, in order: ``no_body``, ``not_json``, ``not_snapshot`` (JSON but no
    integer timestamp and object data) and ``bad_item``.
    """
    reason = reject_reason(F.col("body"), F.col("snapshot.valid"))
    rows = parsed(feed).select(*_ID, "status", reason.alias("reason"))
    return rows.where(F.col("reason").isNotNull()).distinct()


def snapshot_explode(feed: DataFrame) -> DataFrame:
    """One row per valid answer and ``data`` entry as written, repeated keys included."""
    entries = _valid_once(feed).select(*_ID, F.explode("snapshot.data").alias(ITEM_TAG, "item"))
    return entries.select(*_ID, ITEM_TAG, *[F.col("item")[f].alias(f) for f in FIELDS])


def points_build(feed: DataFrame) -> DataFrame:
    """Tagged points of every valid answer: measurement ``itemData``, item key, document time."""
    timed = _valid_once(feed).select("response_id", epoch_instant(F.col("snapshot.timestamp")).alias("_time"), "snapshot.data")
    entries = timed.where(F.col("_time").isNotNull()).select("response_id", "_time", F.explode("data").alias(ITEM_TAG, "item"))
    return entries.select(
        "response_id",
        F.lit(BAR_MEASUREMENT).alias("_measurement"),
        ITEM_TAG,
        "_time",
        *[F.col("item")[f].alias(f) for f in FIELDS],
    )


def snapshot_keys(feed: DataFrame) -> DataFrame:
    """``response_id, key`` for each distinct top-level key of answers that are JSON objects."""
    keys = feed.select("response_id", F.explode(F.array_distinct(F.when(is_json_object(F.col("body")), F.json_object_keys("body")))).alias("key"))
    return keys.distinct()


def snapshot_item_lookup(feed: DataFrame, item: str = "2") -> DataFrame:
    """One item's fields out of each valid snapshot that holds it, without flattening the rest."""
    rows = with_computed(parsed(feed), item=item_entry(F.col("snapshot.data"), str(item)))
    return rows.where(F.col("item").isNotNull()).select(*_ID, *[F.col("item")[f].alias(f) for f in FIELDS]).distinct()


def response_time_drift(feed: DataFrame) -> DataFrame:
    """Valid answers whose own timestamp differs from the requested slot."""
    rows = parsed(feed).select(*_ID, F.col("snapshot.timestamp").alias("timestamp"))
    rows = rows.where(F.col("timestamp").isNotNull() & (F.col("timestamp") != F.col("slot")))
    return rows.select(*_ID, "timestamp", (F.col("timestamp") - F.col("slot")).alias("drift_seconds")).distinct()


def duplicate_item_keys(feed: DataFrame) -> DataFrame:
    """Valid answers and item keys that occur more than once in their ``data``.

    A cheap per-row test keeps only documents with a repeated key, so the
    counting shuffle sees few rows.
    """
    docs = with_computed(parsed(feed), keys=F.map_keys("snapshot.data")).select(*_ID, "keys")
    docs = docs.where(F.size(F.array_distinct("keys")) < F.size("keys")).distinct()
    keys = docs.select(*_ID, F.explode("keys").alias(ITEM_TAG))
    counted = keys.groupBy(*_ID, ITEM_TAG).agg(F.count(F.lit(1)).alias("occurrences"))
    return counted.where(F.col("occurrences") >= 2)


def fetch_attempts(feed: DataFrame) -> DataFrame:
    """Per slot and page: attempts, valid answers, first and last arrival, last status."""
    rows = parsed(feed).select("slot", "page", "response_id", "fetched_at", "status", F.col("snapshot.valid").alias("valid"))
    return rows.groupBy("slot", "page").agg(
        F.count_distinct("response_id").alias("n_attempts"),
        F.count_distinct(F.when(F.col("valid"), F.col("response_id"))).alias("n_valid"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.max_by("status", F.struct("fetched_at", "response_id")).alias("last_status"),
    )


def raw_table(feed: DataFrame) -> DataFrame:
    """Answers that are JSON objects, as ``response_id, timestamp`` (requested slot), ``page, data`` (body as received)."""
    rows = feed.where(is_json_object(F.col("body"))).select(
        "response_id", F.col("slot").alias("timestamp"), "page", F.col("body").alias("data")
    )
    return rows.dropDuplicates(["response_id"])


def chosen_snapshots(feed: DataFrame) -> DataFrame:
    """For each slot and page, its valid answer with the latest ``fetched_at``, then greatest ``response_id``.

    One row per slot and page; see :func:`latest_per_pair` for how the
    choice stays spread when one slot and page is fetched or copied very often.
    """
    return latest_per_pair(
        typed_answers(feed).where(F.col("valid")), keep=("response_id", "fetched_at", "timestamp", "data")
    ).select("response_id", "slot", "page", "fetched_at", "timestamp", "data")


def typed_answers(feed: DataFrame) -> DataFrame:
    """Every answer with its reading: ``response_id, slot, page, fetched_at, status, valid, reason, timestamp, data``.

    ``reason`` is null for valid answers (see :func:`snapshot_rejects`).
    """
    reason = reject_reason(F.col("body"), F.col("snapshot.valid"))
    return parsed(feed).select(
        *_ID,
        "fetched_at",
        "status",
        F.col("snapshot.valid").alias("valid"),
        reason.alias("reason"),
        F.col("snapshot.timestamp").alias("timestamp"),
        F.col("snapshot.data").alias("data"),
    )


def latest_per_pair(valid: DataFrame, keep: tuple[str, ...] | None = None) -> DataFrame:
    """The row of ``valid`` answers with the latest ``(fetched_at, response_id)`` of each slot and page.

    Columns: ``slot, page`` and ``keep`` (default: every other column).
    Naming only the columns needed keeps the rows carried through the
    aggregate narrow.

    An aggregate, not a window: each task keeps only its best row per pair
    before the shuffle, so the refetches and copies of one pair, however
    many, reach the final task as at most one row per input split, and the
    parse is not repeated for a join back.  Copies share ``response_id`` and
    are equal, so which copy is kept does not matter.
    """
    rest = list(keep) if keep is not None else [c for c in valid.columns if c not in ("slot", "page")]
    best = valid.groupBy("slot", "page").agg(
        F.max_by(F.struct(*rest), F.struct("fetched_at", "response_id")).alias("_best")
    )
    return best.select("slot", "page", *[F.col("_best")[c].alias(c) for c in rest])


def points_of_snapshots(snapshots: DataFrame, keep: tuple[str, ...] = ("slot", "page")) -> DataFrame:
    """``itemData`` points of parsed snapshots at each document's own timestamp, with the columns ``keep``."""
    snapshots = snapshots.where(epoch_instant(F.col("timestamp")).isNotNull())
    entries = snapshots.select(*keep, "timestamp", F.explode("data").alias(ITEM_TAG, "item"))
    return entries.select(
        *keep,
        F.lit(BAR_MEASUREMENT).alias("_measurement"),
        ITEM_TAG,
        epoch_instant(F.col("timestamp")).alias("_time"),
        *[F.col("item")[f].alias(f) for f in FIELDS],
    )


def _entry_has_value(entry):
    return F.greatest(*[entry["value"][f].isNotNull() for f in FIELDS])


def commit_rows(snapshots: DataFrame) -> DataFrame:
    """Ledger rows of loading snapshots: ``slot, page, n_points``.

    ``n_points`` counts distinct item keys with at least one non-null field; an
    empty document commits with 0.
    """
    return snapshots.select("slot", "page", point_count(F.col("data")).alias("n_points")).distinct()


def point_count(data):
    """Distinct item keys of a parsed ``data`` map with at least one non-null field."""
    kept_keys = F.transform(F.filter(F.map_entries(data), _entry_has_value), lambda e: e["key"])
    return F.size(F.array_distinct(kept_keys)).cast("bigint")
