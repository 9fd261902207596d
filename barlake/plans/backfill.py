"""Batch loading of the recorded feed into a bucket, resumable through the ledger.

A run finds the slot and page pairs that have no ledger row, loads each one's
chosen valid answer (the latest ``fetched_at``, then greatest
``response_id``), appends the points under one new ``write_seq`` and only then
appends the ledger rows.  Answers whose points no timestamp can hold are quarantined
but committed.  Invalid answers are quarantined and their pairs stay
pending.  A run that stops between the two writes leaves points without a
ledger row; the rerun loads those pairs again and the merge on read makes the
repeat harmless.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.functions.timefn import epoch_instant
from barlake.operators.bucket import clustered, next_write_seq, read_bucket, write_batch, write_rows
from barlake.operators.ledger import append_ledger, append_rejects, ledger_gaps, read_ledger
from barlake.operators.points import merge_batch, merge_points
from barlake.operators.snapshots import (
    chosen_snapshots,
    commit_rows,
    latest_per_pair,
    points_of_snapshots,
    typed_answers,
)
from barlake.schema import FIELDS, KEY
from barlake.session import new_work_dir
from barlake.sources.paths import path_exists, remove_path


def feed_to_points(feed: DataFrame) -> DataFrame:
    """Points of the whole feed as one write: one chosen answer per slot and page.

    Shared keys, from a repeated item key or from two documents, merge per
    field to the larger non-null value; empty points are dropped.
    """
    return merge_batch(points_of_snapshots(chosen_snapshots(feed)).select(*KEY, *FIELDS))


def slot_commit_rows(feed: DataFrame) -> DataFrame:
    """Ledger rows ``slot, page, n_points`` that loading the chosen valid answers commits."""
    return commit_rows(chosen_snapshots(feed))


@dataclass
class BackfillReport:
    """What one backfill run did."""

    write_seq: int | None
    pairs_pending: int
    pairs_loaded: int
    rejected: int


def seed_bucket(stored: DataFrame, bucket_dir: str) -> None:
    """Create a bucket folder holding the given stored rows as they are."""
    write_rows(clustered(stored.select(*KEY, *FIELDS, "write_seq")), bucket_dir, mode="errorifexists")


def stored_points(spark: SparkSession, bucket_dir: str, base_points: DataFrame | None = None) -> DataFrame | None:
    """Rows of a bucket: its folder (when written) on top of an optional read-only base table."""
    layers = [base_points.select(*KEY, *FIELDS, "write_seq")] if base_points is not None else []
    if path_exists(spark, bucket_dir):
        layers.append(read_bucket(spark, bucket_dir).select(*KEY, *FIELDS, "write_seq"))
    if not layers:
        return None
    rows = layers[0]
    for layer in layers[1:]:
        rows = rows.unionByName(layer)
    return rows


def run_write_seq(ledger: DataFrame, stored: DataFrame | None, exact: bool) -> int:
    """``write_seq`` for a run: above every committed write and no earlier than the clock.

    Writers stamp points from the clock, so the clock and the ledger bound
    every stored ``write_seq``.  ``exact`` also scans the stored rows'
    ``write_seq`` column, for buckets written by other means.
    """
    seq = next_write_seq(ledger)
    if exact and stored is not None:
        seq = max(seq, next_write_seq(stored))
    return seq


def incremental_backfill(
    spark: SparkSession,
    feed: DataFrame,
    bucket_dir: str,
    ledger_dir: str,
    start: int,
    now: int,
    quarantine_dir: str | None = None,
    exact_seq: bool = True,
    settle_seconds: int = 0,
    base_points: DataFrame | None = None,
    base_ledger: DataFrame | None = None,
) -> BackfillReport:
    """Load every pending slot and page of ``[start, now)`` from ``feed`` into ``bucket_dir``.

    ``base_points`` and ``base_ledger`` are earlier, read-only layers of the
    same bucket and ledger (tables written by another loader, say): they
    count as stored and committed, and new rows go to the folders only, so an
    existing store is extended without being copied.

    The pending answers are parsed once into a staging table in the work
    folder; the choice of answer per pair is staged too, so the point write
    and the ledger rows derive from one copy and cannot disagree.
    ``settle_seconds`` holds back the slots of the last seconds before
    ``now``, whose answers may still be incomplete; they stay pending for a
    later run.
    """
    ledger = read_ledger(spark, ledger_dir)
    if base_ledger is not None:
        ledger = ledger.unionByName(base_ledger.select(*ledger.columns))
    pending = ledger_gaps(feed, ledger, start, now - settle_seconds)
    first_slot, n_pending = pending.agg(F.min("slot"), F.count(F.lit(1))).first()
    if first_slot is None:
        return BackfillReport(None, 0, 0, 0)
    seq = run_write_seq(ledger, stored_points(spark, bucket_dir, base_points), exact_seq)

    # A literal lower bound reaches the feed scan; the semi-join keeps pending
    # pairs only and becomes a broadcast at run time when they are few.
    todo = feed.where(F.col("slot") >= F.lit(first_slot)).join(pending, ["slot", "page"], "left_semi")
    typed_dir, chosen_dir = new_work_dir(spark, "backfill-typed"), new_work_dir(spark, "backfill-chosen")
    try:
        typed_answers(todo).write.parquet(typed_dir)
        typed = spark.read.parquet(typed_dir)

        rejected = 0
        if quarantine_dir is not None:
            # A valid answer whose time no timestamp can hold commits its slot, but none of its points can be stored.
            no_time = F.when(F.col("valid") & epoch_instant(F.col("timestamp")).isNull(), F.lit("unusable_time"))
            rejects = typed.select("response_id", "slot", "page", "status", F.coalesce("reason", no_time).alias("reason"))
            rejects = rejects.where(F.col("reason").isNotNull())
            append_rejects(rejects.withColumn("write_seq", F.lit(seq)), quarantine_dir)
            rejected = rejects.select("response_id").distinct().count()

        latest_per_pair(typed.where(F.col("valid")), keep=("timestamp", "data")).write.parquet(chosen_dir)
        chosen = spark.read.parquet(chosen_dir)
        loaded = chosen.count()  # one row per slot and page
        if loaded == 0:
            return BackfillReport(None, int(n_pending), 0, rejected)

        write_batch(points_of_snapshots(chosen).select(*KEY, *FIELDS), bucket_dir, seq)
        append_ledger(commit_rows(chosen), ledger_dir, seq)
        return BackfillReport(seq, int(n_pending), loaded, rejected)
    finally:
        for staged in (typed_dir, chosen_dir):
            remove_path(spark, staged)


def read_merged(spark: SparkSession, bucket_dir: str, base_points: DataFrame | None = None) -> DataFrame:
    """Merged points of a bucket folder, on top of an optional base table."""
    return merge_points(stored_points(spark, bucket_dir, base_points))
