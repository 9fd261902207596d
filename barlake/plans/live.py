"""Filling a bucket from the feed itself: fetch what is pending, load it, commit it.

A run asks the transport for every slot and page without a ledger row.  Each answer is
saved once under an id of its own before anything reads it.  Valid answers are loaded,
points first, then their ledger rows; pairs with an invalid answer are asked again, and
pairs without an answer stay pending for the next run.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.operators.bucket import write_batch
from barlake.operators.ledger import append_ledger, append_rejects, ledger_gaps, read_ledger
from barlake.operators.snapshots import commit_rows, points_of_snapshots, typed_answers
from barlake.plans.backfill import run_write_seq, stored_points
from barlake.schema import FIELDS, KEY
from barlake.session import new_work_dir
from barlake.sources.paths import path_exists, remove_path


def _requests(spark: SparkSession, pending: DataFrame, answers_dir: str) -> DataFrame:
    """Pending pairs with ``attempt``: how many answers each has had so far."""
    if not path_exists(spark, answers_dir):
        return pending.withColumn("attempt", F.lit(0).cast("bigint"))
    had = spark.read.parquet(answers_dir).groupBy("slot", "page").agg(F.count(F.lit(1)).alias("attempt"))
    return pending.join(had, ["slot", "page"], "left").fillna(0, ["attempt"])


def fetch_and_load(
    spark: SparkSession, transport, pages: DataFrame, bucket_dir: str, ledger_dir: str, answers_dir: str,
    start: int, now: int, quarantine_dir: str | None = None, max_requests: int = 5,
) -> int:
    """Load every pending slot of ``[start, now)`` and page of ``pages``; returns how many pairs were loaded.

    A run asks for a pair until it answers validly, at most ``max_requests`` times, and
    stops when nothing more is answered.  All its points share one ``write_seq``, so
    documents that name the same point keep the larger value.  Answers are saved as
    ``response_id, slot, page, status, body, fetched_at``; the id names slot, page and attempt.
    """
    seq, loaded = run_write_seq(read_ledger(spark, ledger_dir), stored_points(spark, bucket_dir), exact=True), 0
    for _ in range(max_requests):
        requests = _requests(spark, ledger_gaps(pages, read_ledger(spark, ledger_dir), start, now), answers_dir)
        answers = transport.fetch(requests)
        answers = answers.join(requests, ["slot", "page"]).select(
            F.concat_ws("/", "slot", "page", "attempt").alias("response_id"), "slot", "page", "status", "body",
            F.current_timestamp().alias("fetched_at"),
        )
        fetched_dir = os.path.join(answers_dir, f"run={uuid.uuid4().hex}")
        answers.write.parquet(fetched_dir)
        typed_dir = new_work_dir(spark, "live-typed")
        typed_answers(spark.read.parquet(fetched_dir)).write.parquet(typed_dir)
        typed = spark.read.parquet(typed_dir)
        n_answers, n_valid = typed.agg(F.count(F.lit(1)), F.count_if("valid")).first()
        if quarantine_dir is not None:
            rejects = typed.where(F.col("reason").isNotNull()).select("response_id", "slot", "page", "status", "reason")
            append_rejects(rejects, quarantine_dir)
        if n_valid:
            valid = typed.where("valid")
            write_batch(points_of_snapshots(valid).select(*KEY, *FIELDS), bucket_dir, seq)
            append_ledger(commit_rows(valid), ledger_dir, seq)
            loaded += n_valid
        remove_path(spark, typed_dir)
        if n_answers == n_valid:
            break
    return loaded
