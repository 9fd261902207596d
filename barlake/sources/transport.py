"""Fetching feed answers for slot and page pairs through a pluggable transport.

A transport turns a DataFrame of ``slot, page`` pairs into ``slot, page,
status, body``.  The recorded transport answers from a table of earlier
attempts; the HTTP transport calls the live feed from executors, with the
number of parallel callers capped by the number of partitions.

Fetching is a side effect that Spark may repeat when it recomputes a stage, so
:func:`snapshot_fetch` writes the answers once and later steps read that copy.
"""

from __future__ import annotations

import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.session import new_work_dir

FETCH_SCHEMA = "slot bigint, page int, status int, body string"


class RecordedTransport:
    """Answers each pair with its last recorded attempt: latest ``fetched_at``, then greatest ``response_id``.

    Pairs never attempted get a null status and body.
    """

    def __init__(self, attempts: DataFrame):
        self.attempts = attempts

    def fetch(self, pairs: DataFrame) -> DataFrame:
        last = self.attempts.groupBy("slot", "page").agg(
            F.max_by(F.struct("status", "body"), F.struct("fetched_at", "response_id")).alias("answer")
        )
        joined = pairs.join(last, ["slot", "page"], "left")
        return joined.select(
            F.col("slot").cast("bigint"),
            F.col("page").cast("int"),
            F.col("answer.status").alias("status"),
            F.col("answer.body").alias("body"),
        )


class ReplayTransport:
    """Answers a pair's first request with its first recorded attempt, each further one with the next.

    Attempts are ordered by ``fetched_at``, then ``response_id``.  Requests need
    ``attempt``, the number of answers the pair has had; past its last attempt a pair
    gets no row.  The order is worked out once, without the bodies, and stored.
    """

    def __init__(self, attempts: DataFrame):
        order = Window.partitionBy("slot", "page").orderBy("fetched_at", "response_id")
        single = attempts.select("slot", "page", "fetched_at", "response_id").distinct()
        numbered = single.select("slot", "page", "response_id", (F.row_number().over(order).cast("bigint") - 1).alias("attempt"))
        order_dir = new_work_dir(attempts.sparkSession, "attempt-order")
        numbered.write.parquet(order_dir)
        self.attempts, self.order = attempts, attempts.sparkSession.read.parquet(order_dir)

    def fetch(self, pairs: DataFrame) -> DataFrame:
        asked = self.order.join(pairs, ["slot", "page", "attempt"], "left_semi").select("response_id")
        answered = self.attempts.join(asked, "response_id", "left_semi").dropDuplicates(["response_id"])
        return answered.select("slot", "page", "status", "body")


def _urllib_get(url: str, headers: dict, timeout: float):
    request = urllib.request.Request(url, headers=headers)
    try:
        with urllib.request.urlopen(request, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")
    except (urllib.error.URLError, TimeoutError, OSError):
        return None, None


class HttpTransport:
    """Calls ``{base_url}/5m?timestamp=<slot>`` (and ``&page=<page>`` when paged) from executors.

    ``get`` is ``(url, headers, timeout) -> (status, body)``; a timeout gives
    ``(None, None)``.  It defaults to a plain ``urllib`` call and can be
    replaced, for example by a stub in tests.
    """

    def __init__(
        self,
        base_url: str,
        user_agent: str = "barlake-feed-loader",
        concurrency: int = 8,
        timeout: float = 30.0,
        get: Callable | None = None,
    ):
        self.base_url = base_url.rstrip("/")
        self.headers = {"User-Agent": user_agent}
        self.concurrency = concurrency
        self.timeout = timeout
        self.get = get or _urllib_get

    def url(self, slot: int, page) -> str:
        url = f"{self.base_url}/5m?timestamp={int(slot)}"
        return url if page is None or pd.isna(page) else f"{url}&page={int(page)}"

    def fetch(self, pairs: DataFrame) -> DataFrame:
        url, headers, timeout, get = self.url, self.headers, self.timeout, self.get

        def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                answers = [get(url(s, p), headers, timeout) for s, p in zip(batch["slot"], batch["page"])]
                yield pd.DataFrame(
                    {
                        "slot": batch["slot"].astype("int64"),
                        "page": batch["page"].astype("Int32"),
                        "status": pd.array([a[0] for a in answers], dtype="Int32"),
                        "body": [a[1] for a in answers],
                    }
                )

        spread = pairs.select(F.col("slot").cast("bigint"), F.col("page").cast("int")).repartition(self.concurrency)
        return spread.mapInPandas(fetch_partition, FETCH_SCHEMA)


def snapshot_fetch(pairs: DataFrame, transport, out_dir: str) -> DataFrame:
    """Fetch every pair once, save ``slot, page, status, body, fetched_at`` to ``out_dir`` and read it back."""
    answers = transport.fetch(pairs).withColumn("fetched_at", F.current_timestamp())
    answers.write.mode("errorifexists").parquet(out_dir)
    return pairs.sparkSession.read.parquet(out_dir)
