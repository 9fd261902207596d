"""Item-history queries over a bucket.

The history question is: one item's four fields over a time range, one row
per merged point, ordered by time.  Filters on the key columns (item,
measurement, time) run before the merge, so they reach the Parquet scan and
only matching rows are shuffled; a key's rows all pass or all fail, so the
merge of the filtered rows equals the filtered merge.
"""

from __future__ import annotations

import datetime as dt
import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.functions.timefn import bound_column, resolve_bound, utc_day, utc_now
from barlake.operators.bucket import day_bounds, with_day
from barlake.operators.points import merge_points
from barlake.operators.query import tag_filter, time_range
from barlake.schema import FIELDS, HISTORY_COLUMNS, ITEM_TAG, KEY
from barlake.session import checkpoint_root

# The fixed history query, with the bucket, item and time bounds as named
# parameters.  The merge keeps, per field, the non-null value of the greatest
# (write_seq, value) pair.
HISTORY_SQL = """
WITH rows AS (
  SELECT * FROM IDENTIFIER(:bucket)
  WHERE itemID = :item AND _time >= :start AND _time < :stop AND day BETWEEN :first_day AND :last_day
), merged AS (
  SELECT _measurement, itemID, _time,
    max(CASE WHEN avgHighPrice IS NOT NULL THEN named_struct('s', write_seq, 'v', avgHighPrice) END).v AS avgHighPrice,
    max(CASE WHEN avgLowPrice IS NOT NULL THEN named_struct('s', write_seq, 'v', avgLowPrice) END).v AS avgLowPrice,
    max(CASE WHEN highPriceVolume IS NOT NULL THEN named_struct('s', write_seq, 'v', highPriceVolume) END).v AS highPriceVolume,
    max(CASE WHEN lowPriceVolume IS NOT NULL THEN named_struct('s', write_seq, 'v', lowPriceVolume) END).v AS lowPriceVolume
  FROM rows
  GROUP BY _measurement, itemID, _time
)
SELECT _time, itemID, avgHighPrice, avgLowPrice, highPriceVolume, lowPriceVolume
FROM merged
WHERE coalesce(avgHighPrice, avgLowPrice, highPriceVolume, lowPriceVolume) IS NOT NULL
ORDER BY _time
"""


EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def latest_time(stored: DataFrame) -> dt.datetime | None:
    """Greatest ``_time`` of stored rows, as an aware UTC datetime.

    In a bucket stored by ``day`` only the newest day's times are read.
    """
    if "day" in stored.columns:
        newest = stored.agg(F.max("day")).first()[0]
        stored = stored.where(F.col("day") == F.lit(newest))
    top = stored.agg(F.unix_micros(F.max("_time"))).first()[0]
    return None if top is None else EPOCH + dt.timedelta(microseconds=top)


def bucket_now(stored: DataFrame) -> dt.datetime:
    """The *now* the bucket's own queries use: one second after its latest point."""
    top = latest_time(stored)
    return (top or utc_now()) + dt.timedelta(seconds=1)


def series_history(
    stored: DataFrame,
    item,
    start="-7d",
    stop=None,
    measurement: str | None = None,
    now: dt.datetime | None = None,
) -> DataFrame:
    """One item's merged points in ``[start, stop)``: ``_time, itemID`` and the four fields.

    ``item`` is compared as a string, exactly.  Without ``measurement`` every
    measurement counts, so two measurements at one time give two rows.
    """
    now = now or utc_now()
    begin = resolve_bound(start, now)
    end = resolve_bound(stop, now) if stop is not None else now
    rows = time_range(tag_filter(stored, item), begin, end)
    if measurement is not None:
        rows = rows.where(F.col("_measurement") == F.lit(measurement))
    merged = merge_points(rows.select(*KEY, *FIELDS, "write_seq"))
    return merged.select(*HISTORY_COLUMNS).orderBy("_time")


def parameterized_query(
    spark: SparkSession,
    stored: DataFrame,
    item,
    start="-10h",
    stop=None,
    now: dt.datetime | None = None,
    bucket: str = "bucket_points",
    sql: str = HISTORY_SQL,
) -> DataFrame:
    """Run ``sql`` with ``bucket``, ``item``, ``start``, ``stop``, ``first_day`` and ``last_day`` bound as parameters.

    ``stored`` is registered under a new name that begins with ``bucket``, for this query
    only, so no view of the caller is replaced.  The days are those the range touches; they
    prune a bucket stored by ``day``.  Bound values are data, never query text: an item
    holding quotes matches only an identical id.
    """
    now = now or utc_now()
    begin = resolve_bound(start, now)
    end = resolve_bound(stop, now) if stop is not None else now
    first_day, last_day = day_bounds(begin, end)
    view = f"{bucket}_{uuid.uuid4().hex}"
    args = {"bucket": view, "item": str(item), "start": begin, "stop": end, "first_day": first_day, "last_day": last_day}
    with_day(stored).createTempView(view)
    try:
        return spark.sql(sql, args=args)
    finally:
        spark.catalog.dropTempView(view)


def multi_series_history(stored: DataFrame, items, measurement: str, start, stop) -> DataFrame:
    """Several items of one measurement over ``[start, stop)``, ordered by item then time."""
    now = utc_now()
    rows = time_range(tag_filter(stored, items), resolve_bound(start, now), resolve_bound(stop, now))
    rows = rows.where(F.col("_measurement") == F.lit(measurement))
    merged = merge_points(rows.select(*KEY, *FIELDS, "write_seq"))
    return merged.select(*HISTORY_COLUMNS).orderBy(ITEM_TAG, "_time")


def request_bounds(requests: DataFrame) -> DataFrame:
    """``request_id, start_time, stop_time, readable`` for each history request.

    A null ``stop_arg`` means ``asked_at``.  When either bound is unreadable
    both times are null.
    """
    asked = F.col("asked_at")
    start = bound_column(F.col("start_arg"), asked)
    stop = F.when(F.col("stop_arg").isNull(), asked).otherwise(bound_column(F.col("stop_arg"), asked))
    rows = requests.select("request_id", start.alias("s"), stop.alias("e"))
    readable = F.col("s").isNotNull() & F.col("e").isNotNull()
    return rows.select(
        "request_id",
        F.when(readable, F.col("s")).alias("start_time"),
        F.when(readable, F.col("e")).alias("stop_time"),
        readable.alias("readable"),
    )


def unreadable_requests(requests: DataFrame) -> DataFrame:
    """Requests whose bounds cannot be read."""
    return request_bounds(requests).where(~F.col("readable")).select("request_id")


#: Pairs of a point and a request that a task of a request batch compares, about.
PAIRS_PER_TASK = 4_000_000


def _day_parts(stored: DataFrame, per_day: DataFrame, pairs_per_task: int) -> tuple[DataFrame, int]:
    """``itemID, day, parts`` of the requested days that have points, and the tasks that answering them takes.

    A day whose points meet more than ``pairs_per_task`` pairs is cut into several parts.
    """
    checkpoint_root(stored.sparkSession)
    asked = per_day.groupBy(ITEM_TAG, "day").agg(F.count("*").alias("asks"))
    points = stored.groupBy(ITEM_TAG, "day").agg(F.count("*").alias("points"))
    pairs = points.join(asked, [ITEM_TAG, "day"]).select(ITEM_TAG, "day", (F.col("points") * F.col("asks")).alias("pairs")).checkpoint()
    tasks = math.ceil((pairs.agg(F.sum("pairs")).first()[0] or 1) / pairs_per_task)
    return pairs.select(ITEM_TAG, "day", F.ceil(F.col("pairs") / pairs_per_task).cast("int").alias("parts")), tasks


def history_request_batch(requests: DataFrame, stored: DataFrame, pairs_per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """Every readable request's history rows in one job.

    Each request is spread over the UTC days its range shares with the bucket; the bucket is
    cut to the requested (item, day) pairs before the merge and joined to the
    requests on (item, day), then the exact bounds apply.  Joining on the day
    as well as the item keeps a popular item's points from pairing with every
    request for it.

    The answer can be far larger than both tables, so the join is spread by its pairs, not
    by its input: the days of a popular item are cut into parts, each with some of the
    points and all requests, and there are as many tasks as the pairs need.
    """
    bounds = request_bounds(requests).where(F.col("readable") & (F.col("start_time") < F.col("stop_time")))
    asks = requests.select("request_id", F.col("item_arg").alias(ITEM_TAG), F.col("measurement").alias("want"))
    asks = asks.join(bounds, "request_id")
    last_instant = F.col("stop_time") - F.expr("INTERVAL 1 MICROSECOND")
    stored = with_day(stored)
    oldest, newest = stored.agg(F.min("day"), F.max("day")).first()
    first_day = F.greatest(utc_day(F.col("start_time")), F.lit(oldest).cast("date"))
    last_day = F.least(utc_day(last_instant), F.lit(newest).cast("date"))
    days = F.when(first_day <= last_day, F.sequence(first_day, last_day, F.expr("INTERVAL 1 DAY")))
    per_day = asks.select("*", F.explode(days).alias("day"))

    days, tasks = _day_parts(stored, per_day, pairs_per_task)
    rows = stored.select(*KEY, *FIELDS, "write_seq", "day")
    rows = rows.join(days, [ITEM_TAG, "day"], "left_semi")
    merged = merge_points(rows.drop("day")).withColumn("day", utc_day(F.col("_time")))

    place = [ITEM_TAG, "day", "part"]
    merged = merged.join(days, [ITEM_TAG, "day"]).withColumn("part", F.pmod(F.xxhash64("_measurement", "_time"), "parts").cast("int"))
    per_part = per_day.join(days, [ITEM_TAG, "day"]).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    if tasks > 1:
        merged, per_part = merged.repartition(tasks, *place), per_part.repartition(tasks, *place)
    hits = merged.join(per_part, place)
    hits = hits.where(
        (F.col("_time") >= F.col("start_time"))
        & (F.col("_time") < F.col("stop_time"))
        & (F.col("want").isNull() | (F.col("_measurement") == F.col("want")))
    )
    return hits.select("request_id", *KEY, *FIELDS)

