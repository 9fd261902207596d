"""Ready-made jobs over a folder of tables, one per question this library answers.

Each job takes a session and a folder holding the Parquet tables
``feed_responses``, ``bucket_points``, ``ingest_ledger``, ``point_records``
and ``history_requests`` (each ``<name>.parquet``), applies the documented
default parameters and returns a DataFrame.  Jobs that write (buckets, raw
archives, quarantine tables) write under a new folder in the session's
``spark.checkpoint.dir`` and return what they wrote, read back.

Default times come from the data: for bucket questions *now* is one second
after the latest stored point; for feed questions it is the greatest slot
plus one slot; the feed starts at 2024-03-01 00:00 UTC.
"""

from __future__ import annotations

import datetime as dt
import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.functions.timefn import from_epoch
from barlake.operators import bucket as bk
from barlake.operators import ledger as lg
from barlake.operators import market as mk
from barlake.operators import points as pt
from barlake.operators import query as qy
from barlake.operators import rollups as ru
from barlake.operators import snapshots as sn
from barlake.operators.audit import bucket_feed_audit as feed_audit
from barlake.operators.companions import comoving_items as companions
from barlake.operators.episodes import price_spikes as spikes
from barlake.operators.levels import price_level_shifts as level_shifts
from barlake.operators.outliers import price_outlier_flags as outlier_flags
from barlake.plans import backfill as bf
from barlake.plans import history as hs
from barlake.plans.live import fetch_and_load
from barlake.schema import FEED_START, FIELDS, HISTORY_COLUMNS, KEY
from barlake.session import new_work_dir
from barlake.sources import feed as fd
from barlake.sources.transport import RecordedTransport, ReplayTransport
from barlake.sources.transport import snapshot_fetch as fetch_pairs

log = logging.getLogger(__name__)

# Parameters of the default questions.
HISTORY_ITEM = "2"
HISTORY_LOOKBACK = "-7d"
RECENT_LOOKBACK = "-10h"
RANGE_START = "2024-03-01T00:10:00Z"
RANGE_STOP = "2024-03-01T12:10:00Z"
TAG_VALUES = ("2", "6", "8")
KEEP_LIST = ("_time", "itemID", "avgHighPrice", "spread")
# A series is stale when its last point is this far behind its measurement's newest.
STALE_AGE_SECONDS = 3600
# A bar's price move from the slot before is reported from this share up.
MIN_PRICE_MOVE = 0.25


def _table(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fd.read_feed(spark, _table(tables_dir, "feed_responses"))


def _stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bk.read_points_table(spark, _table(tables_dir, "bucket_points"))


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(_table(tables_dir, "point_records"))


def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(_table(tables_dir, "ingest_ledger"))


def _report(rows: DataFrame, what: str) -> None:
    """Write rows that a job leaves out to a new folder, and log where they are."""
    path = new_work_dir(rows.sparkSession, what.replace(" ", "-"))
    rows.write.parquet(path)
    log.warning("%s are listed in %s", what, path)


# Records and writes.


def points_from_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide point rows of the submitted records, microseconds kept.

    Records that give no point are reported, with the reason, to a new folder that the log names.
    """
    records = _records(spark, tables_dir)
    _report(pt.unusable_records(records), "unusable records")
    return pt.points_from_records(records, precision="us")


def time_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's time as a UTC instant at whole-second precision."""
    return pt.record_times(_records(spark, tables_dir), precision="s")


def _write_records(spark: SparkSession, tables_dir: str) -> str:
    bucket_dir = new_work_dir(spark, "bucket")
    pts = pt.points_from_records(_records(spark, tables_dir), precision="s")
    bk.write_batch(pts.select(*KEY, *FIELDS), bucket_dir, bk.clock_seq())
    return bucket_dir


def points_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all records as one batch into an empty bucket and read the stored points back."""
    bucket_dir = _write_records(spark, tables_dir)
    return bk.read_bucket(spark, bucket_dir).select(*KEY, *FIELDS)


def records_write_readback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the records to a fresh bucket, then read item 2's last ten hours back from it."""
    bucket_dir = _write_records(spark, tables_dir)
    stored = bk.read_bucket(spark, bucket_dir)
    return hs.series_history(stored, HISTORY_ITEM, RECENT_LOOKBACK, now=hs.bucket_now(stored))


# The stored bucket.


def points_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bucket's rows merged to one row per point."""
    return pt.merge_points(_stored(spark, tables_dir))


def bucket_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bucket as long rows: one per merged point and non-null field."""
    return pt.long_rows(pt.merge_points(_stored(spark, tables_dir)))


def pivot_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bucket's long rows pivoted back to one wide row per point."""
    return pt.pivot_fields(bucket_scan(spark, tables_dir))


def bucket_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bucket rewritten as a new bucket of one merged row per point."""
    return bk.compact(_stored(spark, tables_dir), new_work_dir(spark, "compacted"))


def replay_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points and fields whose repeated writes disagree, with the value the merge keeps."""
    return pt.replay_conflicts(_stored(spark, tables_dir))


def range_relative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows of the last ten hours."""
    stored = _stored(spark, tables_dir)
    return qy.range_relative(stored, RECENT_LOOKBACK, now=hs.bucket_now(stored)).drop("day")


def range_absolute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows from 00:10 to 12:10 UTC on 2024-03-01."""
    return qy.range_absolute(_stored(spark, tables_dir), RANGE_START, RANGE_STOP).drop("day")


def tag_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows of items 2, 6 and 8."""
    return qy.tag_filter(_stored(spark, tables_dir), TAG_VALUES).drop("day")


def keep_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows projected to ``_time, itemID, avgHighPrice`` (``spread`` is absent)."""
    return qy.keep_columns(_stored(spark, tables_dir), KEEP_LIST)


def series_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item 2's merged points over the last seven days."""
    stored = _stored(spark, tables_dir)
    return hs.series_history(stored, HISTORY_ITEM, HISTORY_LOOKBACK, now=hs.bucket_now(stored))


def parameterized_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fixed history query with bucket, start ``-10h`` and item 2 bound as parameters."""
    stored = _stored(spark, tables_dir)
    return hs.parameterized_query(spark, stored, HISTORY_ITEM, RECENT_LOOKBACK, now=hs.bucket_now(stored))


def multi_series_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items 2, 6 and 8 of ``itemData`` from 00:10 to 12:10 UTC on 2024-03-01."""
    return hs.multi_series_history(_stored(spark, tables_dir), TAG_VALUES, "itemData", RANGE_START, RANGE_STOP)


def request_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored history request's bounds resolved to instants."""
    return hs.request_bounds(spark.read.parquet(_table(tables_dir, "history_requests")))


def history_request_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored history request answered in one job.

    Requests with unreadable bounds get no rows and are reported to a new folder that the log names.
    """
    requests = spark.read.parquet(_table(tables_dir, "history_requests"))
    _report(hs.unreadable_requests(requests), "unreadable requests")
    return hs.history_request_batch(requests, _stored(spark, tables_dir))


def price_outlier_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars and fields that stand out from their own item's history, or have too little of it to judge."""
    return outlier_flags(_stored(spark, tables_dir))


# Reports over the merged bucket.


def item_daily_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily open, close, extreme prices and summed volumes per series and UTC day."""
    merged = pt.merge_points(_stored(spark, tables_dir))
    return ru.daily_bars(merged).select(*ru.DAILY_BAR_COLUMNS)


def spread_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High minus low price of every merged point where both sides traded."""
    return ru.spreads(pt.merge_points(_stored(spark, tables_dir)))


def stale_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series whose last point is an hour or more behind their measurement's newest point."""
    return ru.stale_series(_stored(spark, tables_dir), STALE_AGE_SECONDS)


def market_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole market's price level by UTC hour, 100 in the first."""
    return mk.market_index(pt.merge_points(_stored(spark, tables_dir)))


def prints_against_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trade print beside its item's last finished five-minute bar."""
    return mk.prints_against_bars(pt.merge_points(_stored(spark, tables_dir)))


def price_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected and actual price of every bar in the last fifth of the bucket's time span."""
    return mk.price_forecast(pt.merge_points(_stored(spark, tables_dir)))


def bucket_feed_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values that the bucket lacks, holds differently or holds without the feed."""
    return feed_audit(_feed(spark, tables_dir), _stored(spark, tables_dir), _ledger(spark, tables_dir))


def price_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute bars whose high or low price moved 25% or more since the item's bar one slot before."""
    return ru.price_moves(pt.merge_points(_stored(spark, tables_dir)), MIN_PRICE_MOVE)


def price_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every episode in which an item's price jumps and is back within an hour."""
    return spikes(pt.merge_points(_stored(spark, tables_dir)))


def price_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every item's lasting price levels: when each began and ended, and its median price."""
    return level_shifts(pt.merge_points(_stored(spark, tables_dir)))


def comoving_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of items whose prices move together, with their correlation."""
    return companions(pt.merge_points(_stored(spark, tables_dir)))


# The feed.


def slot_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slots from the feed start up to the feed's *now*."""
    return fd.slot_grid(spark, FEED_START, fd.feed_now(_feed(spark, tables_dir)))


def snapshot_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One answer per grid slot and page through the recorded transport, saved once."""
    feed = _feed(spark, tables_dir)
    pairs = fd.page_grid(fd.known_pages(feed), FEED_START, fd.feed_now(feed))
    fetched = fetch_pairs(pairs, RecordedTransport(feed), new_work_dir(spark, "fetched"))
    return fetched.select("slot", "page", "status", "body")


def live_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill an empty bucket by asking the recorded feed for every slot and page until it answers validly."""
    feed = _feed(spark, tables_dir)
    bucket, ledger, answers, rejects = (new_work_dir(spark, name) for name in ("bucket", "ledger", "answers", "quarantine"))
    most = feed.groupBy("slot", "page").agg(F.count_distinct("response_id").alias("n")).agg(F.max("n")).first()[0]
    fetch_and_load(
        spark, ReplayTransport(feed), fd.known_pages(feed), bucket, ledger, answers, FEED_START, fd.feed_now(feed), rejects, (most or 0) + 1
    )
    stored = bf.stored_points(spark, bucket)
    return pt.merge_points(_stored(spark, tables_dir).limit(0) if stored is None else stored)


def snapshot_raw_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every answer that is a JSON object, archived as raw text beside its requested slot."""
    out_dir = new_work_dir(spark, "raw")
    sn.raw_table(_feed(spark, tables_dir)).write.parquet(out_dir)
    return spark.read.parquet(out_dir)


def snapshot_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each answer typed: validity, document timestamp and item count."""
    return sn.snapshot_parse(_feed(spark, tables_dir))


def snapshot_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers that are not valid snapshots, quarantined with their reason."""
    out_dir = new_work_dir(spark, "quarantine")
    sn.snapshot_rejects(_feed(spark, tables_dir)).write.parquet(out_dir)
    return spark.read.parquet(out_dir)


def snapshot_explode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid snapshot flattened to one row per item entry."""
    return sn.snapshot_explode(_feed(spark, tables_dir))


def snapshot_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level keys of every answer that is a JSON object."""
    return sn.snapshot_keys(_feed(spark, tables_dir))


def snapshot_item_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item 2's fields out of each valid snapshot that holds it."""
    return sn.snapshot_item_lookup(_feed(spark, tables_dir), HISTORY_ITEM)


def points_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tagged points of every valid snapshot."""
    return sn.points_build(_feed(spark, tables_dir))


def response_time_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid snapshots whose own timestamp differs from the requested slot."""
    return sn.response_time_drift(_feed(spark, tables_dir))


def duplicate_item_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid snapshots with an item key that occurs more than once."""
    return sn.duplicate_item_keys(_feed(spark, tables_dir))


def fetch_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetching summarised per slot and page."""
    return sn.fetch_attempts(_feed(spark, tables_dir))


def feed_to_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole feed as one batch of points, one chosen answer per slot and page."""
    return bf.feed_to_points(_feed(spark, tables_dir))


def slot_commit_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows that loading the chosen valid answers commits."""
    return bf.slot_commit_rows(_feed(spark, tables_dir))


def snapshot_series_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item 2's last seven days answered straight from the feed documents."""
    feed = _feed(spark, tables_dir)
    now = from_epoch(fd.feed_now(feed))
    pts = bf.feed_to_points(feed)
    rows = qy.time_range(qy.tag_filter(pts, HISTORY_ITEM), now - dt.timedelta(days=7), now)
    return rows.select(*HISTORY_COLUMNS).orderBy("_time")


# The ledger.


def ledger_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid slots and pages with no ledger row."""
    feed = _feed(spark, tables_dir)
    return lg.ledger_gaps(feed, _ledger(spark, tables_dir), FEED_START, fd.feed_now(feed))


def ingest_cursor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next slot to load."""
    feed = _feed(spark, tables_dir)
    return lg.ingest_cursor(feed, _ledger(spark, tables_dir), FEED_START, fd.feed_now(feed))


def incremental_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resume loading the feed on top of the stored bucket and ledger; the merged bucket after the run.

    The stored tables are the bucket's and ledger's read-only base layers;
    the run appends new points and ledger rows to fresh folders.
    """
    feed = _feed(spark, tables_dir)
    stored = _stored(spark, tables_dir)
    bucket_dir = new_work_dir(spark, "bucket")
    bf.incremental_backfill(
        spark,
        feed,
        bucket_dir,
        new_work_dir(spark, "ledger"),
        FEED_START,
        fd.feed_now(feed),
        quarantine_dir=new_work_dir(spark, "quarantine"),
        base_points=stored,
        base_ledger=_ledger(spark, tables_dir),
    )
    return bf.read_merged(spark, bucket_dir, base_points=stored)
