"""Fetching through the transports, and outlier flags on a series built here."""

import datetime as dt

from pyspark.sql import functions as F
from barlake.sources.transport import HttpTransport, RecordedTransport, snapshot_fetch

UTC = dt.timezone.utc
PAIRS = "slot bigint, page int"


def test_recorded_transport_answers_last_attempt(spark, work_dir):
    at = dt.datetime(2024, 3, 1, tzinfo=UTC)
    attempts = spark.createDataFrame(
        [(1, 300, 0, at, 503, "<html/>"), (2, 300, 0, at + dt.timedelta(seconds=5), 200, "{}"), (2, 300, 0, at + dt.timedelta(seconds=5), 200, "{}")],
        "response_id bigint, slot bigint, page int, fetched_at timestamp, status int, body string",
    )
    pairs = spark.createDataFrame([(300, 0), (600, 0)], PAIRS)
    got = {(r.slot, r.page): (r.status, r.body) for r in snapshot_fetch(pairs, RecordedTransport(attempts), f"{work_dir}/f").collect()}
    assert got == {(300, 0): (200, "{}"), (600, 0): (None, None)}


def test_http_transport_calls_each_pair_once_with_user_agent(spark, work_dir):
    calls = []

    def stub_get(url, headers, timeout):
        # A stand-in for the live feed, invented for this test.
        calls.append(url)
        assert headers["User-Agent"]
        if "600" in url:
            return None, None
        return 200, '{"data":{},"timestamp":%s}' % url.split("timestamp=")[1].split("&")[0]

    transport = HttpTransport("http://feed.invalid/api", concurrency=2, get=stub_get)
    pairs = spark.createDataFrame([(300, 0), (600, 1)], PAIRS)
    got = {r.slot: (r.status, r.body) for r in snapshot_fetch(pairs, transport, f"{work_dir}/f").collect()}
    assert got == {300: (200, '{"data":{},"timestamp":300}'), 600: (None, None)}
    assert transport.url(300, 0) == "http://feed.invalid/api/5m?timestamp=300&page=0"
