"""The answer chosen per slot and page when one pair is fetched and copied very often."""

import datetime as dt
import json

from barlake.operators.snapshots import chosen_snapshots, commit_rows

START = 1709251200
FEED_SCHEMA = "response_id bigint, slot bigint, page int, fetched_at timestamp, status int, body string"


def body(price):
    return json.dumps({"data": {"2": {"avgHighPrice": price, "avgLowPrice": price, "highPriceVolume": 1,
                                      "lowPriceVolume": 1}}, "timestamp": START})


def at(seconds):
    return dt.datetime.fromtimestamp(START + seconds, dt.timezone.utc)


def test_hot_pair_keeps_latest_valid_answer(spark):
    # Answers made up for the test: one slot and page fetched 300 times, the last valid
    # answer copied 500 times, a later error page, and a tie on fetched_at broken by response_id.
    rows = [(i, START, 0, at(i), 200, body(i)) for i in range(1, 301)]
    rows += [(400, START, 0, at(1000), 200, body(400))] * 500
    rows += [(399, START, 0, at(1000), 200, body(399))]
    rows += [(401, START, 0, at(2000), 503, "<html>busy</html>")]
    rows += [(7, START + 300, 0, at(400), 200, body(7))]
    feed = spark.createDataFrame(rows, FEED_SCHEMA).repartition(16)
    chosen = chosen_snapshots(feed).collect()
    assert sorted((r.slot - START, r.response_id) for r in chosen) == [(0, 400), (300, 7)]
    assert {r.slot - START: r.data["2"]["avgHighPrice"] for r in chosen} == {0: 400, 300: 7}
    ledger = sorted((r.slot - START, r.n_points) for r in commit_rows(chosen_snapshots(feed)).collect())
    assert ledger == [(0, 1), (300, 1)]
