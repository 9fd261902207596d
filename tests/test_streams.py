"""Streams of feed answers: ties between answers that arrive together, and late quotes."""

import datetime as dt
import json

from barlake.schema import FEED_SCHEMA
from barlake.streaming.latest_prices import read_latest_prices, start_latest_prices

NOON = dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc)
SLOT = 1709251200


def answer(response_id, arrived, slot, high, low=None):
    """A made-up feed answer that quotes item 2."""
    item = {"avgHighPrice": high, "avgLowPrice": low, "highPriceVolume": 1, "lowPriceVolume": 1}
    body = json.dumps({"data": {"2": item}, "timestamp": slot})
    return response_id, slot, 0, NOON + dt.timedelta(seconds=arrived), 200, body


def land(spark, landing, answers):
    spark.createDataFrame(answers, FEED_SCHEMA).write.mode("append").parquet(landing)
    return spark.readStream.schema(FEED_SCHEMA).parquet(landing)


def test_a_late_answer_never_replaces_a_newer_price(spark, work_dir):
    runs = [
        ([answer(1, 0, SLOT + 300, 20), answer(2, 0, SLOT, 10, 7)], (20, 7)),
        ([answer(3, 60, SLOT, 99, 8), answer(1, 0, SLOT + 300, 20)], (20, 8)),
        ([answer(4, 90, SLOT + 300, 15)], (15, 8)),
    ]
    for answers, expected in runs:
        stream = land(spark, f"{work_dir}/landing", answers)
        start_latest_prices(stream, f"{work_dir}/board", f"{work_dir}/checkpoint").awaitTermination()
        found = read_latest_prices(spark, f"{work_dir}/board").collect()
        assert [(r.avgHighPrice, r.avgLowPrice) for r in found] == [expected]
