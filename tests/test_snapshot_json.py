"""Reading feed bodies: validity, reject reasons and entries, on bodies built here."""

import pytest
from pyspark.sql import functions as F

from barlake.functions.snapshot_json import is_json_object, reject_reason, with_snapshot
from barlake.operators import snapshots as sn
from tests.model import classify

# Feed bodies made up for the test; many are deliberately broken.
ITEM = '{"avgHighPrice":180,"avgLowPrice":175,"highPriceVolume":1000,"lowPriceVolume":400}'
BODIES = [
    '{"timestamp":1615188900,"data":{"2":' + ITEM + ',"6":{"avgHighPrice":null,"avgLowPrice":190000,"highPriceVolume":0,"lowPriceVolume":3}}}',
    '{"data":{},"timestamp":1615188900}',
    '{"data":{"2":' + ITEM + '},"timestamp":1615189200}',
    '{"data":{"2":{"avgHighPrice":1,"avgLowPrice":2,"highPriceVolume":3,"lowPriceVolume":4,"lastTradeAge":9}},"timestamp":1}',
    '{"data":{"2":{"avgHighPrice":null,"avgLowPrice":null,"highPriceVolume":null,"lowPriceVolume":null}},"timestamp":1}',
    '{"data":{"2":{"avgHighPrice":1,"avgLowPrice":2,"highPriceVolume":3}},"timestamp":1}',
    '{"data":{"2":{"avgHighPrice":1.5,"avgLowPrice":2,"highPriceVolume":3,"lowPriceVolume":4}},"timestamp":1}',
    '{"data":{"2":{"avgHighPrice":1e3,"avgLowPrice":2,"highPriceVolume":3,"lowPriceVolume":4}},"timestamp":1}',
    '{"data":{"2":{"avgHighPrice":"1","avgLowPrice":2,"highPriceVolume":3,"lowPriceVolume":4}},"timestamp":1}',
    '{"data":{"2":5},"timestamp":1}',
    '{"data":[],"timestamp":1}',
    '{"data":{},"timestamp":1.0}',
    '{"data":{},"timestamp":"1"}',
    '{"data":{}}',
    '{"error":"no data for timestamp"}',
    "<!DOCTYPE html><html><body>503</body></html>",
    '{"data":{"2":{"avgHighPrice":1,"avg',
    "[1,2]",
    "null",
    ' { "data" : { "2" : ' + ITEM + " } , \"timestamp\" : 7 } ",
    '{"data":{"2":{"avgHighPrice":1,"avgLowPrice":2,"highPriceVolume":3,"lowPriceVolume":4},'
    '"2":{"avgHighPrice":5,"avgLowPrice":null,"highPriceVolume":7,"lowPriceVolume":8}},"timestamp":1}',
    None,
    '{"data":{"2":{"avgHighPrice":1,"avgLowPrice":2,"highPriceVolume":3,"lowPriceVolume":4,"note":"late","age":1.5}},"timestamp":1}',
    '{"data":{"2":null},"timestamp":1}',
    '{"data":{"2":{"avgHighPrice":1,"avgLowPrice":2,"highPriceVolume":3,"lowPriceVolume":4,"more":{"a":[1]}}},"timestamp":1}',
]


@pytest.fixture
def feed(spark):
    rows = [(i, 1615188900, 0, None, 200, b) for i, b in enumerate(BODIES)]
    return spark.createDataFrame(rows, "response_id bigint, slot bigint, page int, fetched_at timestamp, status int, body string")


def test_validity_and_reasons_match_model(feed):
    got = {
        r.response_id: (r.reason, r.valid)
        for r in with_snapshot(feed)
        .select("response_id", reject_reason(F.col("body"), F.col("snapshot.valid")).alias("reason"), "snapshot.valid")
        .collect()
    }
    for i, body in enumerate(BODIES):
        reason, _, _ = classify(body)
        assert got[i] == (reason, reason is None), body


def test_repeated_keys_and_lookup(feed):
    explode = sn.snapshot_explode(feed).where("response_id = 20").collect()
    assert sorted(r.avgHighPrice for r in explode) == [1, 5]
    lookup = sn.snapshot_item_lookup(feed, "2").where("response_id = 20").collect()
    assert [(r.avgHighPrice, r.avgLowPrice) for r in lookup] == [(5, None)]
    dups = sn.duplicate_item_keys(feed).collect()
    assert [(r.response_id, r.itemID, r.occurrences) for r in dups] == [(20, "2", 2)]
    parse = {r.response_id: r.n_items for r in sn.snapshot_parse(feed).collect()}
    assert parse[20] == 2 and parse[1] == 0 and parse[0] == 2


def test_object_test_counts_error_objects_not_arrays(feed):
    got = {r.response_id for r in feed.where(is_json_object(F.col("body"))).collect()}
    assert 14 in got and 11 in got and 17 not in got and 18 not in got and 15 not in got and 21 not in got


def test_extra_keys_of_any_type_are_ignored(feed):
    rows = {r.response_id: r for r in sn.snapshot_explode(feed).where("response_id in (22, 24)").collect()}
    assert {k: (r.avgHighPrice, r.lowPriceVolume) for k, r in rows.items()} == {22: (1, 4), 24: (1, 4)}


def test_points_use_document_time_and_keep_nulls(feed):
    pts = sn.points_build(feed).where("response_id in (2, 4)").collect()
    assert {(r.response_id, int(r._time.timestamp())) for r in pts} == {(2, 1615189200), (4, 1)}
    assert [r.avgHighPrice for r in pts if r.response_id == 4] == [None]
