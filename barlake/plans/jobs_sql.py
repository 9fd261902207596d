"""What the jobs of :mod:`barlake.plans.jobs` return, as SQL for DuckDB.

The tables are registered as views under their own names.  Tests compare each job with
its statement.
"""

_FIELDS_SQL = "avgHighPrice, avgLowPrice, highPriceVolume, lowPriceVolume"
_MERGED_CTE = """merged AS (
  SELECT _measurement, itemID, _time,
    (max({'s': write_seq, 'v': avgHighPrice}) FILTER (WHERE avgHighPrice IS NOT NULL)).v AS avgHighPrice,
    (max({'s': write_seq, 'v': avgLowPrice}) FILTER (WHERE avgLowPrice IS NOT NULL)).v AS avgLowPrice,
    (max({'s': write_seq, 'v': highPriceVolume}) FILTER (WHERE highPriceVolume IS NOT NULL)).v AS highPriceVolume,
    (max({'s': write_seq, 'v': lowPriceVolume}) FILTER (WHERE lowPriceVolume IS NOT NULL)).v AS lowPriceVolume,
    max(write_seq) AS last_seq
  FROM bucket_points
  GROUP BY _measurement, itemID, _time
  HAVING coalesce(avgHighPrice, avgLowPrice, highPriceVolume, lowPriceVolume) IS NOT NULL
), bucket_now AS (
  SELECT max(_time) + INTERVAL 1 SECOND AS now FROM bucket_points
)"""
_NOW_CTE = """bucket_now AS (
  SELECT max(_time) + INTERVAL 1 SECOND AS now FROM bucket_points
)"""

MERGED_POINTS_SQL = f"WITH {_MERGED_CTE}\nSELECT _measurement, itemID, _time, {_FIELDS_SQL} FROM merged"

LONG_ROWS_SQL = f"""WITH {_MERGED_CTE}
UNPIVOT (SELECT _measurement, itemID, _time, {_FIELDS_SQL} FROM merged)
ON {_FIELDS_SQL} INTO NAME _field VALUE _value"""

COMPACTED_BUCKET_SQL = f"""WITH {_MERGED_CTE}
SELECT _measurement, itemID, _time, {_FIELDS_SQL}, last_seq AS write_seq FROM merged"""

REPLAY_CONFLICTS_SQL = f"""WITH field_values AS (
  UNPIVOT (SELECT _measurement, itemID, _time, write_seq, {_FIELDS_SQL} FROM bucket_points)
  ON {_FIELDS_SQL} INTO NAME _field VALUE _value
)
SELECT _measurement, itemID, _time, _field, count(DISTINCT _value) AS n_values,
  (max({{'s': write_seq, 'v': _value}})).v AS kept_value
FROM field_values
GROUP BY _measurement, itemID, _time, _field
HAVING count(DISTINCT _value) >= 2"""

RECENT_ROWS_SQL = f"""WITH {_NOW_CTE}
SELECT b.* FROM bucket_points b, bucket_now n
WHERE b._time >= n.now - INTERVAL 10 HOUR AND b._time < n.now"""

RANGE_ROWS_SQL = """SELECT * FROM bucket_points
WHERE _time >= TIMESTAMPTZ '2024-03-01 00:10:00+00' AND _time < TIMESTAMPTZ '2024-03-01 12:10:00+00'"""

TAGGED_ROWS_SQL = "SELECT * FROM bucket_points WHERE itemID IN ('2', '6', '8')"

KEPT_COLUMNS_SQL = "SELECT _time, itemID, avgHighPrice FROM bucket_points"

ITEM_WEEK_HISTORY_SQL = f"""WITH {_MERGED_CTE}
SELECT _time, itemID, {_FIELDS_SQL} FROM merged, bucket_now
WHERE itemID = '2' AND _time >= now - INTERVAL 7 DAY AND _time < now
ORDER BY _time"""

ITEM_RECENT_HISTORY_SQL = f"""WITH {_MERGED_CTE}
SELECT _time, itemID, {_FIELDS_SQL} FROM merged, bucket_now
WHERE itemID = '2' AND _time >= now - INTERVAL 10 HOUR AND _time < now
ORDER BY _time"""

ITEMS_RANGE_HISTORY_SQL = f"""WITH {_MERGED_CTE}
SELECT _time, itemID, {_FIELDS_SQL} FROM merged
WHERE _measurement = 'itemData' AND itemID IN ('2', '6', '8')
  AND _time >= TIMESTAMPTZ '2024-03-01 00:10:00+00' AND _time < TIMESTAMPTZ '2024-03-01 12:10:00+00'
ORDER BY itemID, _time"""

_RECORD_TIME = "CASE WHEN time_epoch IS NOT NULL THEN to_timestamp(time_epoch) ELSE timezone('UTC', time_wall) END"
_RECORD_SECOND = (
    "CASE WHEN time_epoch IS NOT NULL THEN to_timestamp(time_epoch) "
    "ELSE timezone('UTC', date_trunc('second', time_wall)) END"
)

RECORD_TIMES_SQL = f"SELECT record_id, {_RECORD_SECOND} AS _time FROM point_records"

RECORD_POINTS_SQL = f"""SELECT record_id, measurement AS _measurement, tags['itemID'] AS itemID, {_RECORD_TIME} AS _time,
  fields['avgHighPrice'] AS avgHighPrice, fields['avgLowPrice'] AS avgLowPrice,
  fields['highPriceVolume'] AS highPriceVolume, fields['lowPriceVolume'] AS lowPriceVolume
FROM point_records
WHERE tags['itemID'] IS NOT NULL AND (time_epoch IS NOT NULL OR time_wall IS NOT NULL)"""

_WRITTEN_CTE = f"""written AS (
  SELECT measurement AS _measurement, tags['itemID'] AS itemID, {_RECORD_SECOND} AS _time,
    max(fields['avgHighPrice']) AS avgHighPrice, max(fields['avgLowPrice']) AS avgLowPrice,
    max(fields['highPriceVolume']) AS highPriceVolume, max(fields['lowPriceVolume']) AS lowPriceVolume
  FROM point_records
  WHERE tags['itemID'] IS NOT NULL AND (time_epoch IS NOT NULL OR time_wall IS NOT NULL)
  GROUP BY ALL
  HAVING coalesce(max(fields['avgHighPrice']), max(fields['avgLowPrice']),
                  max(fields['highPriceVolume']), max(fields['lowPriceVolume'])) IS NOT NULL
)"""

WRITTEN_RECORDS_SQL = f"WITH {_WRITTEN_CTE}\nSELECT * FROM written"

RECORDS_READBACK_SQL = f"""WITH {_WRITTEN_CTE}, written_now AS (
  SELECT max(_time) + INTERVAL 1 SECOND AS now FROM written
)
SELECT _time, itemID, {_FIELDS_SQL} FROM written, written_now
WHERE itemID = '2' AND _time >= now - INTERVAL 10 HOUR AND _time < now
ORDER BY _time"""

_BOUND_SQL = """CASE
  WHEN regexp_full_match({a}, '-?[0-9]+[smhdw]') THEN
    {t} + to_seconds(CAST(regexp_extract({a}, '^(-?[0-9]+)', 1) AS BIGINT)
      * CASE right({a}, 1) WHEN 's' THEN 1 WHEN 'm' THEN 60 WHEN 'h' THEN 3600 WHEN 'd' THEN 86400 ELSE 604800 END)
  WHEN regexp_full_match({a}, '[0-9]+') THEN to_timestamp(CAST({a} AS BIGINT))
  WHEN regexp_full_match({a}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?(Z|[+-][0-9]{{2}}:[0-9]{{2}})')
    THEN CAST({a} AS TIMESTAMPTZ)
END"""

_BOUNDS_CTE = f"""raw_bounds AS (
  SELECT request_id, item_arg, measurement,
    {_BOUND_SQL.format(a="start_arg", t="asked_at")} AS s,
    CASE WHEN stop_arg IS NULL THEN asked_at ELSE {_BOUND_SQL.format(a="stop_arg", t="asked_at")} END AS e
  FROM history_requests
), bounds AS (
  SELECT request_id, item_arg, measurement, s IS NOT NULL AND e IS NOT NULL AS readable,
    CASE WHEN s IS NOT NULL AND e IS NOT NULL THEN s END AS start_time,
    CASE WHEN s IS NOT NULL AND e IS NOT NULL THEN e END AS stop_time
  FROM raw_bounds
)"""

REQUEST_BOUNDS_SQL = f"WITH {_BOUNDS_CTE}\nSELECT request_id, start_time, stop_time, readable FROM bounds"

REQUEST_BATCH_SQL = f"""WITH {_MERGED_CTE}, {_BOUNDS_CTE}
SELECT b.request_id, m._measurement, m.itemID, m._time, m.avgHighPrice, m.avgLowPrice, m.highPriceVolume, m.lowPriceVolume
FROM bounds b JOIN merged m ON m.itemID = b.item_arg
WHERE b.readable AND m._time >= b.start_time AND m._time < b.stop_time
  AND (b.measurement IS NULL OR m._measurement = b.measurement)"""

_GRID_CTE = """grid AS (
  SELECT range AS slot FROM range(1709251200, (SELECT max(slot) + 300 FROM feed_responses), 300)
), pages AS (
  SELECT DISTINCT page FROM (SELECT page FROM feed_responses UNION ALL SELECT page FROM ingest_ledger)
  WHERE page IS NOT NULL
), pending AS (
  SELECT g.slot, p.page FROM grid g CROSS JOIN pages p
  WHERE NOT EXISTS (SELECT 1 FROM ingest_ledger l WHERE l.slot = g.slot AND l.page = p.page)
)"""

SLOT_GRID_SQL = "SELECT range AS slot FROM range(1709251200, (SELECT max(slot) + 300 FROM feed_responses), 300)"

LEDGER_GAPS_SQL = f"WITH {_GRID_CTE}\nSELECT slot, page FROM pending"

INGEST_CURSOR_SQL = f"""WITH {_GRID_CTE}
SELECT coalesce(
  (SELECT min(slot) FROM pending),
  (SELECT 1709251200 + CAST(ceil(greatest(max(slot) + 300 - 1709251200, 0) / 300) AS BIGINT) * 300 FROM feed_responses)
) AS cursor"""

RECORDED_FETCH_SQL = """WITH grid AS (
  SELECT range AS slot FROM range(1709251200, (SELECT max(slot) + 300 FROM feed_responses), 300)
), pages AS (
  SELECT DISTINCT page FROM feed_responses
), last_attempt AS (
  SELECT slot, page, arg_max(status, (fetched_at, response_id)) AS status, arg_max(body, (fetched_at, response_id)) AS body
  FROM feed_responses GROUP BY slot, page
)
SELECT g.slot, p.page, a.status, a.body
FROM grid g CROSS JOIN pages p LEFT JOIN last_attempt a ON a.slot = g.slot AND a.page = p.page"""

DAILY_BARS_SQL = f"""WITH {_MERGED_CTE}
SELECT _measurement, itemID, CAST(_time AS DATE) AS day, count(*) AS n_bars,
  min(_time) AS first_time, max(_time) AS last_time,
  arg_min(avgHighPrice, _time) FILTER (WHERE avgHighPrice IS NOT NULL) AS open_high_price,
  arg_max(avgHighPrice, _time) FILTER (WHERE avgHighPrice IS NOT NULL) AS close_high_price,
  max(avgHighPrice) AS max_high_price,
  arg_min(avgLowPrice, _time) FILTER (WHERE avgLowPrice IS NOT NULL) AS open_low_price,
  arg_max(avgLowPrice, _time) FILTER (WHERE avgLowPrice IS NOT NULL) AS close_low_price,
  min(avgLowPrice) AS min_low_price,
  sum(CAST(highPriceVolume AS HUGEINT)) AS high_volume,
  sum(CAST(lowPriceVolume AS HUGEINT)) AS low_volume
FROM merged
GROUP BY _measurement, itemID, CAST(_time AS DATE)"""

SPREADS_SQL = f"""WITH {_MERGED_CTE}
SELECT _measurement, itemID, _time, avgHighPrice, avgLowPrice,
  CAST(avgHighPrice AS HUGEINT) - CAST(avgLowPrice AS HUGEINT) AS spread,
  CASE WHEN avgLowPrice <> 0 THEN
    CAST(CAST(avgHighPrice AS HUGEINT) - CAST(avgLowPrice AS HUGEINT) AS DOUBLE) / CAST(avgLowPrice AS DOUBLE)
  END AS spread_ratio
FROM merged
WHERE avgHighPrice IS NOT NULL AND avgLowPrice IS NOT NULL"""

STALE_SERIES_SQL = """WITH last AS (
  SELECT _measurement, itemID, max(_time) AS last_time
  FROM bucket_points
  WHERE coalesce(avgHighPrice, avgLowPrice, highPriceVolume, lowPriceVolume) IS NOT NULL
  GROUP BY _measurement, itemID
), newest AS (
  SELECT _measurement, max(last_time) AS newest_time FROM last GROUP BY _measurement
)
SELECT _measurement, itemID, last_time, newest_time,
  CAST(epoch_us(newest_time) - epoch_us(last_time) AS DOUBLE) / CAST(1000000 AS DOUBLE) AS lag_seconds
FROM last JOIN newest USING (_measurement)
WHERE epoch_us(newest_time) - epoch_us(last_time) >= CAST(3600 AS BIGINT) * 1000000"""

PRICE_MOVES_SQL = f"""WITH {_MERGED_CTE}, bars AS (
  SELECT _measurement, itemID, _time, 'avgHighPrice' AS _field, avgHighPrice AS _value
  FROM merged WHERE _measurement = 'itemData' AND avgHighPrice IS NOT NULL
  UNION ALL
  SELECT _measurement, itemID, _time, 'avgLowPrice' AS _field, avgLowPrice AS _value
  FROM merged WHERE _measurement = 'itemData' AND avgLowPrice IS NOT NULL
), moves AS (
  SELECT c._measurement, c.itemID, c._time, c._field, p._value AS prev_value, c._value,
    CAST(CAST(c._value AS HUGEINT) - CAST(p._value AS HUGEINT) AS DOUBLE) / CAST(p._value AS DOUBLE) AS move
  FROM bars c JOIN bars p
    ON p._measurement = c._measurement AND p.itemID = c.itemID AND p._field = c._field
    AND p._time = c._time - INTERVAL 300 SECOND
  WHERE p._value <> 0
)
SELECT * FROM moves WHERE abs(move) >= 0.25"""

PRINTS_AGAINST_BARS_SQL = f"""WITH {_MERGED_CTE}, bars AS (
  SELECT itemID, _time, _time + INTERVAL 300 SECOND AS ended, avgHighPrice, avgLowPrice
  FROM merged WHERE _measurement = 'itemData'
)
SELECT p.itemID, p._time, p.avgHighPrice, p.avgLowPrice,
  b._time AS bar_time, b.avgHighPrice AS bar_high, b.avgLowPrice AS bar_low,
  CASE WHEN b.avgHighPrice <> 0 THEN CAST(p.avgHighPrice AS DOUBLE) / CAST(b.avgHighPrice AS DOUBLE) - 1 END AS high_gap,
  CASE WHEN b.avgLowPrice <> 0 THEN CAST(p.avgLowPrice AS DOUBLE) / CAST(b.avgLowPrice AS DOUBLE) - 1 END AS low_gap
FROM (SELECT * FROM merged WHERE _measurement = 'itemPrice') p
ASOF LEFT JOIN bars b ON p.itemID = b.itemID AND p._time >= b.ended"""

MARKET_INDEX_SQL = f"""WITH {_MERGED_CTE}, sides AS (
  SELECT itemID, date_trunc('hour', _time) AS hour, CAST(avgHighPrice AS DOUBLE) AS price, CAST(highPriceVolume AS DOUBLE) AS volume
  FROM merged WHERE _measurement = 'itemData' AND avgHighPrice > 0 AND highPriceVolume > 0
  UNION ALL
  SELECT itemID, date_trunc('hour', _time), CAST(avgLowPrice AS DOUBLE), CAST(lowPriceVolume AS DOUBLE)
  FROM merged WHERE _measurement = 'itemData' AND avgLowPrice > 0 AND lowPriceVolume > 0
), prices AS (
  SELECT itemID, hour, sum(price * volume) / sum(volume) AS price, sum(volume) AS volume, dense_rank() OVER (ORDER BY hour) AS n
  FROM sides GROUP BY itemID, hour
), changes AS (
  SELECT p.n, sum(p.price * b.volume) / sum(b.price * b.volume) AS change, count(*) AS n_items
  FROM prices p JOIN prices b ON b.itemID = p.itemID AND b.n = p.n - 1
  GROUP BY p.n
)
SELECT hour, 100 * exp(sum(ln(coalesce(change, 1))) OVER (ORDER BY hour)) AS price_index, coalesce(n_items, 0) AS n_items
FROM (SELECT DISTINCT hour, n FROM prices) LEFT JOIN changes USING (n)"""
