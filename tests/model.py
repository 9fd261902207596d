"""A plain-Python model of every job, row by row, to check the Spark jobs against.

It reads the same Parquet tables with pyarrow and applies each rule directly:
JSON through the standard library (keeping repeated keys), merges with
dictionaries.  It is slow and only meant for the small test tables.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

FIELDS = ("avgHighPrice", "avgLowPrice", "highPriceVolume", "lowPriceVolume")
START = 1709251200
STEP = 300
I64 = (-(2**63), 2**63 - 1)
UTC = dt.timezone.utc


def table(dirname, name):
    return pq.read_table(f"{dirname}/{name}.parquet").to_pylist()


def micros(ts):
    """Epoch microseconds of a datetime; naive means UTC."""
    if ts is None:
        return None
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=UTC)
    delta = ts - dt.datetime(1970, 1, 1, tzinfo=UTC)
    return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds


class _Obj(list):
    """A JSON object as its list of (key, value) pairs, repeats kept."""


def _reject_constant(name):
    raise ValueError(name)


def load_json(body):
    """The JSON value of ``body`` with objects as :class:`_Obj`, or raise ValueError."""
    return json.loads(body, object_pairs_hook=_Obj, parse_constant=_reject_constant)


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool) and I64[0] <= v <= I64[1]


def classify(body):
    """``(reason, timestamp, entries)``: reason None for a valid snapshot."""
    if body is None:
        return "no_body", None, None
    try:
        doc = load_json(body)
    except ValueError:
        return "not_json", None, None
    if not isinstance(doc, _Obj):
        return "not_snapshot", None, None
    top = dict(doc)
    ts, data = top.get("timestamp"), top.get("data")
    if not _is_int(ts) or not isinstance(data, _Obj):
        return "not_snapshot", None, None
    entries = []
    for key, item in data:
        if not isinstance(item, _Obj):
            return "bad_item", None, None
        fields = dict(item)
        if any(f not in fields for f in FIELDS):
            return "bad_item", None, None
        if any(not (fields[f] is None or _is_int(fields[f])) for f in FIELDS):
            return "bad_item", None, None
        entries.append((key, tuple(fields[f] for f in FIELDS)))
    return None, ts, entries


def distinct_feed(d):
    seen = {}
    for r in table(d, "feed_responses"):
        seen.setdefault(r["response_id"], r)
    return list(seen.values())


def feed_now(d):
    return max(r["slot"] for r in table(d, "feed_responses")) + STEP


def bucket_now(rows):
    return max(micros(r["_time"]) for r in rows) + 1_000_000


# Points.


def merge_stored(rows):
    """Merged points: key -> fields, per field the greatest (write_seq, value)."""
    best = defaultdict(lambda: [None] * 4)
    for r in rows:
        key = (r["_measurement"], r["itemID"], micros(r["_time"]))
        cur = best[key]
        for i, f in enumerate(FIELDS):
            v = r[f]
            if v is not None and (cur[i] is None or (r["write_seq"], v) > cur[i]):
                cur[i] = (r["write_seq"], v)
    out = {}
    for key, vals in best.items():
        fields = tuple(None if c is None else c[1] for c in vals)
        if any(v is not None for v in fields):
            out[key] = fields
    return out


def merge_batch(points):
    """One write: per key the larger non-null value per field; all-null dropped."""
    best = defaultdict(lambda: [None] * 4)
    for key, fields in points:
        cur = best[key]
        for i, v in enumerate(fields):
            if v is not None and (cur[i] is None or v > cur[i]):
                cur[i] = v
    return {k: tuple(v) for k, v in best.items() if any(x is not None for x in v)}


def record_point(r, precision_us):
    item = (r["tags"] or {})
    item = dict(item) if not isinstance(item, dict) else item
    if "itemID" not in item or item["itemID"] is None:
        return None
    if r["time_epoch"] is not None:
        t = r["time_epoch"] * 1_000_000
    elif r["time_wall"] is not None:
        t = micros(r["time_wall"])
        if not precision_us:
            t = (t // 1_000_000) * 1_000_000
    else:
        return None
    fields = dict(r["fields"] or {})
    return (r["measurement"], item["itemID"], t), tuple(fields.get(f) for f in FIELDS)


def _records(d):
    out = []
    for r in table(d, "point_records"):
        r = dict(r)
        r["tags"] = dict(r["tags"]) if r["tags"] is not None else None
        r["fields"] = dict(r["fields"]) if r["fields"] is not None else None
        out.append(r)
    return out


def points_from_records(d):
    rows = []
    for r in _records(d):
        p = record_point(r, True)
        if p:
            rows.append((r["record_id"], *p[0], *p[1]))
    return rows


def time_normalize(d):
    rows = []
    for r in _records(d):
        if r["time_epoch"] is not None:
            t = r["time_epoch"] * 1_000_000
        elif r["time_wall"] is not None:
            t = (micros(r["time_wall"]) // 1_000_000) * 1_000_000
        else:
            t = None
        rows.append((r["record_id"], t))
    return rows


def _written_records(d):
    pts = [record_point(r, False) for r in _records(d)]
    return merge_batch([p for p in pts if p])


def points_write(d):
    return [(*k, *v) for k, v in _written_records(d).items()]


def records_write_readback(d):
    merged = _written_records(d)
    now = max(k[2] for k in merged) + 1_000_000
    lo = now - 10 * 3600 * 1_000_000
    rows = [(k[2], k[1], *v) for k, v in merged.items() if k[1] == "2" and lo <= k[2] < now]
    return sorted(rows, key=lambda r: r[0])


def points_upsert(d):
    return [(*k, *v) for k, v in merge_stored(table(d, "bucket_points")).items()]


def bucket_scan(d):
    rows = []
    for k, v in merge_stored(table(d, "bucket_points")).items():
        for f, x in zip(FIELDS, v):
            if x is not None:
                rows.append((*k, f, x))
    return rows


pivot_fields = points_upsert


def bucket_compaction(d):
    rows = table(d, "bucket_points")
    merged = merge_stored(rows)
    top = defaultdict(int)
    for r in rows:
        key = (r["_measurement"], r["itemID"], micros(r["_time"]))
        top[key] = max(top[key], r["write_seq"])
    return [(*k, *v, top[k]) for k, v in merged.items()]


def replay_conflicts(d):
    rows = table(d, "bucket_points")
    merged = merge_stored(rows)
    values = defaultdict(set)
    for r in rows:
        key = (r["_measurement"], r["itemID"], micros(r["_time"]))
        for f in FIELDS:
            if r[f] is not None:
                values[(key, f)].add(r[f])
    out = []
    for (key, f), vals in values.items():
        if len(vals) >= 2:
            kept = merged[key][FIELDS.index(f)] if key in merged else None
            out.append((*key, f, len(vals), kept))
    return out


def _stored_rows(d):
    return [
        (r["_measurement"], r["itemID"], micros(r["_time"]), *[r[f] for f in FIELDS], r["write_seq"])
        for r in table(d, "bucket_points")
    ]


def range_relative(d):
    rows = table(d, "bucket_points")
    now = bucket_now(rows)
    lo = now - 10 * 3600 * 1_000_000
    return [r for r in _stored_rows(d) if lo <= r[2] < now]


def _instant(text):
    return micros(dt.datetime.fromisoformat(text.replace("Z", "+00:00")))


def range_absolute(d):
    lo, hi = _instant("2024-03-01T00:10:00Z"), _instant("2024-03-01T12:10:00Z")
    return [r for r in _stored_rows(d) if lo <= r[2] < hi]


def tag_filter(d):
    return [r for r in _stored_rows(d) if r[1] in ("2", "6", "8")]


def keep_columns(d):
    return [(r[2], r[1], r[3]) for r in _stored_rows(d)]


def _history(merged, item, lo, hi, measurement=None):
    rows = [
        (k[2], k[1], *v)
        for k, v in merged.items()
        if k[1] == item and lo <= k[2] < hi and (measurement is None or k[0] == measurement)
    ]
    return sorted(rows, key=lambda r: r[0])


def series_history(d):
    rows = table(d, "bucket_points")
    now = bucket_now(rows)
    return _history(merge_stored(rows), "2", now - 7 * 86400 * 1_000_000, now)


def parameterized_query(d):
    rows = table(d, "bucket_points")
    now = bucket_now(rows)
    return _history(merge_stored(rows), "2", now - 10 * 3600 * 1_000_000, now)


def multi_series_history(d):
    merged = merge_stored(table(d, "bucket_points"))
    lo, hi = _instant("2024-03-01T00:10:00Z"), _instant("2024-03-01T12:10:00Z")
    rows = [
        (k[2], k[1], *v)
        for k, v in merged.items()
        if k[0] == "itemData" and k[1] in ("2", "6", "8") and lo <= k[2] < hi
    ]
    return sorted(rows, key=lambda r: (r[1], r[0]))


UNITS = {"s": 1, "m": 60, "h": 3600, "d": 86400, "w": 604800}


def parse_bound(arg, asked):
    if arg is None:
        return None
    m = re.fullmatch(r"(-?)([0-9]+)([smhdw])", arg)
    if m:
        sec = int(m.group(2)) * UNITS[m.group(3)]
        return asked + (-sec if m.group(1) else sec) * 1_000_000
    if re.fullmatch(r"[0-9]+", arg):
        return int(arg) * 1_000_000
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})", arg):
        return _instant(arg)
    return None


def _bounds(r):
    asked = micros(r["asked_at"])
    start = parse_bound(r["start_arg"], asked)
    stop = asked if r["stop_arg"] is None else parse_bound(r["stop_arg"], asked)
    ok = start is not None and stop is not None
    return (start, stop, ok) if ok else (None, None, False)


def request_bounds(d):
    return [(r["request_id"], *_bounds(r)) for r in table(d, "history_requests")]


def history_request_batch(d):
    merged = merge_stored(table(d, "bucket_points"))
    by_item = defaultdict(list)
    for k, v in merged.items():
        by_item[k[1]].append((k, v))
    out = []
    for r in table(d, "history_requests"):
        start, stop, ok = _bounds(r)
        if not ok:
            continue
        for k, v in by_item.get(r["item_arg"], []):
            if start <= k[2] < stop and (r["measurement"] is None or k[0] == r["measurement"]):
                out.append((r["request_id"], *k, *v))
    return out


# The feed.


def _valid(d):
    out = []
    for r in distinct_feed(d):
        reason, ts, entries = classify(r["body"])
        if reason is None:
            out.append((r, ts, entries))
    return out


def snapshot_parse(d):
    out = []
    for r in distinct_feed(d):
        reason, ts, entries = classify(r["body"])
        ok = reason is None
        out.append((r["response_id"], r["slot"], r["page"], ok, ts if ok else None, len(entries) if ok else None))
    return out


def snapshot_rejects(d):
    out = []
    for r in distinct_feed(d):
        reason, _, _ = classify(r["body"])
        if reason is not None:
            out.append((r["response_id"], r["slot"], r["page"], r["status"], reason))
    return out


def snapshot_explode(d):
    return [(r["response_id"], r["slot"], r["page"], k, *f) for r, _, e in _valid(d) for k, f in e]


def points_build(d):
    return [(r["response_id"], "itemData", k, ts * 1_000_000, *f) for r, ts, e in _valid(d) for k, f in e]


def snapshot_keys(d):
    out = set()
    for r in distinct_feed(d):
        if r["body"] is None:
            continue
        try:
            doc = load_json(r["body"])
        except ValueError:
            continue
        if isinstance(doc, _Obj):
            for k, _ in doc:
                out.add((r["response_id"], k))
    return list(out)


def snapshot_item_lookup(d):
    out = []
    for r, _, e in _valid(d):
        hits = [f for k, f in e if k == "2"]
        if hits:
            out.append((r["response_id"], r["slot"], r["page"], *hits[-1]))
    return out


def response_time_drift(d):
    return [(r["response_id"], r["slot"], r["page"], ts, ts - r["slot"]) for r, ts, _ in _valid(d) if ts != r["slot"]]


def duplicate_item_keys(d):
    out = []
    for r, _, e in _valid(d):
        for k, n in Counter(k for k, _ in e).items():
            if n > 1:
                out.append((r["response_id"], r["slot"], r["page"], k, n))
    return out


def fetch_attempts(d):
    groups = defaultdict(list)
    for r in distinct_feed(d):
        groups[(r["slot"], r["page"])].append(r)
    out = []
    for (slot, page), rs in groups.items():
        last = max(rs, key=lambda r: (micros(r["fetched_at"]), r["response_id"]))
        out.append((
            slot, page, len(rs), sum(classify(r["body"])[0] is None for r in rs),
            min(micros(r["fetched_at"]) for r in rs), max(micros(r["fetched_at"]) for r in rs), last["status"],
        ))
    return out


def snapshot_raw_table(d):
    out = []
    for r in distinct_feed(d):
        if r["body"] is None:
            continue
        try:
            doc = load_json(r["body"])
        except ValueError:
            continue
        if isinstance(doc, _Obj):
            out.append((r["response_id"], r["slot"], r["page"], r["body"]))
    return out


def chosen(d, pairs=None):
    """(slot, page) -> (timestamp, entries) of the chosen valid answer."""
    best = {}
    for r, ts, e in _valid(d):
        key = (r["slot"], r["page"])
        if pairs is not None and key not in pairs:
            continue
        order = (micros(r["fetched_at"]), r["response_id"])
        if key not in best or order > best[key][0]:
            best[key] = (order, ts, e)
    return {k: (v[1], v[2]) for k, v in best.items()}


def live_backfill(d):
    """The first valid answer of each slot and page, in the order of the attempts."""
    first = {}
    for r, ts, e in _valid(d):
        key, order = (r["slot"], r["page"]), (micros(r["fetched_at"]), r["response_id"])
        if key not in first or order < first[key][0]:
            first[key] = (order, ts, e)
    return [(*k, *v) for k, v in _points_of({k: (v[1], v[2]) for k, v in first.items()}).items()]


def _points_of(ch):
    return merge_batch([(("itemData", k, ts * 1_000_000), f) for ts, e in ch.values() for k, f in e])


def feed_to_points(d):
    return [(*k, *v) for k, v in _points_of(chosen(d)).items()]


def snapshot_series_history(d):
    now = feed_now(d) * 1_000_000
    return _history(_points_of(chosen(d)), "2", now - 7 * 86400 * 1_000_000, now)


def slot_commit_rows(d):
    out = []
    for (slot, page), (_, e) in chosen(d).items():
        n = len({k for k, f in e if any(x is not None for x in f)})
        out.append((slot, page, n))
    return out


def _pages(d):
    return {r["page"] for r in table(d, "feed_responses")} | {r["page"] for r in table(d, "ingest_ledger")}


def slot_grid(d):
    return [(s,) for s in range(START, max(START, feed_now(d)), STEP)]


def ledger_gaps(d):
    done = {(r["slot"], r["page"]) for r in table(d, "ingest_ledger")}
    pages = _pages(d)
    return [(s, p) for (s,) in slot_grid(d) for p in pages if (s, p) not in done]


def ingest_cursor(d):
    gaps = ledger_gaps(d)
    if gaps:
        return [(min(s for s, _ in gaps),)]
    now = feed_now(d)
    return [(START + -(-(now - START) // STEP) * STEP,)]


def snapshot_fetch(d):
    last = {}
    for r in distinct_feed(d):
        key = (r["slot"], r["page"])
        order = (micros(r["fetched_at"]), r["response_id"])
        if key not in last or order > last[key][0]:
            last[key] = (order, r["status"], r["body"])
    pages = {r["page"] for r in table(d, "feed_responses")}
    out = []
    for (s,) in slot_grid(d):
        for p in pages:
            hit = last.get((s, p))
            out.append((s, p, hit[1] if hit else None, hit[2] if hit else None))
    return out


def incremental_backfill(d):
    stored = table(d, "bucket_points")
    pending = set(ledger_gaps(d))
    ch = chosen(d, pending)
    seq = max(r["write_seq"] for r in stored) + 1
    new_rows = [
        {"_measurement": k[0], "itemID": k[1], "_time": k[2], "write_seq": seq, **dict(zip(FIELDS, v))}
        for k, v in _points_of(ch).items()
    ]
    old_rows = [dict(r, _time=micros(r["_time"])) for r in stored]
    merged = merge_stored_micros(old_rows + new_rows)
    return [(*k, *v) for k, v in merged.items()]


def merge_stored_micros(rows):
    fixed = [dict(r, _time=dt.datetime.fromtimestamp(0, UTC) + dt.timedelta(microseconds=r["_time"])) for r in rows]
    return merge_stored(fixed)


def stream_ingest(d):
    """Every valid answer in arrival order: later answers win per field, larger value within one."""
    best = defaultdict(lambda: [None] * 4)
    for r, ts, e in _valid(d):
        order = (micros(r["fetched_at"]), r["response_id"])
        for k, f in e:
            cur = best[("itemData", k, ts * 1_000_000)]
            for i, v in enumerate(f):
                if v is not None and (cur[i] is None or (order, v) > cur[i]):
                    cur[i] = (order, v)
    out = []
    for key, vals in best.items():
        fields = tuple(None if c is None else c[1] for c in vals)
        if any(v is not None for v in fields):
            out.append((*key, *fields))
    return out


stream_raw_archive = snapshot_raw_table


# Reports.


def _utc_day(t_micros):
    return (dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(microseconds=t_micros)).date()


def item_daily_bars(d):
    days = defaultdict(list)
    for (m, item, t), v in merge_stored(table(d, "bucket_points")).items():
        days[(m, item, _utc_day(t))].append((t, v))
    out = []
    for (m, item, day), pts in days.items():
        pts.sort(key=lambda p: p[0])
        high = [v[0] for _, v in pts if v[0] is not None]
        low = [v[1] for _, v in pts if v[1] is not None]
        high_vol = [v[2] for _, v in pts if v[2] is not None]
        low_vol = [v[3] for _, v in pts if v[3] is not None]
        out.append((
            m, item, day, len(pts), pts[0][0], pts[-1][0],
            high[0] if high else None, high[-1] if high else None, max(high) if high else None,
            low[0] if low else None, low[-1] if low else None, min(low) if low else None,
            sum(high_vol) if high_vol else None, sum(low_vol) if low_vol else None,
        ))
    return out


def spread_history(d):
    out = []
    for (m, item, t), v in merge_stored(table(d, "bucket_points")).items():
        high, low = v[0], v[1]
        if high is not None and low is not None:
            spread = high - low
            out.append((m, item, t, high, low, spread, float(spread) / float(low) if low != 0 else None))
    return out


def stale_items(d, age_seconds=3600):
    last = {}
    for r in table(d, "bucket_points"):
        if any(r[f] is not None for f in FIELDS):
            key, t = (r["_measurement"], r["itemID"]), micros(r["_time"])
            last[key] = max(last.get(key, t), t)
    newest = {}
    for (m, _), t in last.items():
        newest[m] = max(newest.get(m, t), t)
    return [
        (m, item, t, newest[m], (newest[m] - t) / 1e6)
        for (m, item), t in last.items()
        if newest[m] - t >= age_seconds * 1_000_000
    ]


def price_moves(d, min_move=0.25):
    merged = merge_stored(table(d, "bucket_points"))
    out = []
    for (m, item, t), v in merged.items():
        if m != "itemData":
            continue
        prev = merged.get((m, item, t - 300 * 1_000_000))
        if prev is None:
            continue
        for i, f in enumerate(("avgHighPrice", "avgLowPrice")):
            if v[i] is not None and prev[i] is not None and prev[i] != 0:
                move = float(v[i] - prev[i]) / float(prev[i])
                if abs(move) >= min_move:
                    out.append((m, item, t, f, prev[i], v[i], move))
    return out


def bucket_feed_audit(d):
    """Fields whose value differs between the chosen answers and the merged itemData points."""
    committed = {(r["slot"], r["page"]) for r in table(d, "ingest_ledger")}
    ch = chosen(d)
    fed = {(k[1], k[2]): v for k, v in _points_of(ch).items()}
    done = {(item, ts * 1_000_000) for pair, (ts, e) in ch.items() if pair in committed for item, _ in e}
    held = {(k[1], k[2]): v for k, v in merge_stored(table(d, "bucket_points")).items() if k[0] == "itemData"}
    none = (None,) * 4
    return [
        (*key, f, a, b, key in done)
        for key in fed.keys() | held.keys()
        for f, a, b in zip(FIELDS, fed.get(key, none), held.get(key, none), strict=True)
        if a != b
    ]


def stream_latest_prices(d):
    """Per item and price side, the quote with the latest document time, arrival, answer, then price."""
    best = defaultdict(lambda: [None, None])
    for r, ts, e in _valid(d):
        for item, f in e:
            for side in (0, 1):
                if f[side] is not None:
                    quote = (ts * 1_000_000, micros(r["fetched_at"]), r["response_id"], f[side])
                    best[item][side] = max(best[item][side] or quote, quote)
    return [(item, *((q[3], q[0]) if q else (None, None)), *((p[3], p[0]) if p else (None, None))) for item, (q, p) in best.items() if q or p]
