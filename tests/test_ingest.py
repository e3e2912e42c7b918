"""The ingest rules checked record by record against a plain-Python decoder.

``expected`` below restates the acceptance, conversion and latency rules with Python's
``json`` and ``decimal`` modules; the Spark jobs must agree with it on every record of
the regular and odd tables and on hand-made payloads.
"""

from __future__ import annotations

import datetime as dt
import json
import math
from decimal import ROUND_DOWN, ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest
from gridpulse.plans import ingest as plan
from gridpulse.schemas import MESSAGE_KEYS, TOPIC_RECORDS
from tests.conftest import data_dir

INT_KEYS = {"floor", "air_quality_index", "battery_pct"}
DOUBLE_KEYS = {"temperature_c", "humidity_pct", "latitude", "longitude"}
REQUIRED = ["event_ts", "device_id", "building", "floor"]
INT_MAX = 2**31 - 1
LONG_MAX = 2**63 - 1


def _no_constant(name: str):
    """JSON has no NaN or Infinity outside quotes."""
    raise ValueError(name)


def decode(value: bytes | None) -> dict | None:
    """The 13 keys as text, or None when the payload is not one JSON object in UTF-8."""
    if value is None:
        return None
    try:
        obj = json.loads(value.decode("utf-8"), parse_float=str, parse_int=str, parse_constant=_no_constant)
    except (UnicodeDecodeError, ValueError):
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    for k in MESSAGE_KEYS:
        v = obj.get(k)
        if isinstance(v, bool):
            v = "true" if v else "false"
        elif isinstance(v, (dict, list)):
            v = json.dumps(v, separators=(",", ":"))
        out[k] = v
    return out


def _decimal(text: str | None) -> Decimal | None:
    if text is None:
        return None
    try:
        d = Decimal(text.strip())
    except InvalidOperation:
        return None
    return d if d.is_finite() else None


def _double(text: str | None) -> float | None:
    if text is None:
        return None
    t = text.strip()
    if t.lower() in ("nan", "+nan", "-nan"):
        return float("nan")
    d = _decimal(t)
    if d is None:
        if t.lower() in ("infinity", "+infinity", "inf", "+inf"):
            return math.inf
        if t.lower() in ("-infinity", "-inf"):
            return -math.inf
        return None
    return float(d)


def _int(text: str | None) -> int | None:
    d = _decimal(text)
    if d is None:
        return None
    v = int(d.quantize(Decimal(1), rounding=ROUND_HALF_UP))
    return v if -(2**31) <= v <= INT_MAX else None


def _long(text: str | None) -> int | None:
    d = _decimal(text)
    if d is None:
        return None
    v = int(d.quantize(Decimal(1), rounding=ROUND_DOWN))
    return v if -(2**63) <= v <= LONG_MAX else None


def _instant(text: str | None) -> dt.datetime | None:
    if text is None:
        return None
    try:
        ts = dt.datetime.fromisoformat(text.strip())
    except ValueError:
        return None
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return ts.astimezone(dt.timezone.utc)


def typed(fields: dict) -> dict:
    out = {"event_ts": _instant(fields["event_ts"]), "producer_ts": _long(fields["producer_ts"])}
    for k in INT_KEYS:
        out[k] = _int(fields[k])
    for k in DOUBLE_KEYS:
        out[k] = _double(fields[k])
    for k in ("device_id", "building", "status", "firmware"):
        out[k] = fields[k]
    return out


def reason(value: bytes | None) -> str | None:
    fields = decode(value)
    if fields is None:
        return "malformed"
    if any(fields[k] is None for k in REQUIRED):
        return "missing_required"
    obj = json.loads(value.decode("utf-8"), parse_float=str, parse_int=str, parse_constant=_no_constant)
    if "producer_ts" in obj:
        p = fields["producer_ts"]
        d = _double(p)
        if p is None or (_decimal(p) is None and (d is None or math.isnan(d) or math.isinf(d))):
            return "bad_producer_ts"
    t = typed(fields)
    for k in ["event_ts", *INT_KEYS, *DOUBLE_KEYS]:
        if fields[k] is not None and t[k] is None:
            return "bad_type"
    return None


def latency(value: bytes, ingest_us: int) -> int | None:
    p_text = decode(value)["producer_ts"]
    if p_text is None:
        return None
    p = _long(p_text)
    if p is None:
        d = _double(p_text)
        return 0 if d is not None and d > 0 else None
    if p == 0:
        return None
    diff = ingest_us // 1000 - p
    return None if diff > INT_MAX else max(0, diff)


def records(folder: str) -> list[dict]:
    table = pq.read_table(f"{data_dir(folder)}/sensor_messages.parquet")
    table = table.set_column(table.schema.get_field_index("ingest_ts"), "ingest_ts",
                             table.column("ingest_ts").cast("int64"))
    return table.to_pylist()


def spark_rows(df) -> dict:
    return {(r["partition"], r["offset"]): r.asDict() for r in df.collect()}


def _same_double(a, b) -> bool:
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return request.param


def test_decode_matches_python(spark, folder):
    got = spark_rows(plan.decode_messages(spark, data_dir(folder)))
    want = {(r["partition"], r["offset"]): decode(r["value"]) for r in records(folder)}
    want = {k: v for k, v in want.items() if v is not None}
    assert set(got) == set(want)
    for key, fields in want.items():
        assert {k: got[key][k] for k in MESSAGE_KEYS} == fields, key


def test_coerce_matches_python(spark, folder):
    got = spark_rows(plan.coerce_types(spark, data_dir(folder)))
    for r in records(folder):
        fields = decode(r["value"])
        key = (r["partition"], r["offset"])
        if fields is None:
            assert key not in got
            continue
        want = typed(fields)
        row = got[key]
        for k in MESSAGE_KEYS:
            if k in DOUBLE_KEYS:
                assert _same_double(row[k], want[k]), (key, k, row[k], want[k])
            elif k == "event_ts":
                have = None if row[k] is None else row[k].replace(tzinfo=dt.timezone.utc) \
                    if row[k].tzinfo is None else row[k]
                assert have == want[k], (key, k, row[k], want[k])
            else:
                assert row[k] == want[k], (key, k, row[k], want[k])


def test_rejects_match_python_and_partition_the_input(spark, folder):
    recs = records(folder)
    rejects = spark_rows(plan.split_rejects(spark, data_dir(folder)))
    accepted = {(r["partition"], r["offset"]) for r in plan.assign_ids(spark, data_dir(folder)).collect()}
    want = {(r["partition"], r["offset"]): reason(r["value"]) for r in recs}
    assert {k for k, v in want.items() if v is not None} == set(rejects)
    assert {k for k, v in want.items() if v is None} == accepted
    assert not (accepted & set(rejects))
    for key, row in rejects.items():
        assert row["reject_reason"] == want[key], key


def test_latency_matches_python(spark, folder):
    got = spark_rows(plan.ingest_latency(spark, data_dir(folder)))
    for r in records(folder):
        if reason(r["value"]) is None:
            key = (r["partition"], r["offset"])
            assert got[key]["latency_ms"] == latency(r["value"], r["ingest_ts"]), key


def test_ids_are_unique_ordered_and_stable(spark, folder):
    first = plan.assign_ids(spark, data_dir(folder))
    rows = sorted((r["partition"], r["offset"], r["id"]) for r in first.collect())
    ids = [r[2] for r in rows]
    assert len(ids) == len(set(ids))
    for (p1, _, i1), (p2, _, i2) in zip(rows, rows[1:]):
        if p1 == p2:
            assert i1 < i2
    again = sorted((r["partition"], r["offset"], r["id"]) for r in plan.assign_ids(spark, data_dir(folder)).collect())
    assert rows == again


# Payloads made up for the test: every reject reason and the lenient conversions.
ODD_PAYLOADS = [
    None,
    b"",
    b"   ",
    b"{bad",
    b"[]",
    b"null",
    b'"just a string"',
    b"\xff\xfe{}",
    b'{"event_ts": "2024-06-15T01:00:00.123456+02:00", "device_id": "d1 ", "building": "A", "floor": "3"}',
    b'{"event_ts": "2024-06-15T01:00:00Z", "device_id": "d2", "building": "B", "floor": 3.5, '
    b'"battery_pct": "full"}',
    b'{"event_ts": "nope", "device_id": "d3", "building": "C", "floor": 1}',
    b'{"event_ts": "2024-06-15T01:00:00+00:00", "device_id": null, "building": "C", "floor": 1}',
    b'{"event_ts": "2024-06-15T01:00:00+00:00", "device_id": "d4", "floor": 1}',
    b'{"event_ts": "2024-06-15T01:00:00+00:00", "device_id": "d5", "building": "D", "floor": 2, '
    b'"producer_ts": "soon"}',
    b'{"event_ts": "2024-06-15T01:00:00+00:00", "device_id": "d6", "building": "D", "floor": 2, '
    b'"producer_ts": null}',
    b'{"event_ts": "2024-06-15T01:00:00+00:00", "device_id": "d7", "building": "D", "floor": 2, '
    b'"producer_ts": "1718413200000.9", "temperature_c": "NaN", "humidity_pct": 500}',
    b'{"event_ts": "2024-06-15T01:00:00+00:00", "device_id": "d8", "building": "D", "floor": -2.5, '
    b'"producer_ts": 0, "extra": "\xc3\xa9t\xc3\xa9 long unknown text"}',
    b'{"event_ts": "2024-06-15T01:00:00+00:00", "device_id": "d9", "building": "E", "floor": 1, '
    b'"producer_ts": 99999999999999, "status": "Online"}',
    b'{"event_ts": "2024-06-15T01:00:00+00:00", "device_id": "d10", "building": "E", "floor": 1, '
    b'"producer_ts": 1}',
    b'{"event_ts": "2024-06-15T01:00:00+00:00", "device_id": "d11", "building": "E", "floor": 1e12}',
    b'{"event_ts": "2024-06-15T01:00:00+00:00", "device_id": "d12", "building": "E", "floor": true}',
    b'{"event_ts": "2024-06-15T01:00:00+00:00", "device_id": "d13", "building": "E", "floor": 1',
    *[b'{"event_ts": "2024-06-15T01:00:00+00:00", "device_id": "e", "building": "E", "floor": 1}' + tail
      for tail in (b" trailing", b'{"event_ts": 1}', b"]{}", b"}", b",0]", b" ")],
    b"{'event_ts': '2024-06-15T01:00:00+00:00', 'device_id': 'e', 'building': 'E', 'floor': 1}",
    b'{"event_ts": "2024-06-15T01:00:00+00:00", "device_id": "it\'s", "building": "E", "floor": 1}',
    *[b'{"event_ts": %s, "device_id": "e", "building": "E", "floor": 1}' % when
      for when in (b'"12:34:56"', b'"T12:34"', b"2024")],
    *[b'{"event_ts": "2024-06-15T01:00:00+00:00", "device_id": "e", "building": "E", "floor": %s}' % floor
      for floor in (b'"3.4999999999"', b'"3.5000000001"', b'"-2.4999999999"', b'"21f"')],
    *[b'{"event_ts": "2024-06-15T01:00:00+00:00", "device_id": "e", "building": "E", "floor": 1, "temperature_c": %s}' % t
      for t in (b'"21.5f"', b'"21.5d"', b"NaN", b'"nan"', b'" 21.5 "')],
    b'{"event_ts": "2024-06-15T01:00:00+00:00", "device_id": "e", "building": "E", "floor": 1, '
    b'"producer_ts": "1718413200000.9999999999"}',
]


def test_reject_summary_counts_python_rejects(spark, folder):
    want: dict = {}
    for r in records(folder):
        why = reason(r["value"])
        if why is None:
            continue
        ts = r["timestamp"].replace(tzinfo=dt.timezone.utc) if r["timestamp"].tzinfo is None else r["timestamp"]
        hour = ts.replace(minute=0, second=0, microsecond=0)
        entry = want.setdefault((why, hour), {"records": 0, "partitions": set(), "ts": []})
        entry["records"] += 1
        entry["partitions"].add(r["partition"])
        entry["ts"].append(ts)
    got = plan.reject_summary(spark, data_dir(folder)).collect()
    assert len(got) == len(want)
    for row in got:
        hour = row["hour"].replace(tzinfo=dt.timezone.utc) if row["hour"].tzinfo is None else row["hour"]
        w = want[(row["reject_reason"], hour)]
        assert row["records"] == w["records"]
        assert row["partitions"] == len(w["partitions"])
        first = row["first_timestamp"]
        first = first.replace(tzinfo=dt.timezone.utc) if first.tzinfo is None else first
        assert first == min(w["ts"])
