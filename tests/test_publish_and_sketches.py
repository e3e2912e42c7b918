"""Publish-side jobs against plain-Python answers, and the approximate jobs against exact ones."""

from __future__ import annotations

import datetime as dt
import json
import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from gridpulse.operators import publish as pb
from gridpulse.operators import trips as trip_ops
from gridpulse.plans import publish as plan
from gridpulse.plans import trips as tr
from gridpulse.schemas import TOPIC_RECORDS
from tests.conftest import data_dir

STORED_FIELDS = ["event_ts", "device_id", "building", "floor", "temperature_c", "humidity_pct",
                 "air_quality_index", "battery_pct", "status", "latitude", "longitude", "firmware"]


def _clamp(x, lo, hi):
    if x is None or math.isnan(x):
        return x
    return min(max(x, lo), hi)


def _expected_message(sample: dict, device: dict | None) -> dict:
    d = device or {}
    ts = sample["sample_ts"]
    fields = {
        "event_ts": ts,
        "device_id": sample["device_id"],
        "building": d.get("building"),
        "floor": d.get("floor"),
        "temperature_c": _clamp(sample["temperature_c"], 18, 35),
        "humidity_pct": _clamp(sample["humidity_pct"], 20, 80),
        "air_quality_index": _clamp(sample["air_quality_index"], 10, 200),
        "battery_pct": _clamp(sample["battery_pct"], 10, 100),
        "status": sample["status"],
        "latitude": None if d.get("latitude") is None or sample["lat_jitter"] is None
        else d["latitude"] + sample["lat_jitter"],
        "longitude": None if d.get("longitude") is None or sample["lon_jitter"] is None
        else d["longitude"] + sample["lon_jitter"],
        "firmware": d.get("firmware"),
        "producer_ts": (ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(milliseconds=1),
    }
    for k in ("air_quality_index", "battery_pct"):
        if fields[k] is not None:
            fields[k] = None if math.isnan(fields[k]) else int(fields[k])
    return {k: v for k, v in fields.items() if v is not None}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_published_messages_match_python(spark, folder):
    root = data_dir(folder)
    samples = pq.read_table(f"{root}/sensor_samples.parquet").to_pylist()
    devices = {d["device_id"]: d for d in pq.read_table(f"{root}/devices.parquet").to_pylist()}
    want = [_expected_message(s, devices.get(s["device_id"])) for s in samples]
    got = [json.loads(r["value"]) for r in plan.publish_readings(spark, root).collect()]
    assert len(got) == len(want)

    def key(m):
        return (m["device_id"], m["event_ts"] if isinstance(m["event_ts"], str) else m["event_ts"].isoformat())

    for m in got:
        m["event_ts"] = dt.datetime.fromisoformat(m["event_ts"]).astimezone(dt.timezone.utc)
    got.sort(key=lambda m: (m["device_id"], m["event_ts"], json.dumps(m, sort_keys=True, default=str)))
    want.sort(key=lambda m: (m["device_id"], m["event_ts"], json.dumps(m, sort_keys=True, default=str)))
    for g, w in zip(got, want):
        assert set(g) == set(w), (g, w)
        for k, v in w.items():
            if isinstance(v, float) and k in ("temperature_c", "humidity_pct"):
                assert abs(g[k] - round(v, 2)) <= 0.01 + 1e-9, (k, g, w)
            elif isinstance(v, float):
                assert g[k] == pytest.approx(v, rel=1e-12), (k, g, w)
            else:
                assert g[k] == v, (k, g, w)


def test_made_up_samples_condition_and_enrich(spark):
    ts = dt.datetime(2024, 6, 15, 6, 0, tzinfo=dt.timezone.utc)
    # Samples and registry rows made up for the test: out-of-range, NULL, NaN and unknown-device cases.
    samples = spark.createDataFrame(
        [("a", ts, 40.123, 10.0, 250.9, -5.0, "online", 0.001, -0.001),
         ("a", ts, None, 55.555, None, 99.99, None, None, None),
         ("ghost", ts, float("nan"), 79.999, 10.5, 100.0, "fault", 0.0, 0.0)],
        "device_id string, sample_ts timestamp, temperature_c double, humidity_pct double, "
        "air_quality_index double, battery_pct double, status string, lat_jitter double, lon_jitter double")
    devices = spark.createDataFrame([("a", "A", 2, 40.0, -70.0, "3.1.0")],
                                    "device_id string, building string, floor int, latitude double, "
                                    "longitude double, firmware string")
    cond = pb.condition_measurements(samples).collect()
    assert (cond[0]["temperature_c"], cond[0]["humidity_pct"], cond[0]["air_quality_index"],
            cond[0]["battery_pct"]) == (35.0, 20.0, 200, 10)
    assert cond[1]["temperature_c"] is None and cond[1]["air_quality_index"] is None
    assert cond[1]["humidity_pct"] == 55.56 or cond[1]["humidity_pct"] == 55.55
    assert cond[1]["battery_pct"] == 99
    assert math.isnan(cond[2]["temperature_c"]) and cond[2]["air_quality_index"] == 10
    enriched = {(r["device_id"], r["latitude"]) for r in pb.enrich_readings(samples, devices).collect()}
    assert ("ghost", None) in enriched and ("a", 40.001) in enriched and ("a", None) in enriched


def _within_rank(values: list[float], estimate: float, q: float, tolerance: float) -> bool:
    """True when ``estimate`` sits within ``tolerance`` of rank ``q`` among ``values``."""
    n = len(values)
    below = sum(1 for v in values if v < estimate)
    at_most = sum(1 for v in values if v <= estimate)
    lo, hi = (q - tolerance) * n, (q + tolerance) * n
    return at_most >= lo and below <= hi


def test_fare_quantiles_close_to_exact(spark):
    root = data_dir("sf0.01")
    got = tr.approx_fare_quantiles(spark, root).collect()
    enriched = tr.enrich_trips(spark, root).select(trip_ops._month(), F.col("Borough").alias("borough"), "fare_amount")
    fares = {}
    for r in enriched.collect():
        fares.setdefault((r["month"], r["borough"]), []).append(r["fare_amount"])
    assert len(got) == len(fares)
    for r in got:
        values = sorted(fares[(r["month"], r["borough"])])
        assert r["trips"] == len(values)
        assert _within_rank(values, r["median_fare"], 0.5, 0.01)
        assert _within_rank(values, r["p90_fare"], 0.9, 0.01)
