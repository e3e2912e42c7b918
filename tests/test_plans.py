"""Physical plans: filters reach the Parquet scan, only used columns are read, lookups are
broadcast, and the hot paths stay inside whole-stage code generation."""

from __future__ import annotations

import contextlib
import io
from gridpulse.plans import dashboard as db
from gridpulse.plans import trips as tr
from tests.conftest import data_dir


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _scans(df) -> list[str]:
    """The detail section of each Parquet scan node in the formatted plan."""
    sections = [sec.strip() for sec in _plan(df).split("\n\n")]
    return [sec for sec in sections if sec.startswith("(") and "Scan parquet" in sec.splitlines()[0]]


def test_horizon_filter_is_pushed_and_columns_pruned(spark):
    scan = _scans(db.minute_rollup(spark, data_dir("sf0.01")))
    assert len(scan) == 1
    assert "GreaterThan(event_ts," in scan[0]
    assert "ReadSchema: struct<event_ts:timestamp,building:string,temperature_c:double," \
           "humidity_pct:double,latency_ms:int>" in scan[0]


def test_latest_state_reads_only_its_columns(spark):
    scans = _scans(db.latest_per_device(spark, data_dir("sf0.01")))
    assert all("firmware" not in scan and "created_at" not in scan for scan in scans)
    assert sum("ReadSchema: struct<event_ts:timestamp,device_id:string>" in scan for scan in scans) == 1


def test_trip_cleaning_is_pushed_and_zones_broadcast(spark):
    df = tr.borough_month_metrics(spark, data_dir("sf0.01"))
    scans = _scans(df)
    trips_scan = next(s for s in scans if "tpep_pickup_datetime" in s)
    for part in ("GreaterThanOrEqual(tpep_pickup_datetime,", "LessThan(tpep_pickup_datetime,",
                 "GreaterThan(trip_distance,0.0)", "GreaterThan(fare_amount,0.0)"):
        assert part in trips_scan
    assert "VendorID" not in trips_scan and "DOLocationID" not in trips_scan
    assert "BroadcastHashJoin" in _plan(df)
