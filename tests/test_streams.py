"""Laws of the streaming ingest, the stateful streams and the merges.

Each streaming or incremental result is checked against a from-scratch batch answer
computed another way (window ranking, plain aggregates or DuckDB SQL).
"""

from __future__ import annotations

import datetime as dt
import os
import time
import uuid

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from gridpulse.operators import telemetry as tm
from gridpulse.plans import dashboard as db
from gridpulse.plans import ingest as plan
from gridpulse.schemas import LATEST_COLUMNS, READING_COLUMNS, READINGS
from gridpulse.sources import Dataset, scan_readings
from gridpulse.streaming import state as st
from tests.conftest import data_dir, duck_over
from tests.frames import compare

VALUE_COLUMNS = [c for c in READING_COLUMNS if c != "created_at"]


def test_minute_rollup_stream_equals_history(spark):
    root = data_dir("sf0.01")
    got = plan.minute_rollup_stream(spark, root)
    expected = duck_over(root).sql(db.MINUTE_ROLLUP_HISTORY_SQL).to_arrow_table()
    assert compare(got.toArrow(), expected) is None


def _ranked_latest(rows, order):
    w = Window.partitionBy("device_id").orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return rows.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").select(*LATEST_COLUMNS)


def _refreshed(spark, base, source, checkpoint, earliest=None):
    """Run the refresh over a folder of readings until it has read them all."""
    stream = spark.readStream.schema(READINGS).option("maxFilesPerTrigger", 1).parquet(source)
    query = st.start_refresh(stream, f"{base}/tables", f"{base}/{checkpoint}", period="1 second", earliest=earliest)
    st.stop_when_read(query)
    return query


def test_refresh_ticks_on_and_drops_readings_behind_the_horizon(spark, scratch):
    root, base = data_dir("sf0.001"), f"{scratch}/refresh-{uuid.uuid4().hex[:8]}"
    readings = scan_readings(spark, Dataset(root).path("readings"))
    readings.repartition(3).write.parquet(f"{base}/in")
    query = _refreshed(spark, base, f"{base}/in", "ckpt")
    assert len(query.recentProgress) > 3                 # three files, and a tick without a new one
    assert spark.read.parquet(f"{base}/tables/{st.RECENT}").count() == 0
    st.refresh_at(spark, f"{base}/tables", F.current_timestamp())
    outputs = st.read_outputs(spark, f"{base}/tables")
    kpis, latest = outputs["kpis"].first(), tm.latest_per_device(readings)
    assert kpis["online_cnt"] == tm.online_count(latest).first()[0] and kpis["events_30m"] == kpis["avg_latency"] == 0
    assert compare(outputs["devices"].toArrow(), latest.toArrow()) is None
    assert compare(outputs["statuses"].toArrow(), tm.status_distribution(latest).toArrow()) is None


def test_a_new_checkpoint_counts_no_reading_again(spark, scratch):
    base = f"{scratch}/again-{uuid.uuid4().hex[:8]}"
    readings = scan_readings(spark, Dataset(data_dir("sf0.01")).path("readings"))
    early, late = (readings.filter(f"id % 3 {test} 0").repartition(2) for test in ("<>", "="))
    early.write.parquet(f"{base}/in")
    for run in ("first", "second", "third"):
        stream = spark.readStream.schema(READINGS).option("maxFilesPerTrigger", 1).parquet(f"{base}/in")
        st.start_minute_rollup(stream, f"{base}/rollup", f"{base}/rollup-{run}", True, fold_every=2).awaitTermination()
        _refreshed(spark, base, f"{base}/in", run, db.SNAPSHOT_AS_OF)
        st.refresh_at(spark, f"{base}/tables", db.SNAPSHOT_AS_OF)
        stored = early if run == "first" else readings
        assert compare(st.read_minute_rollup(spark, f"{base}/rollup").toArrow(), tm.minute_rollup(stored).toArrow()) is None
        want = tm.recent_readings(stored, db.SNAPSHOT_AS_OF).count()
        assert st.read_outputs(spark, f"{base}/tables")["kpis"].first()["events_30m"] == want > 0
        if run == "first":
            late.write.mode("append").parquet(f"{base}/in")


def test_published_samples_are_stored_as_readings(spark):
    root = data_dir("odd")
    got = plan.publish_and_ingest(spark, root)
    assert got.select("id").distinct().count() == got.count()
    samples, devices = (spark.read.parquet(Dataset(root).path(t)) for t in ("sensor_samples", "devices"))
    known = samples.join(devices.select("device_id"), "device_id", "left_semi")
    delay = (F.unix_millis(F.lit("2024-06-15T12:00:00Z").cast("timestamp")) - F.unix_millis("sample_ts"))
    want = known.select("device_id", F.col("sample_ts").alias("event_ts"), "status",
                        F.greatest(F.lit(0), delay).try_cast("int").alias("latency_ms"))
    assert compare(got.select(*want.columns).toArrow(), want.toArrow()) is None


def test_rollup_stream_counts_readings_of_any_age(spark, scratch):
    root = data_dir("sf0.01")
    base = f"{scratch}/shuffled-rollup-{uuid.uuid4().hex[:8]}"
    scan_readings(spark, Dataset(root).path("readings")).orderBy(F.rand(3)).repartition(4).write.parquet(f"{base}/in")
    stream = spark.readStream.schema(scan_readings(spark, f"{base}/in").schema).option("maxFilesPerTrigger", 1) \
        .parquet(f"{base}/in")
    st.start_minute_rollup(stream, f"{base}/table", f"{base}/ckpt", available_now=True).awaitTermination()
    expected = duck_over(root).sql(db.MINUTE_ROLLUP_HISTORY_SQL).to_arrow_table()
    assert compare(st.read_minute_rollup(spark, f"{base}/table").toArrow(), expected) is None
