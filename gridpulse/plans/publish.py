"""Publish-side jobs over a dataset folder: condition and enrich raw samples, encode
stored readings as wire messages, and rewrite the reading table for data skipping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridpulse.operators import publish as pb
from gridpulse.session import run_dir
from gridpulse.schemas import READINGS
from gridpulse.sources import Dataset, scan_devices, scan_readings, scan_samples, sinks
from gridpulse.sources.topic import publish_file_topic

CONDITION_MEASUREMENTS_SQL = """
SELECT device_id, sample_ts,
       round(CASE WHEN temperature_c < 18 THEN 18 WHEN temperature_c > 35 THEN 35 ELSE temperature_c END, 2)
         AS temperature_c,
       round(CASE WHEN humidity_pct < 20 THEN 20 WHEN humidity_pct > 80 THEN 80 ELSE humidity_pct END, 2)
         AS humidity_pct,
       CAST(trunc(CASE WHEN air_quality_index < 10 THEN 10 WHEN air_quality_index > 200 THEN 200
                       ELSE air_quality_index END) AS INTEGER) AS air_quality_index,
       CAST(trunc(CASE WHEN battery_pct < 10 THEN 10 WHEN battery_pct > 100 THEN 100
                       ELSE battery_pct END) AS INTEGER) AS battery_pct,
       status
FROM sensor_samples
"""

ENRICH_READINGS_SQL = """
SELECT s.device_id, s.sample_ts, d.building, d.floor, d.latitude + s.lat_jitter AS latitude,
       d.longitude + s.lon_jitter AS longitude, d.firmware
FROM sensor_samples s LEFT JOIN devices d ON s.device_id = d.device_id
"""


_NEWEST_SQL = ", ".join(f"last({c} ORDER BY event_ts, id) FILTER (WHERE {c} IS NOT NULL) AS {c}"
                        for c in ("building", "floor", "latitude", "longitude", "firmware"))
UPDATE_REGISTRY_SQL = f"""
SELECT device_id, coalesce(r.building, d.building) AS building, coalesce(r.floor, d.floor) AS floor,
       coalesce(r.latitude, d.latitude) AS latitude, coalesce(r.longitude, d.longitude) AS longitude,
       coalesce(r.firmware, d.firmware) AS firmware
FROM devices d FULL JOIN (SELECT device_id, {_NEWEST_SQL} FROM readings GROUP BY device_id) r USING (device_id)
"""


def _samples(spark: SparkSession, root: str) -> DataFrame:
    return scan_samples(spark, Dataset(root).path("sensor_samples"))


def _devices(spark: SparkSession, root: str) -> DataFrame:
    return scan_devices(spark, Dataset(root).path("devices"))


def _readings(spark: SparkSession, root: str) -> DataFrame:
    return scan_readings(spark, Dataset(root).path("readings"))


def condition_measurements(spark: SparkSession, root: str) -> DataFrame:
    return pb.condition_measurements(_samples(spark, root))


def enrich_readings(spark: SparkSession, root: str) -> DataFrame:
    return pb.enrich_readings(_samples(spark, root), _devices(spark, root))


def update_registry(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the registry, brought up to date from the reading table, to ``target`` (a new folder under the
    shared folder when omitted) and return it as the publish job reads it."""
    target = target or run_dir(spark, "registry")
    pb.updated_registry(_devices(spark, root), _readings(spark, root)).write.mode("errorifexists").parquet(target)
    return scan_devices(spark, target)


def sample_messages(spark: SparkSession, root: str) -> DataFrame:
    """One wire message per raw sample, as ``value`` text."""
    return pb.sample_messages(_samples(spark, root), _devices(spark, root))


def publish_readings(spark: SparkSession, root: str, topic: str | None = None) -> DataFrame:
    """Publish one message per raw sample to a file topic (a new folder under the shared
    folder when ``topic`` is omitted) and return the published payloads as text.
    With a broker, ``gridpulse.sources.topic.publish_kafka`` sends the same messages."""
    topic = topic or f"{run_dir(spark, 'publish')}/topic"
    publish_file_topic(sample_messages(spark, root), topic)
    return spark.read.parquet(topic).selectExpr("CAST(value AS STRING) AS value")


def encode_messages(spark: SparkSession, root: str) -> DataFrame:
    return pb.encode_messages(_readings(spark, root))


def cluster_readings(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Rewrite the reading table at ``target`` (a new folder under the shared folder when
    omitted) partitioned by UTC date and ordered by hour and device, and return it."""
    target = target or run_dir(spark, "clustered-readings")
    sinks.cluster_readings(_readings(spark, root), target)
    return scan_readings(spark, target).select(*READINGS.names)
