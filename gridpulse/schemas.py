"""Declared schemas of every stored table, wire message and result."""

from __future__ import annotations

from pyspark.sql import types as T

READING_COLUMNS = [
    "id", "event_ts", "device_id", "building", "floor", "temperature_c", "humidity_pct",
    "air_quality_index", "battery_pct", "status", "latitude", "longitude", "firmware",
    "latency_ms", "created_at",
]

READINGS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("building", T.StringType()),
    T.StructField("floor", T.IntegerType()),
    T.StructField("temperature_c", T.DoubleType()),
    T.StructField("humidity_pct", T.DoubleType()),
    T.StructField("air_quality_index", T.IntegerType()),
    T.StructField("battery_pct", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("firmware", T.StringType()),
    T.StructField("latency_ms", T.IntegerType()),
    T.StructField("created_at", T.TimestampType()),
])

# The thirteen keys of a wire message, in the order a producer writes them.
MESSAGE_KEYS = [
    "event_ts", "device_id", "building", "floor", "temperature_c", "humidity_pct",
    "air_quality_index", "battery_pct", "status", "latitude", "longitude", "firmware",
    "producer_ts",
]
REQUIRED_KEYS = ["event_ts", "device_id", "building", "floor"]
INT_KEYS = ["floor", "air_quality_index", "battery_pct"]
DOUBLE_KEYS = ["temperature_c", "humidity_pct", "latitude", "longitude"]
TEXT_KEYS = ["device_id", "building", "status", "firmware"]

# Every key read as text: numbers keep their JSON spelling, so typing is decided later.
MESSAGE_TEXT = T.StructType([T.StructField(k, T.StringType()) for k in MESSAGE_KEYS])

# Columns of a captured topic record (a subset of Spark's Kafka source columns plus the
# time the consumer took the record).
TOPIC_RECORDS = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("ingest_ts", T.TimestampType()),
])

DEVICES = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("building", T.StringType()),
    T.StructField("floor", T.IntegerType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("firmware", T.StringType()),
])

SAMPLES = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("sample_ts", T.TimestampType()),
    T.StructField("temperature_c", T.DoubleType()),
    T.StructField("humidity_pct", T.DoubleType()),
    T.StructField("air_quality_index", T.DoubleType()),
    T.StructField("battery_pct", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("lat_jitter", T.DoubleType()),
    T.StructField("lon_jitter", T.DoubleType()),
])

# The six trip fields the report uses; reading with this schema prunes the rest.
TRIP_FIELDS = T.StructType([
    T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
    T.StructField("PULocationID", T.LongType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
])

TRIPS = T.StructType([
    T.StructField("VendorID", T.LongType()),
    T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
    T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
    T.StructField("passenger_count", T.DoubleType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("PULocationID", T.LongType()),
    T.StructField("DOLocationID", T.LongType()),
    T.StructField("payment_type", T.LongType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
])

ZONES = T.StructType([
    T.StructField("LocationID", T.LongType()),
    T.StructField("Borough", T.StringType()),
    T.StructField("Zone", T.StringType()),
    T.StructField("service_zone", T.StringType()),
])

LATEST_COLUMNS = [
    "device_id", "event_ts", "temperature_c", "humidity_pct", "air_quality_index", "battery_pct",
    "status", "latitude", "longitude", "building", "floor", "latency_ms",
]

ROLLUP_COLUMNS = ["ts_minute", "building", "avg_temp", "avg_hum", "avg_latency", "events"]
