"""Publish-side operators: condition raw samples, attach registry attributes, encode messages.

A wire message is the flat 13-key JSON object the ingest decodes.  Encoding is a single
``to_json(struct(...))`` projection, so any table or stream can be replayed through the
ingest without a shuffle; attaching registry attributes is a left join against the
device registry, broadcast when the registry is proven small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpulse.functions import clamp, epoch_ms, format_iso, round2, truncate_int
from gridpulse.operators.joins import broadcast_if_small
from gridpulse.schemas import MESSAGE_KEYS

# Valid ranges of the four measures: (low, high), bounds included.
TEMPERATURE_RANGE = (18.0, 35.0)
HUMIDITY_RANGE = (20.0, 80.0)
AIR_QUALITY_RANGE = (10.0, 200.0)
BATTERY_RANGE = (10.0, 100.0)


def conditioned_measures(temperature: Column, humidity: Column, air_quality: Column,
                         battery: Column) -> dict[str, Column]:
    """Clamp each measure to its range, then round two to 2 decimals and truncate two to INT.
    NULL stays NULL."""
    return {
        "temperature_c": round2(clamp(temperature, *TEMPERATURE_RANGE)),
        "humidity_pct": round2(clamp(humidity, *HUMIDITY_RANGE)),
        "air_quality_index": truncate_int(clamp(air_quality, *AIR_QUALITY_RANGE)),
        "battery_pct": truncate_int(clamp(battery, *BATTERY_RANGE)),
    }


def condition_measurements(samples: DataFrame) -> DataFrame:
    """Raw samples brought into their valid ranges and stored precision."""
    m = conditioned_measures(F.col("temperature_c"), F.col("humidity_pct"), F.col("air_quality_index"),
                             F.col("battery_pct"))
    return samples.select("device_id", "sample_ts", *[c.alias(k) for k, c in m.items()], "status")


def _joined(samples: DataFrame, devices: DataFrame) -> DataFrame:
    registry = devices.select("device_id", F.col("building").alias("_building"), F.col("floor").alias("_floor"),
                              F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"),
                              F.col("firmware").alias("_firmware"))
    return samples.join(broadcast_if_small(registry), "device_id", "left")


def _registry_columns() -> dict[str, Column]:
    return {
        "building": F.col("_building"),
        "floor": F.col("_floor"),
        "latitude": F.col("_lat") + F.col("lat_jitter"),
        "longitude": F.col("_lon") + F.col("lon_jitter"),
        "firmware": F.col("_firmware"),
    }


def enrich_readings(samples: DataFrame, devices: DataFrame) -> DataFrame:
    """Each sample with its registry building, floor, jittered position and firmware;
    samples of unknown devices keep their row with NULLs."""
    reg = _registry_columns()
    return _joined(samples, devices).select("device_id", "sample_ts", *[reg[k].alias(k) for k in
                                                                       ["building", "floor", "latitude",
                                                                        "longitude", "firmware"]])


def updated_registry(devices: DataFrame, readings: DataFrame) -> DataFrame:
    """The registry with every attribute as the device last reported it, and with devices that it lacked.

    Each attribute is taken by itself from the newest reading that has it; what was never reported stays as registered.
    """
    attributes = ["building", "floor", "latitude", "longitude", "firmware"]
    at = F.struct("event_ts", "id")
    reported = readings.groupBy("device_id").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), at)).alias(f"new_{c}") for c in attributes])
    return devices.join(reported, "device_id", "full").select(
        "device_id", *[F.coalesce(f"new_{c}", c).alias(c) for c in attributes])


def message_value(fields: dict[str, Column]) -> Column:
    """The JSON payload text from the 13 message fields; a NULL field leaves its key out."""
    return F.to_json(F.struct(*[fields[k].alias(k) for k in MESSAGE_KEYS]))


def sample_messages(samples: DataFrame, devices: DataFrame) -> DataFrame:
    """One wire message (``value`` text) per raw sample, enriched and conditioned."""
    m = conditioned_measures(F.col("temperature_c"), F.col("humidity_pct"), F.col("air_quality_index"),
                             F.col("battery_pct"))
    fields = {
        "event_ts": format_iso(F.col("sample_ts")),
        "device_id": F.col("device_id"),
        **m,
        "status": F.col("status"),
        **_registry_columns(),
        "producer_ts": epoch_ms(F.col("sample_ts")),
    }
    return _joined(samples, devices).select(message_value(fields).alias("value"))


def encode_messages(readings: DataFrame) -> DataFrame:
    """Each stored reading as its wire message, keyed by the row id; NaN is written as "NaN"."""
    fields = {k: F.col(k) for k in MESSAGE_KEYS if k not in ("event_ts", "producer_ts")}
    fields["event_ts"] = format_iso(F.col("event_ts"))
    fields["producer_ts"] = epoch_ms(F.col("event_ts"))
    return readings.select("id", message_value(fields).alias("value"))
