"""Dashboard operators over the stored reading table.

Two shared results feed every dashboard output: the latest reading per device over all
history, and the per-minute, per-building rollup of the sliding horizon.  Both are
aggregations with a map-side partial step, so a chatty device or a large building is
reduced inside each input partition before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.functions import as_timestamp, minute_of, utc_date
from gridpulse.operators.joins import broadcast_if_small
from gridpulse.schemas import LATEST_COLUMNS, ROLLUP_COLUMNS

DEFAULT_HORIZON_MINUTES = 30
DEFAULT_LIMIT_ROWS = 5000
DEFAULT_LOW_BATTERY = 20


# ---------------------------------------------------------------- latest state


def latest_rows(readings: DataFrame, order: list[str | Column], key: str = "device_id",
                columns: list[str] = LATEST_COLUMNS) -> DataFrame:
    """One row per ``key``: the whole row with the greatest ``order`` tuple.

    Implemented as ``max_by(struct(row), struct(order))``: the aggregate is partial, so
    each input partition keeps one candidate per key before the shuffle.
    """
    ordering = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    winner = F.max_by(F.struct(*[F.col(c) for c in columns]), ordering).alias("w")
    return readings.groupBy(key).agg(winner).select("w.*")


def latest_per_device(readings: DataFrame, columns: list[str] = LATEST_COLUMNS) -> DataFrame:
    """Newest whole reading of every device over all history; ties go to the greatest id.
    NULLs in the chosen row are kept, never filled from older rows.

    All history is only hashed, on two narrow columns, for each device's newest instant.  Whole rows are
    read in a second pass, and compared only where a device has several at that instant.
    """
    newest = readings.groupBy(F.col("device_id").alias("_device")).agg(F.max("event_ts").alias("_newest"))
    same = F.col("device_id").eqNullSafe(F.col("_device")) & F.col("event_ts").eqNullSafe(F.col("_newest"))
    return latest_rows(readings.join(newest, same, "left_semi"), ["id"], columns=columns)


def needed_by_dashboard(readings: DataFrame, as_of, minutes: int = DEFAULT_HORIZON_MINUTES) -> DataFrame:
    """Adds ``needed``: whether a row lies in the horizon or is its device's latest one, so that the dashboard reads it."""
    latest = latest_per_device(readings, ["device_id", "id"]).select(F.col("id").alias("_latest"))
    recent = F.col("event_ts") > as_timestamp(as_of) - F.make_dt_interval(mins=F.lit(minutes))
    return (readings.join(broadcast_if_small(latest), F.col("id") == F.col("_latest"), "left")
            .select("*", (recent | F.col("_latest").isNotNull()).alias("needed")).drop("_latest"))


def ordered_devices(latest: DataFrame) -> DataFrame:
    """The latest state in binary ``device_id`` order."""
    return latest.orderBy("device_id")


def online_devices(latest: DataFrame) -> DataFrame:
    """Devices whose latest status is exactly ``online``; a silent device stays in."""
    return latest.filter(F.col("status") == "online")


def low_battery_devices(latest: DataFrame, threshold: int = DEFAULT_LOW_BATTERY) -> DataFrame:
    """Devices whose latest battery is at or below ``threshold``, whatever their status."""
    return latest.filter(F.col("battery_pct") <= threshold)


def device_positions(latest: DataFrame) -> DataFrame:
    """The map layer: one (lat, lon) per device, NULLs and equal positions kept."""
    return latest.select(F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))


def online_count(latest: DataFrame) -> DataFrame:
    return latest.agg(F.count_if(F.col("status") == "online").alias("online_cnt"))


def low_battery_count(latest: DataFrame, threshold: int = DEFAULT_LOW_BATTERY) -> DataFrame:
    return latest.agg(F.count_if(F.col("battery_pct") <= threshold).alias("low_battery"))


def status_distribution(latest: DataFrame) -> DataFrame:
    """Devices per exact latest status; a NULL status is omitted."""
    return (latest.filter(F.col("status").isNotNull())
            .groupBy("status").agg(F.count(F.lit(1)).alias("count")))


def ranked_statuses(distribution: DataFrame) -> DataFrame:
    """Most frequent status first, ties by status text."""
    return distribution.orderBy(F.desc("count"), F.asc("status"))


def silent_devices(latest: DataFrame, as_of, minutes: int = DEFAULT_HORIZON_MINUTES) -> DataFrame:
    """Devices counted online whose latest reading is at or before the horizon cutoff."""
    now = as_timestamp(as_of)
    cutoff_us = F.unix_micros(now) - F.lit(minutes * 60_000_000)
    return (online_devices(latest)
            .filter(F.unix_micros("event_ts") <= cutoff_us)
            .select("device_id", "building", F.col("event_ts").alias("last_event_ts"),
                    F.floor((F.unix_micros(now) - F.unix_micros("event_ts")) / F.lit(60_000_000))
                    .cast("long").alias("minutes_silent")))


# ---------------------------------------------------------------- minute rollup


def recent_readings(readings: DataFrame, as_of, minutes: int = DEFAULT_HORIZON_MINUTES) -> DataFrame:
    """Rows strictly newer than ``as_of - minutes``, with no upper bound.

    The predicate compares the bare column with a constant so it reaches the Parquet
    reader; on a table partitioned by ``event_date`` a date bound prunes whole folders.
    """
    cutoff = as_timestamp(as_of) - F.make_dt_interval(mins=F.lit(minutes))
    out = readings.filter(F.col("event_ts") > cutoff)
    if "event_date" in readings.columns:
        out = out.filter(F.col("event_date") >= utc_date(cutoff))
    return out


def rollup_aggregates() -> list[Column]:
    return [
        F.avg("temperature_c").alias("avg_temp"),
        F.avg("humidity_pct").alias("avg_hum"),
        F.avg("latency_ms").alias("avg_latency"),
        F.count(F.lit(1)).alias("events"),
    ]


def minute_rollup(readings: DataFrame) -> DataFrame:
    """Null-skipping means and a row count per UTC minute and building; no gap filling."""
    return (readings.groupBy(minute_of(F.col("event_ts")).alias("ts_minute"), "building")
            .agg(*rollup_aggregates()).select(*ROLLUP_COLUMNS))


def rollup_gaps(readings: DataFrame) -> DataFrame:
    """Runs of whole UTC minutes with no reading of a building, between its first and last
    reading minute: where the rollup, which does no gap filling, has no bucket.

    Readings are first reduced to their distinct (building, minute) pairs.  Gaps inside a
    UTC day come from ordering each building-day's minutes (at most 1,440 rows per
    group); gaps that cross days, including whole silent days, from ordering each
    building's per-day first and last minute (one row per day).  No group ever holds more
    than a day of minutes, however many rows a building has.
    """
    minutes = (readings.select("building", minute_of(F.col("event_ts")).alias("ts_minute")).distinct()
               .withColumn("_day", utc_date(F.col("ts_minute"))))
    inside = minutes.select(
        "building", "ts_minute",
        F.lag("ts_minute").over(Window.partitionBy("building", "_day").orderBy("ts_minute")).alias("_prev"))
    days = minutes.groupBy("building", "_day").agg(F.min("ts_minute").alias("_first"),
                                                    F.max("ts_minute").alias("_last"))
    across = days.select(
        "building", F.col("_first").alias("ts_minute"),
        F.lag("_last").over(Window.partitionBy("building").orderBy("_day")).alias("_prev"))
    missing = (F.unix_micros("ts_minute") - F.unix_micros("_prev")) / F.lit(60_000_000) - F.lit(1)
    one_minute = F.make_dt_interval(mins=F.lit(1))
    return (inside.unionByName(across)
            .filter(F.col("_prev").isNotNull())
            .withColumn("missing_minutes", missing.cast("long"))
            .filter(F.col("missing_minutes") > 0)
            .select("building", (F.col("_prev") + one_minute).alias("gap_start"),
                    (F.col("ts_minute") - one_minute).alias("gap_end"), "missing_minutes"))


def limit_rollup(rollup: DataFrame, limit_rows: int | None = DEFAULT_LIMIT_ROWS) -> DataFrame:
    """Buckets in (minute, building) order, keeping the oldest ``limit_rows``."""
    ordered = rollup.orderBy("ts_minute", "building")
    return ordered if limit_rows is None else ordered.limit(limit_rows)


def recent_event_count(buckets: DataFrame) -> DataFrame:
    return buckets.agg(F.coalesce(F.sum("events"), F.lit(0)).cast("long").alias("events_30m"))


def mean_latency(buckets: DataFrame) -> DataFrame:
    """Unweighted mean of the bucket means, truncated; 0 when no bucket has a mean."""
    return buckets.agg(F.coalesce(F.avg("avg_latency").try_cast("long"), F.lit(0).cast("long"))
                       .alias("avg_latency"))


def fleet_kpis(latest: DataFrame, buckets: DataFrame, threshold: int = DEFAULT_LOW_BATTERY) -> DataFrame:
    """The four headline indicators in one row, from one latest state and one rollup.

    Both inputs are stacked into one narrow frame and reduced by a single global
    aggregate, so no join is needed to put the numbers side by side.
    """
    from_latest = latest.select(
        (F.col("status") == "online").alias("is_online"),
        (F.col("battery_pct") <= threshold).alias("is_low"),
        F.lit(None).cast("long").alias("events"),
        F.lit(None).cast("double").alias("bucket_latency"))
    from_buckets = buckets.select(
        F.lit(None).cast("boolean").alias("is_online"),
        F.lit(None).cast("boolean").alias("is_low"),
        F.col("events").cast("long").alias("events"),
        F.col("avg_latency").alias("bucket_latency"))
    return from_latest.unionByName(from_buckets).agg(
        F.count_if(F.col("is_online")).cast("long").alias("online_cnt"),
        F.coalesce(F.sum("events"), F.lit(0)).cast("long").alias("events_30m"),
        F.coalesce(F.avg("bucket_latency").try_cast("long"), F.lit(0).cast("long")).alias("avg_latency"),
        F.count_if(F.col("is_low")).cast("long").alias("low_battery"))


def measure_pivot(buckets: DataFrame, measure: str, buildings: list[str] | None = None) -> DataFrame:
    """Minutes as rows, buildings as columns, for one bucket mean.

    NULL and NaN means are dropped first, so minutes and buildings without a value give no
    row or column.  Passing ``buildings`` fixes the columns and skips the distinct scan.
    """
    values = buckets.filter(F.col(measure).isNotNull() & ~F.isnan(measure))
    grouped = values.groupBy("ts_minute")
    pivoted = grouped.pivot("building", buildings) if buildings is not None else grouped.pivot("building")
    return pivoted.agg(F.first(measure)).orderBy("ts_minute")


def temperature_pivot(buckets: DataFrame, buildings: list[str] | None = None) -> DataFrame:
    return measure_pivot(buckets, "avg_temp", buildings)


def humidity_pivot(buckets: DataFrame, buildings: list[str] | None = None) -> DataFrame:
    return measure_pivot(buckets, "avg_hum", buildings)


# The outputs of one refresh.  Those of the horizon change with the instant, the others only with new readings.
KPIS, BUCKETS, TEMPERATURE, HUMIDITY = HORIZON_OUTPUTS = ["kpis", "buckets", "temperature", "humidity"]
DEVICES, STATUSES, POSITIONS = STATE_OUTPUTS = ["devices", "statuses", "positions"]
OUTPUTS = [*HORIZON_OUTPUTS, *STATE_OUTPUTS]


def dashboard_output(name: str, latest: DataFrame, buckets: DataFrame, threshold: int = DEFAULT_LOW_BATTERY) -> DataFrame:
    """One output of a refresh, from its latest state and limited rollup."""
    return {
        KPIS: lambda: fleet_kpis(latest, buckets, threshold),
        BUCKETS: lambda: buckets,
        TEMPERATURE: lambda: temperature_pivot(buckets),
        HUMIDITY: lambda: humidity_pivot(buckets),
        DEVICES: lambda: ordered_devices(latest),
        STATUSES: lambda: ranked_statuses(status_distribution(latest)),
        POSITIONS: lambda: device_positions(latest),
    }[name]()
