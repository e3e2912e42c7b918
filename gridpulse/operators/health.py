"""Fleet-health analytics over the stored reading table.

Every operator here is a grouped aggregate with a map-side partial step (counts, sums,
moments, sketches), so a device or building holding a large share of all rows is
reduced inside each input partition before anything crosses the network.  Where rows
must be compared with their group (anomalies, drift), the group is aggregated first and
the small result is joined back: it is broadcast when a bounded count proves it small, and
otherwise the planner shuffles both sides, with adaptive execution splitting skewed
partitions of the large side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.functions import as_timestamp, utc_date, utc_hour
from gridpulse.operators.joins import broadcast_if_small
from gridpulse.schemas import READING_COLUMNS
from gridpulse.session import checkpointed

_US_PER_DAY = 86_400 * 1_000_000
# Columns that make two stored readings the same reading: all but the row id and insert time.
READING_VALUE_COLUMNS = [c for c in READING_COLUMNS if c not in ("id", "created_at")]


def _is_fault() -> Column:
    return F.col("status") == "fault"


def _finite(x: Column) -> Column:
    """``x`` with NaN turned into NULL, so aggregates skip it."""
    return F.when(~F.isnan(x), x)


def device_history(readings: DataFrame, device_id: str, start, end) -> DataFrame:
    """All readings of one device with ``start <= event_ts < end``.

    Bare-column comparisons with constants reach the Parquet reader as pushed filters;
    on a clustered table (see ``cluster_readings``) row-group statistics on device and
    time skip the rest, and date bounds prune whole folders.
    """
    start, end = as_timestamp(start), as_timestamp(end)
    out = readings.filter((F.col("device_id") == F.lit(device_id))
                          & (F.col("event_ts") >= start) & (F.col("event_ts") < end))
    return out.filter(F.col("event_date").between(utc_date(start), utc_date(end))) if "event_date" in out.columns else out


def device_outages(readings: DataFrame) -> DataFrame:
    """Longest unbroken runs of ``fault`` and ``offline`` readings per device, and when the device was online again.

    Readings are ordered within each device and hour, and reduced there to runs of equal kind.  Only the
    first and the last run of an hour can belong together with those of other hours, so the second step orders at most two
    rows per device and hour, however busy a device is.
    """
    device_hour = ["device_id", "hour"]
    by_time = Window.partitionBy(*device_hour).orderBy("event_ts", "id")
    down = F.col("status") != "online"
    rows = (readings.filter(F.col("status").isin("online", "fault", "offline"))
            .select("id", "device_id", "event_ts", utc_hour(F.col("event_ts")).alias("hour"), down.alias("down")))
    changes = rows.withColumn("turn", (F.col("down") != F.coalesce(F.lag("down").over(by_time), ~F.col("down"))).cast("int"))
    runs = (changes.withColumn("run", F.sum("turn").over(by_time))
            .groupBy(*device_hour, "run", "down")
            .agg(F.min(F.struct("event_ts", "id")).alias("start"), F.count(F.lit(1)).alias("readings")))
    by_run = Window.partitionBy(*device_hour).orderBy("run")
    runs = runs.withColumn("next_start", F.lead("start.event_ts").over(by_run))
    inner = (F.col("run") > 1) & F.col("next_start").isNotNull()
    whole = runs.filter(inner & F.col("down")).select("device_id", "start", F.col("next_start").alias("ended_at"), "readings")

    by_hour = Window.partitionBy("device_id").orderBy("hour", "run")
    # A run behind another one of its hour starts anew; the first of an hour goes on with the run before it if they are alike.
    anew = (F.col("run") > 1) | (F.col("down") != F.coalesce(F.lag("down").over(by_hour), ~F.col("down")))
    edges = (runs.filter(~inner).withColumn("anew", anew.cast("int"))
             .withColumn("end", F.coalesce("next_start", F.lead("start.event_ts").over(by_hour)))
             .withColumn("outage", F.sum("anew").over(by_hour)))
    joined = (edges.filter("down").groupBy("device_id", "outage")
              .agg(F.min("start").alias("start"), F.max_by("end", F.struct("hour", "run")).alias("ended_at"),
                   F.sum("readings").alias("readings")).drop("outage"))
    return whole.unionByName(joined).select(F.col("start.id").alias("first_id"), "device_id",
                                            F.col("start.event_ts").alias("started_at"), "ended_at", "readings")


def daily_building_summary(readings: DataFrame) -> DataFrame:
    """Per UTC day and building: rows, distinct devices, temperature range, air quality, faults."""
    temp = _finite(F.col("temperature_c"))
    return (readings.groupBy(utc_date(F.col("event_ts")).alias("event_date"), "building")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count_distinct("device_id").alias("devices"),
                 F.avg(temp).alias("avg_temp"),
                 F.min(temp).alias("min_temp"),
                 F.max(temp).alias("max_temp"),
                 F.avg("air_quality_index").alias("avg_aqi"),
                 F.count_if(_is_fault()).alias("fault_readings")))


def temperature_anomalies(readings: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Readings more than ``sigmas`` population standard deviations from their building-hour mean."""
    t = F.col("temperature_c")
    valid = (readings.filter(t.isNotNull() & ~F.isnan(t))
             .select("id", "device_id", "event_ts", "building", "temperature_c",
                     utc_hour(F.col("event_ts")).alias("hour")))
    # One row per building and hour, stored once so that its size can be checked and the
    # readings joined to it without a shuffle when it is small.
    stats = (valid.groupBy("building", "hour")
             .agg(F.avg(t).alias("bucket_mean"), F.stddev_pop(t).alias("bucket_std"))
             .filter(F.col("bucket_std") > 0))
    stats = checkpointed(stats)
    return (valid.join(broadcast_if_small(stats), ["building", "hour"])
            .filter(F.abs(t - F.col("bucket_mean")) > F.lit(sigmas) * F.col("bucket_std"))
            .select("id", "device_id", "event_ts", "building", "temperature_c", "bucket_mean", "bucket_std",
                    ((t - F.col("bucket_mean")) / F.col("bucket_std")).alias("z")))


def battery_depletion_forecast(readings: DataFrame, as_of, min_readings: int = 10,
                               alarm_pct: float = 20.0) -> DataFrame:
    """Least-squares battery trend per device and the instant it reaches ``alarm_pct``.

    Time is measured in days since ``as_of``.  The fit uses the population covariance and
    variance aggregates, which merge partial results exactly, so no device's rows are
    ever gathered in one place.
    """
    as_of_us = F.unix_micros(as_of_col := as_timestamp(as_of))
    x = (F.unix_micros("event_ts") - as_of_us) / F.lit(float(_US_PER_DAY))
    y = F.col("battery_pct").cast("double")
    fits = (readings.filter(F.col("battery_pct").isNotNull())
            .groupBy("device_id")
            .agg(F.count(F.lit(1)).alias("readings_used"),
                 F.covar_pop(x, y).alias("cov_xy"),
                 F.var_pop(x).alias("var_x"),
                 F.avg(x).alias("mean_x"),
                 F.avg(y).alias("mean_y"),
                 F.min("event_ts").alias("first_ts"),
                 F.max("event_ts").alias("last_ts"))
            .filter((F.col("readings_used") >= min_readings) & (F.col("first_ts") < F.col("last_ts"))))
    slope = F.col("cov_xy") / F.col("var_x")
    at_as_of = F.col("mean_y") - F.col("slope_per_day") * F.col("mean_x")
    days_to_alarm = (F.lit(alarm_pct) - F.col("battery_at_as_of")) / F.col("slope_per_day")
    low_at_us = F.unix_micros(as_of_col) + F.round(days_to_alarm * F.lit(float(_US_PER_DAY))).try_cast("long")
    return (fits.withColumn("slope_per_day", slope)
            .withColumn("battery_at_as_of", at_as_of)
            .select("device_id", "readings_used", "slope_per_day", "battery_at_as_of",
                    F.when(F.col("slope_per_day") < 0, F.timestamp_micros(low_at_us)).alias("low_at")))


def approx_latency_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 ingest latency per building (rank error about 1/accuracy)."""
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    return (readings.filter(F.col("latency_ms").isNotNull())
            .groupBy("building")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("building", "n", *[F.col("q")[i].cast("int").alias(name)
                                       for i, name in enumerate(["p50", "p95", "p99"])]))


def approx_active_devices(readings: DataFrame, rsd: float = 0.03) -> DataFrame:
    """Approximate distinct devices per UTC day and building (HyperLogLog++, relative error ``rsd``)."""
    return (readings.groupBy(utc_date(F.col("event_ts")).alias("event_date"), "building")
            .agg(F.approx_count_distinct("device_id", rsd).alias("devices")))


def unregistered_devices(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Reporting devices absent from the registry, with their row count and time span.

    Readings are reduced to one row per device before the anti-join, so the join only
    ever sees device-sized inputs.
    """
    per_device = readings.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("readings"), F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts"))
    return per_device.join(devices.select("device_id"), "device_id", "left_anti")


def device_attribute_drift(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Registered devices whose readings report another building or floor than the registry."""
    reported = (readings.groupBy("device_id", F.col("building").alias("reported_building"),
                                 F.col("floor").alias("reported_floor"))
                .agg(F.count(F.lit(1)).alias("readings"), F.max("event_ts").alias("last_ts")))
    registry = devices.select("device_id", F.col("building").alias("registry_building"),
                              F.col("floor").alias("registry_floor"))
    return (reported.join(registry, "device_id")
            .filter(~F.col("reported_building").eqNullSafe(F.col("registry_building"))
                    | ~F.col("reported_floor").eqNullSafe(F.col("registry_floor")))
            .select("device_id", "registry_building", "registry_floor", "reported_building", "reported_floor",
                    "readings", "last_ts"))


def late_reading_share(readings: DataFrame, lateness_minutes: int = 30) -> DataFrame:
    """Per UTC day and building: how many rows were stored more than ``lateness_minutes``
    after their event, and the longest insert delay."""
    delay_us = F.unix_micros("created_at") - F.unix_micros("event_ts")
    return (readings.groupBy(utc_date(F.col("event_ts")).alias("event_date"), "building")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count_if(delay_us > F.lit(lateness_minutes * 60_000_000)).alias("late_readings"),
                 F.max(delay_us).alias("_max_delay_us"))
            .select("event_date", "building", "readings", "late_readings",
                    (F.col("late_readings") / F.col("readings")).alias("late_share"),
                    (F.col("_max_delay_us") / F.lit(1_000_000.0)).alias("max_delay_seconds")))


def clock_skew_readings(readings: DataFrame) -> DataFrame:
    """Devices that wrote rows dated after their insert time."""
    ahead_us = F.unix_micros("event_ts") - F.unix_micros("created_at")
    return (readings.filter(F.col("event_ts") > F.col("created_at"))
            .groupBy("device_id")
            .agg(F.count(F.lit(1)).alias("rows_ahead"),
                 (F.max(ahead_us) / F.lit(1_000_000.0)).alias("max_ahead_seconds"),
                 F.max("created_at").alias("last_created_at")))


def _by_repetition(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Readings whose values certainly occur once, and those that may have copies.

    Only a fingerprint per row is shuffled to tell them apart; whole rows are compared among the second part alone.
    """
    keyed = readings.withColumn("_print", F.xxhash64(*READING_VALUE_COLUMNS))
    again = keyed.groupBy("_print").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("_print")
    again = broadcast_if_small(checkpointed(again))
    return tuple(keyed.join(again, "_print", how).drop("_print") for how in ("left_anti", "left_semi"))


def repeated_readings(readings: DataFrame) -> DataFrame:
    """Groups of stored rows equal in every column but id and created_at, with two or more rows.

    Spark's grouping treats NULL as equal to NULL and NaN as equal to NaN.
    """
    _, copied = _by_repetition(readings)
    return (copied.groupBy(*READING_VALUE_COLUMNS)
            .agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"),
                 F.max("created_at").alias("last_created_at"))
            .filter(F.col("copies") >= 2)
            .select("first_id", "device_id", "event_ts", "copies", "last_created_at"))


def dedup_readings(readings: DataFrame) -> DataFrame:
    """One row per group of equal readings: the whole first stored copy (smallest id).

    The kept row is carried whole through ``min_by``, so its values are returned exactly
    as stored rather than as normalised grouping keys.
    """
    first = F.min_by(F.struct(*[F.col(c) for c in READING_COLUMNS]), F.col("id")).alias("r")
    single, copied = _by_repetition(readings)
    kept = copied.groupBy(*READING_VALUE_COLUMNS).agg(first).select("r.*")
    return single.select(*READING_COLUMNS).unionByName(kept)


def device_fault_rates(readings: DataFrame) -> DataFrame:
    """Fault share per device over all history."""
    return (readings.groupBy("device_id")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count_if(_is_fault()).alias("fault_readings"),
                 F.max(F.when(_is_fault(), F.col("event_ts"))).alias("last_fault_ts"))
            .select("device_id", "readings", "fault_readings",
                    (F.col("fault_readings") / F.col("readings")).alias("fault_share"), "last_fault_ts"))


def firmware_fault_rates(readings: DataFrame) -> DataFrame:
    """Fault share per exact firmware text; NULL firmware is one group."""
    return (readings.groupBy("firmware")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count_distinct("device_id").alias("devices"),
                 F.count_if(_is_fault()).alias("fault_readings"))
            .select("firmware", "readings", "devices", "fault_readings",
                    (F.col("fault_readings") / F.col("readings")).alias("fault_share")))
