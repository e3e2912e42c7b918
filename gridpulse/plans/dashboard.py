"""Dashboard jobs over the stored reading table.

``refresh_dashboard`` stores every dashboard output of one ``as_of``: the latest state per device and the
limited minute rollup are each computed once and shared by the indicators, pivots, histogram and map.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridpulse.operators import telemetry as tm
from gridpulse.session import run_dir
from gridpulse.sources import Dataset, scan_readings
from gridpulse.streaming.state import store_outputs

# The instant the stored snapshot is viewed at, unless a caller passes another.
SNAPSHOT_AS_OF = "2024-06-15T00:00:00Z"


# ---------------------------------------------------------------- what each job returns, as SQL
# Written for DuckDB over views named after the tables; the tests compare the jobs with them.

_CUTOFF_SQL = "TIMESTAMPTZ '2024-06-15 00:00:00+00' - INTERVAL 30 MINUTE"

LATEST_PER_DEVICE_SQL = """
SELECT device_id, event_ts, temperature_c, humidity_pct, air_quality_index, battery_pct, status,
       latitude, longitude, building, floor, latency_ms
FROM (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY event_ts DESC, id DESC) AS rn FROM readings)
WHERE rn = 1
"""
ORDERED_DEVICES_SQL = f"SELECT * FROM ({LATEST_PER_DEVICE_SQL}) ORDER BY device_id"
ONLINE_DEVICES_SQL = f"SELECT * FROM ({LATEST_PER_DEVICE_SQL}) WHERE status = 'online'"
LOW_BATTERY_DEVICES_SQL = f"SELECT * FROM ({LATEST_PER_DEVICE_SQL}) WHERE battery_pct <= 20"
DEVICE_POSITIONS_SQL = f"SELECT latitude AS lat, longitude AS lon FROM ({LATEST_PER_DEVICE_SQL})"
ONLINE_COUNT_SQL = f"SELECT count(*) FILTER (WHERE status = 'online') AS online_cnt FROM ({LATEST_PER_DEVICE_SQL})"
LOW_BATTERY_COUNT_SQL = f"SELECT count(*) FILTER (WHERE battery_pct <= 20) AS low_battery FROM ({LATEST_PER_DEVICE_SQL})"
STATUS_DISTRIBUTION_SQL = (f"SELECT status, count(*) AS count FROM ({LATEST_PER_DEVICE_SQL}) "
                           "WHERE status IS NOT NULL GROUP BY status")
RANKED_STATUSES_SQL = f"SELECT * FROM ({STATUS_DISTRIBUTION_SQL}) ORDER BY count DESC, status"
SILENT_DEVICES_SQL = f"""
SELECT device_id, building, event_ts AS last_event_ts,
       (epoch_us(TIMESTAMPTZ '2024-06-15 00:00:00+00') - epoch_us(event_ts)) // 60000000 AS minutes_silent
FROM ({LATEST_PER_DEVICE_SQL})
WHERE status = 'online' AND event_ts <= {_CUTOFF_SQL}
"""
RECENT_READINGS_SQL = f"SELECT * FROM readings WHERE event_ts > {_CUTOFF_SQL}"
_ROLLUP_SELECT_SQL = """
SELECT timezone('UTC', date_trunc('minute', timezone('UTC', event_ts))) AS ts_minute, building,
       avg(temperature_c) AS avg_temp, avg(humidity_pct) AS avg_hum, avg(latency_ms) AS avg_latency,
       count(*) AS events
"""
MINUTE_ROLLUP_SQL = f"{_ROLLUP_SELECT_SQL} FROM readings WHERE event_ts > {_CUTOFF_SQL} GROUP BY 1, 2"
ROLLUP_GAPS_SQL = """
WITH m AS (SELECT DISTINCT building, timezone('UTC', date_trunc('minute', timezone('UTC', event_ts))) AS ts_minute
           FROM readings),
     p AS (SELECT building, ts_minute, lag(ts_minute) OVER (PARTITION BY building ORDER BY ts_minute) AS prev
           FROM m)
SELECT building, prev + INTERVAL 1 MINUTE AS gap_start, ts_minute - INTERVAL 1 MINUTE AS gap_end,
       CAST((epoch_us(ts_minute) - epoch_us(prev)) // 60000000 - 1 AS BIGINT) AS missing_minutes
FROM p WHERE prev IS NOT NULL AND ts_minute - prev > INTERVAL 1 MINUTE
"""
MINUTE_ROLLUP_HISTORY_SQL = f"{_ROLLUP_SELECT_SQL} FROM readings GROUP BY 1, 2"
LIMIT_ROLLUP_SQL = f"SELECT * FROM ({MINUTE_ROLLUP_SQL}) ORDER BY ts_minute, building LIMIT 5000"
RECENT_EVENT_COUNT_SQL = f"SELECT CAST(coalesce(sum(events), 0) AS BIGINT) AS events_30m FROM ({LIMIT_ROLLUP_SQL})"
MEAN_LATENCY_SQL = (f"SELECT coalesce(CAST(trunc(avg(avg_latency)) AS BIGINT), 0) AS avg_latency "
                    f"FROM ({LIMIT_ROLLUP_SQL})")
FLEET_KPIS_SQL = f"""
SELECT o.online_cnt, e.events_30m, m.avg_latency, b.low_battery
FROM ({ONLINE_COUNT_SQL}) o, ({RECENT_EVENT_COUNT_SQL}) e, ({MEAN_LATENCY_SQL}) m, ({LOW_BATTERY_COUNT_SQL}) b
"""
REFRESH_STREAM_SQL = f"SELECT TIMESTAMPTZ '2024-06-15 00:00:00+00' AS as_of, * FROM ({FLEET_KPIS_SQL})"
TEMPERATURE_PIVOT_SQL = f"""
PIVOT (SELECT ts_minute, building, avg_temp FROM ({LIMIT_ROLLUP_SQL})
       WHERE avg_temp IS NOT NULL AND NOT isnan(avg_temp))
ON building USING first(avg_temp) GROUP BY ts_minute ORDER BY ts_minute
"""
HUMIDITY_PIVOT_SQL = f"""
PIVOT (SELECT ts_minute, building, avg_hum FROM ({LIMIT_ROLLUP_SQL})
       WHERE avg_hum IS NOT NULL AND NOT isnan(avg_hum))
ON building USING first(avg_hum) GROUP BY ts_minute ORDER BY ts_minute
"""


def _readings(spark: SparkSession, root: str) -> DataFrame:
    return scan_readings(spark, Dataset(root).path("readings"))


def _buckets(readings: DataFrame, as_of, minutes: int, limit_rows: int | None) -> DataFrame:
    return tm.limit_rollup(tm.minute_rollup(tm.recent_readings(readings, as_of, minutes)), limit_rows)


# ---------------------------------------------------------------- jobs over a dataset folder


def refresh_dashboard(spark: SparkSession, root: str, as_of=SNAPSHOT_AS_OF, output: str | None = None) -> DataFrame:
    """Store every output of one refresh under ``output`` (a new folder under the shared folder when omitted)
    and return its four fleet indicators."""
    output, readings = output or run_dir(spark, "dashboard"), _readings(spark, root)
    store_outputs(tm.latest_per_device(readings),
                  _buckets(readings, as_of, tm.DEFAULT_HORIZON_MINUTES, tm.DEFAULT_LIMIT_ROWS),
                  lambda name, rows: rows.write.mode("overwrite").parquet(f"{output}/{name}"))
    return spark.read.parquet(f"{output}/kpis")


def latest_per_device(spark: SparkSession, root: str) -> DataFrame:
    return tm.latest_per_device(_readings(spark, root))


def ordered_devices(spark: SparkSession, root: str) -> DataFrame:
    return tm.ordered_devices(tm.latest_per_device(_readings(spark, root)))


def online_devices(spark: SparkSession, root: str) -> DataFrame:
    return tm.online_devices(tm.latest_per_device(_readings(spark, root)))


def low_battery_devices(spark: SparkSession, root: str, threshold: int = tm.DEFAULT_LOW_BATTERY) -> DataFrame:
    return tm.low_battery_devices(tm.latest_per_device(_readings(spark, root)), threshold)


def device_positions(spark: SparkSession, root: str) -> DataFrame:
    return tm.device_positions(tm.latest_per_device(_readings(spark, root)))


def online_count(spark: SparkSession, root: str) -> DataFrame:
    return tm.online_count(tm.latest_per_device(_readings(spark, root)))


def low_battery_count(spark: SparkSession, root: str, threshold: int = tm.DEFAULT_LOW_BATTERY) -> DataFrame:
    return tm.low_battery_count(tm.latest_per_device(_readings(spark, root)), threshold)


def status_distribution(spark: SparkSession, root: str) -> DataFrame:
    return tm.status_distribution(tm.latest_per_device(_readings(spark, root)))


def ranked_statuses(spark: SparkSession, root: str) -> DataFrame:
    return tm.ranked_statuses(tm.status_distribution(tm.latest_per_device(_readings(spark, root))))


def silent_devices(spark: SparkSession, root: str, as_of=SNAPSHOT_AS_OF,
                   minutes: int = tm.DEFAULT_HORIZON_MINUTES) -> DataFrame:
    return tm.silent_devices(tm.latest_per_device(_readings(spark, root)), as_of, minutes)


def recent_readings(spark: SparkSession, root: str, as_of=SNAPSHOT_AS_OF,
                    minutes: int = tm.DEFAULT_HORIZON_MINUTES) -> DataFrame:
    return tm.recent_readings(_readings(spark, root), as_of, minutes)


def minute_rollup(spark: SparkSession, root: str, as_of=SNAPSHOT_AS_OF,
                  minutes: int = tm.DEFAULT_HORIZON_MINUTES) -> DataFrame:
    return tm.minute_rollup(tm.recent_readings(_readings(spark, root), as_of, minutes))


def minute_rollup_history(spark: SparkSession, root: str) -> DataFrame:
    """The rollup over all stored history: a chart backfill and a check on the incremental rollup."""
    return tm.minute_rollup(_readings(spark, root))


def rollup_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Minutes over all history where a building has no rollup bucket, as runs per building."""
    return tm.rollup_gaps(_readings(spark, root))


def limit_rollup(spark: SparkSession, root: str, as_of=SNAPSHOT_AS_OF,
                 limit_rows: int | None = tm.DEFAULT_LIMIT_ROWS) -> DataFrame:
    return _buckets(_readings(spark, root), as_of, tm.DEFAULT_HORIZON_MINUTES, limit_rows)


def recent_event_count(spark: SparkSession, root: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    return tm.recent_event_count(_buckets(_readings(spark, root), as_of, tm.DEFAULT_HORIZON_MINUTES,
                                          tm.DEFAULT_LIMIT_ROWS))


def mean_latency(spark: SparkSession, root: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    return tm.mean_latency(_buckets(_readings(spark, root), as_of, tm.DEFAULT_HORIZON_MINUTES,
                                    tm.DEFAULT_LIMIT_ROWS))


def fleet_kpis(spark: SparkSession, root: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    readings = _readings(spark, root)
    return tm.fleet_kpis(tm.latest_per_device(readings),
                         _buckets(readings, as_of, tm.DEFAULT_HORIZON_MINUTES, tm.DEFAULT_LIMIT_ROWS))


def temperature_pivot(spark: SparkSession, root: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    return tm.temperature_pivot(_buckets(_readings(spark, root), as_of, tm.DEFAULT_HORIZON_MINUTES,
                                         tm.DEFAULT_LIMIT_ROWS))


def humidity_pivot(spark: SparkSession, root: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    return tm.humidity_pivot(_buckets(_readings(spark, root), as_of, tm.DEFAULT_HORIZON_MINUTES,
                                      tm.DEFAULT_LIMIT_ROWS))
