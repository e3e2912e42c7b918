"""Trip report jobs over a dataset folder, each with SQL stating what it returns.

``trip_report`` is the batch job: it reads the trips and the zone lookup, cleans and
enriches the trips, builds one small aggregate cube in a single pass, and writes every
report table from that cube as Snappy Parquet partitioned by month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gridpulse.operators import trips as tr
from gridpulse.session import run_dir
from gridpulse.sources import Dataset, scan_trips, scan_zones
from gridpulse.sources.sinks import write_partitioned

# ---------------------------------------------------------------- what each job returns, as SQL
# Written for DuckDB over views named after the tables; the tests compare the jobs with them.

CLEAN_TRIPS_SQL = """
SELECT tpep_pickup_datetime, PULocationID, trip_distance, fare_amount, tip_amount, total_amount
FROM trips
WHERE tpep_pickup_datetime >= TIMESTAMP '2023-01-01 00:00:00'
  AND tpep_pickup_datetime < TIMESTAMP '2024-01-01 00:00:00'
  AND trip_distance > 0 AND fare_amount > 0
"""
PROJECT_TRIPS_SQL = """
SELECT tpep_pickup_datetime, PULocationID, trip_distance, fare_amount, tip_amount, total_amount FROM trips
"""
ENRICH_TRIPS_SQL = f"""
SELECT c.*, z.LocationID, CASE WHEN z.LocationID IS NULL THEN 'Unknown' ELSE z.Borough END AS Borough
FROM ({CLEAN_TRIPS_SQL}) c LEFT JOIN zones z ON c.PULocationID = z.LocationID
"""
BOROUGH_FLOWS_SQL = """
SELECT CASE WHEN p.LocationID IS NULL THEN 'Unknown' ELSE p.Borough END AS pickup_borough,
       CASE WHEN d.LocationID IS NULL THEN 'Unknown' ELSE d.Borough END AS dropoff_borough,
       count(*) AS trips, avg(trip_distance) AS avg_distance, avg(fare_amount) AS avg_fare
FROM trips t LEFT JOIN zones p ON t.PULocationID = p.LocationID LEFT JOIN zones d ON t.DOLocationID = d.LocationID
WHERE tpep_pickup_datetime >= TIMESTAMP '2023-01-01 00:00:00'
  AND tpep_pickup_datetime < TIMESTAMP '2024-01-01 00:00:00' AND trip_distance > 0 AND fare_amount > 0
GROUP BY 1, 2
"""
_MONTH_SQL = "CAST(date_trunc('month', tpep_pickup_datetime) AS DATE)"
BOROUGH_MIX_SQL = f"""
SELECT Borough AS borough, count(*) AS trips, count(*) / sum(count(*)) OVER () AS share
FROM ({ENRICH_TRIPS_SQL}) GROUP BY Borough
"""
MONTHLY_TRIPS_SQL = f"SELECT {_MONTH_SQL} AS month, count(*) AS trips FROM ({CLEAN_TRIPS_SQL}) GROUP BY 1"
BOROUGH_MONTH_METRICS_SQL = f"""
SELECT {_MONTH_SQL} AS month, Borough AS borough, count(*) AS trips, avg(trip_distance) AS avg_distance,
       avg(fare_amount) AS avg_fare, avg(tip_amount) AS avg_tip, sum(total_amount) AS total_revenue
FROM ({ENRICH_TRIPS_SQL}) GROUP BY 1, 2
"""
UNMAPPED_PICKUPS_SQL = f"""
SELECT {_MONTH_SQL} AS month,
       count(*) FILTER (WHERE Borough IN ('Unknown', 'N/A')) AS unknown_trips,
       count(*) FILTER (WHERE LocationID IS NULL) AS unmatched_trips
FROM ({ENRICH_TRIPS_SQL}) GROUP BY 1
"""
TOP_BOROUGHS_SQL = f"""
SELECT month, CAST(rank AS INTEGER) AS rank, borough, trips FROM (
  SELECT month, borough, trips, row_number() OVER (PARTITION BY month ORDER BY trips DESC, borough) AS rank
  FROM ({BOROUGH_MONTH_METRICS_SQL}))
WHERE rank <= 3
"""
TOP3_STABILITY_SQL = f"""
SELECT month, top3,
       CASE WHEN lag(top3) OVER (ORDER BY month) IS NULL THEN NULL
            ELSE list_sort(top3) = list_sort(lag(top3) OVER (ORDER BY month)) END AS same_as_previous
FROM (SELECT month, list(borough ORDER BY rank) AS top3 FROM ({TOP_BOROUGHS_SQL}) GROUP BY month)
"""
MONTHLY_BOROUGH_SHARE_SQL = f"""
SELECT month, borough, trips, trips / sum(trips) OVER (PARTITION BY month) AS share
FROM ({BOROUGH_MONTH_METRICS_SQL})
"""
TRIP_DROP_REASONS_SQL = """
SELECT reason, count(*) AS trips FROM (
  SELECT CASE
    WHEN tpep_pickup_datetime IS NULL OR tpep_pickup_datetime < TIMESTAMP '2023-01-01 00:00:00'
      OR tpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00' THEN 'outside_window'
    WHEN trip_distance IS NULL OR trip_distance <= 0 THEN 'bad_distance'
    WHEN fare_amount IS NULL OR fare_amount <= 0 THEN 'bad_fare'
    ELSE 'kept' END AS reason
  FROM trips)
GROUP BY reason
"""
ZONE_LOOKUP_CHECK_SQL = """
SELECT 'repeated_id' AS problem, LocationID AS location_id, CAST(0 AS BIGINT) AS trips
FROM zones GROUP BY LocationID HAVING count(*) > 1
UNION ALL
SELECT 'null_borough', LocationID, 0 FROM zones WHERE Borough IS NULL OR regexp_full_match(Borough, '\\s*')
UNION ALL
SELECT 'missing_from_lookup', PULocationID, count(*) FROM trips t
WHERE PULocationID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM zones z WHERE z.LocationID = t.PULocationID)
GROUP BY PULocationID
UNION ALL
SELECT 'null_key', NULL, count(*) FROM trips WHERE PULocationID IS NULL HAVING count(*) > 0
"""
TRIP_REPORT_SQL = BOROUGH_MONTH_METRICS_SQL

METRICS_SCHEMA = T.StructType([
    T.StructField("borough", T.StringType()),
    T.StructField("trips", T.LongType()),
    T.StructField("avg_distance", T.DoubleType()),
    T.StructField("avg_fare", T.DoubleType()),
    T.StructField("avg_tip", T.DoubleType()),
    T.StructField("total_revenue", T.DoubleType()),
    T.StructField("month", T.DateType()),
])


def _trips(spark: SparkSession, root: str, fields_only: bool = True) -> DataFrame:
    return scan_trips(spark, Dataset(root).path("trips"), fields_only=fields_only)


def _zones(spark: SparkSession, root: str) -> DataFrame:
    return scan_zones(spark, Dataset(root).path("zones"), fmt="parquet")


def _enriched(spark: SparkSession, root: str) -> DataFrame:
    return tr.enrich_trips(tr.clean_trips(_trips(spark, root)), _zones(spark, root))


def project_trips(spark: SparkSession, root: str) -> DataFrame:
    return tr.project_trips(_trips(spark, root, fields_only=False))


def clean_trips(spark: SparkSession, root: str) -> DataFrame:
    return tr.clean_trips(_trips(spark, root))


def enrich_trips(spark: SparkSession, root: str) -> DataFrame:
    return _enriched(spark, root)


def borough_flows(spark: SparkSession, root: str) -> DataFrame:
    return tr.borough_flows(_trips(spark, root, fields_only=False), _zones(spark, root))


def borough_mix(spark: SparkSession, root: str) -> DataFrame:
    return tr.borough_mix(_enriched(spark, root))


def monthly_trips(spark: SparkSession, root: str) -> DataFrame:
    return tr.monthly_trips(tr.clean_trips(_trips(spark, root)))


def borough_month_metrics(spark: SparkSession, root: str) -> DataFrame:
    return tr.borough_month_metrics(_enriched(spark, root))


def unmapped_pickups(spark: SparkSession, root: str) -> DataFrame:
    return tr.unmapped_pickups(_enriched(spark, root))


def top_boroughs(spark: SparkSession, root: str) -> DataFrame:
    return tr.top_boroughs(tr.borough_month_metrics(_enriched(spark, root)))


def top3_stability(spark: SparkSession, root: str) -> DataFrame:
    return tr.top3_stability(tr.top_boroughs(tr.borough_month_metrics(_enriched(spark, root))))


def monthly_borough_share(spark: SparkSession, root: str) -> DataFrame:
    return tr.monthly_borough_share(tr.borough_month_metrics(_enriched(spark, root)))


def trip_drop_reasons(spark: SparkSession, root: str) -> DataFrame:
    return tr.trip_drop_reasons(_trips(spark, root))


def zone_lookup_check(spark: SparkSession, root: str) -> DataFrame:
    return tr.zone_lookup_check(_trips(spark, root), _zones(spark, root))


def approx_fare_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return tr.approx_fare_quantiles(_enriched(spark, root))


def write_trip_report(trips: DataFrame, zones: DataFrame, out: str) -> None:
    """Clean, enrich and aggregate the trips once, then write every report table under ``out``.

    ``metrics``, ``monthly`` and ``unmapped`` are partitioned by month; ``borough_mix``
    and ``top_boroughs`` are small single tables.
    """
    cube = tr.report_cube(tr.enrich_trips(tr.clean_trips(trips), zones)).persist()
    try:
        metrics = tr.metrics_from_cube(cube)
        write_partitioned(metrics, f"{out}/metrics", ["month"])
        write_partitioned(tr.monthly_trips_from_cube(cube), f"{out}/monthly", ["month"])
        write_partitioned(tr.unmapped_from_cube(cube), f"{out}/unmapped", ["month"])
        tr.borough_mix_from_cube(cube).coalesce(1).write.mode("overwrite").parquet(f"{out}/borough_mix")
        tr.top_boroughs(metrics).coalesce(1).write.mode("overwrite").parquet(f"{out}/top_boroughs")
    finally:
        cube.unpersist()


def read_report_metrics(spark: SparkSession, out: str) -> DataFrame:
    return (spark.read.schema(METRICS_SCHEMA).parquet(f"{out}/metrics")
            .select("month", "borough", "trips", "avg_distance", "avg_fare", "avg_tip", "total_revenue"))


def trip_report(spark: SparkSession, root: str, out: str | None = None, zones_path: str | None = None) -> DataFrame:
    """Run the report into ``out`` (a new folder under the shared folder when omitted) and
    return the month-by-borough metrics as written.  ``zones_path`` may name the CSV lookup."""
    out = out or run_dir(spark, "trip_report")
    zones = scan_zones(spark, zones_path) if zones_path else _zones(spark, root)
    write_trip_report(_trips(spark, root), zones, out)
    return read_report_metrics(spark, out)
