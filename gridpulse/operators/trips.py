"""Trip report operators: clean taxi trips, attach pickup boroughs, aggregate by month.

The zone lookup is a dimension of a few hundred rows; it is broadcast after its size has
been checked, so enriching trips never shuffles them.  Every metric is a grouped
aggregate with partial (map-side) combining; the rankings and shares are computed over
the aggregated rows, whose number is bounded by months times boroughs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.functions import month_of
from gridpulse.operators.joins import broadcast_if_small

TRIP_FIELDS = ["tpep_pickup_datetime", "PULocationID", "trip_distance", "fare_amount", "tip_amount",
               "total_amount"]
# Study window [start, end) in wall-clock time.
DEFAULT_START = "2023-01-01 00:00:00"
DEFAULT_END = "2024-01-01 00:00:00"
# Borough of a trip whose pickup zone has no lookup row; the lookup also carries its own
# 'Unknown' and 'N/A' labels, which pass through unchanged.
UNMATCHED_BOROUGH = "Unknown"
UNKNOWN_LABELS = ["Unknown", "N/A"]

REASON_WINDOW = "outside_window"
REASON_DISTANCE = "bad_distance"
REASON_FARE = "bad_fare"
REASON_KEPT = "kept"


def _wall_clock(text: str) -> Column:
    """A TIMESTAMP_NTZ constant; folded to a literal so it reaches the Parquet reader."""
    return F.lit(text).cast("timestamp_ntz")


def project_trips(trips: DataFrame) -> DataFrame:
    """Only the six fields the report uses."""
    return trips.select(*TRIP_FIELDS)


def _in_window(start: str, end: str) -> Column:
    pickup = F.col("tpep_pickup_datetime")
    return (pickup >= _wall_clock(start)) & (pickup < _wall_clock(end))


def _is_clean(start: str, end: str) -> Column:
    return _in_window(start, end) & (F.col("trip_distance") > 0) & (F.col("fare_amount") > 0)


def clean_trips(trips: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Trips picked up in ``[start, end)`` with positive distance and fare (NULL drops the row)."""
    return trips.filter(_is_clean(start, end)).select(*TRIP_FIELDS)


def borough_flows(trips: DataFrame, zones: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Clean trips from each pickup borough to each drop-off borough, with their mean distance and fare.

    Trips are summed per pair of zones first, so only those sums meet the lookup.
    """
    pairs = (trips.filter(_is_clean(start, end)).groupBy("PULocationID", "DOLocationID")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("trip_distance").alias("distance"), F.sum("fare_amount").alias("fare")))
    for zone, borough in (("PULocationID", "pickup_borough"), ("DOLocationID", "dropoff_borough")):
        lookup = zones.select(F.col("LocationID").alias(zone), F.col("Borough").alias(borough), F.lit(True).alias("known"))
        name = F.when(F.col("known"), F.col(borough)).otherwise(F.lit(UNMATCHED_BOROUGH))
        pairs = pairs.join(lookup, zone, "left").withColumn(borough, name).drop("known")
    return (pairs.groupBy("pickup_borough", "dropoff_borough")
            .agg(F.sum("n").alias("trips"), (F.sum("distance") / F.sum("n")).alias("avg_distance"),
                 (F.sum("fare") / F.sum("n")).alias("avg_fare")))


def enrich_trips(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Left join on the pickup zone; an unmatched or NULL zone gets borough 'Unknown'."""
    lookup = broadcast_if_small(zones.select("LocationID", "Borough"))
    return (clean.join(lookup, F.col("PULocationID") == F.col("LocationID"), "left")
            .select(*TRIP_FIELDS, "LocationID",
                    F.when(F.col("LocationID").isNull(), F.lit(UNMATCHED_BOROUGH))
                    .otherwise(F.col("Borough")).alias("Borough")))


def _month() -> Column:
    return month_of(F.col("tpep_pickup_datetime")).alias("month")


def borough_mix(enriched: DataFrame) -> DataFrame:
    """Trips per borough and each borough's share of all enriched trips."""
    counts = enriched.groupBy(F.col("Borough").alias("borough")).agg(F.count(F.lit(1)).alias("trips"))
    total = F.sum("trips").over(Window.partitionBy())
    return counts.select("borough", "trips", (F.col("trips") / total).alias("share"))


def monthly_trips(clean: DataFrame) -> DataFrame:
    """Clean trips per pickup month."""
    return clean.groupBy(_month()).agg(F.count(F.lit(1)).alias("trips"))


def borough_month_metrics(enriched: DataFrame) -> DataFrame:
    """Count, mean distance, fare and tip, and revenue per month and borough."""
    return (enriched.groupBy(_month(), F.col("Borough").alias("borough"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.avg("trip_distance").alias("avg_distance"),
                 F.avg("fare_amount").alias("avg_fare"),
                 F.avg("tip_amount").alias("avg_tip"),
                 F.sum("total_amount").alias("total_revenue")))


def unmapped_pickups(enriched: DataFrame) -> DataFrame:
    """Per month: trips labelled Unknown or N/A, and those with no lookup row at all."""
    return (enriched.groupBy(_month())
            .agg(F.count_if(F.col("Borough").isin(*UNKNOWN_LABELS)).alias("unknown_trips"),
                 F.count_if(F.col("LocationID").isNull()).alias("unmatched_trips")))


def top_boroughs(metrics: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` boroughs with most trips per month; ties go to the borough name."""
    rank = F.row_number().over(Window.partitionBy("month").orderBy(F.desc("trips"), F.asc("borough")))
    return (metrics.select("month", "borough", "trips", rank.alias("rank"))
            .filter(F.col("rank") <= k)
            .select("month", F.col("rank").cast("int").alias("rank"), "borough", "trips"))


def top3_stability(top: DataFrame) -> DataFrame:
    """Per month, the top boroughs in rank order and whether the set equals the previous month's."""
    per_month = (top.groupBy("month")
                 .agg(F.array_sort(F.collect_list(F.struct("rank", "borough"))).alias("_ranked"))
                 .select("month", F.transform("_ranked", lambda r: r["borough"]).alias("top3")))
    previous = F.lag(F.array_sort("top3")).over(Window.partitionBy().orderBy("month"))
    return per_month.select(
        "month", "top3",
        F.when(previous.isNotNull(), F.array_sort("top3") == previous).alias("same_as_previous"))


def monthly_borough_share(metrics: DataFrame) -> DataFrame:
    """Each borough's share of its month's trips."""
    month_total = F.sum("trips").over(Window.partitionBy("month"))
    return metrics.select("month", "borough", "trips", (F.col("trips") / month_total).alias("share"))


def drop_reason() -> Column:
    """The first cleaning rule a raw trip fails, or 'kept'."""
    return (F.when(~_in_window(DEFAULT_START, DEFAULT_END) | F.col("tpep_pickup_datetime").isNull(),
                   F.lit(REASON_WINDOW))
            .when(F.col("trip_distance").isNull() | (F.col("trip_distance") <= 0), F.lit(REASON_DISTANCE))
            .when(F.col("fare_amount").isNull() | (F.col("fare_amount") <= 0), F.lit(REASON_FARE))
            .otherwise(F.lit(REASON_KEPT)))


def trip_drop_reasons(trips: DataFrame) -> DataFrame:
    """Every raw trip counted once, under the first rule it fails or as kept."""
    return trips.groupBy(drop_reason().alias("reason")).agg(F.count(F.lit(1)).alias("trips"))


def zone_lookup_check(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Problems in the lookup and in the pickup keys that reference it, one row each."""
    repeated = (zones.groupBy("LocationID").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
                .select(F.lit("repeated_id").alias("problem"), F.col("LocationID").alias("location_id"),
                        F.lit(0).cast("long").alias("trips")))
    null_borough = (zones.filter(F.col("Borough").isNull() | F.col("Borough").rlike(r"^\s*$"))
                    .select(F.lit("null_borough").alias("problem"), F.col("LocationID").alias("location_id"),
                            F.lit(0).cast("long").alias("trips")))
    per_key = trips.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("trips"))
    missing = (per_key.filter(F.col("PULocationID").isNotNull())
               .join(broadcast_if_small(zones.select(F.col("LocationID").alias("PULocationID"))),
                     "PULocationID", "left_anti")
               .select(F.lit("missing_from_lookup").alias("problem"), F.col("PULocationID").alias("location_id"),
                       "trips"))
    null_key = (per_key.filter(F.col("PULocationID").isNull())
                .select(F.lit("null_key").alias("problem"), F.lit(None).cast("long").alias("location_id"), "trips"))
    return repeated.unionByName(null_borough).unionByName(missing).unionByName(null_key)


def approx_fare_quantiles(enriched: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact trip count and approximate median and 90th-percentile fare per month and borough."""
    q = F.percentile_approx("fare_amount", [0.5, 0.9], accuracy)
    return (enriched.groupBy(_month(), F.col("Borough").alias("borough"))
            .agg(F.count(F.lit(1)).alias("trips"), q.alias("q"))
            .select("month", "borough", "trips", F.col("q")[0].alias("median_fare"),
                    F.col("q")[1].alias("p90_fare")))


# ---------------------------------------------------------------- one-pass report


def report_cube(enriched: DataFrame) -> DataFrame:
    """The finest aggregate every report table derives from: one row per month, borough and
    match flag, holding counts and sums.  It is tiny, so the report scans and shuffles the
    trips once however many tables it writes."""
    return (enriched.groupBy(_month(), F.col("Borough").alias("borough"),
                             F.col("LocationID").isNull().alias("unmatched"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.sum("trip_distance").alias("sum_distance"),
                 F.sum("fare_amount").alias("sum_fare"),
                 F.sum("tip_amount").alias("sum_tip"),
                 F.count("tip_amount").alias("n_tip"),
                 F.sum("total_amount").alias("total_revenue")))


def metrics_from_cube(cube: DataFrame) -> DataFrame:
    """``borough_month_metrics`` from the report cube."""
    g = (cube.groupBy("month", "borough")
         .agg(F.sum("trips").alias("trips"), F.sum("sum_distance").alias("sum_distance"),
              F.sum("sum_fare").alias("sum_fare"), F.sum("sum_tip").alias("sum_tip"),
              F.sum("n_tip").alias("n_tip"), F.sum("total_revenue").alias("total_revenue")))
    return g.select("month", "borough", "trips",
                    (F.col("sum_distance") / F.col("trips")).alias("avg_distance"),
                    (F.col("sum_fare") / F.col("trips")).alias("avg_fare"),
                    (F.col("sum_tip") / F.col("n_tip")).alias("avg_tip"),
                    "total_revenue")


def borough_mix_from_cube(cube: DataFrame) -> DataFrame:
    counts = cube.groupBy("borough").agg(F.sum("trips").alias("trips"))
    return counts.select("borough", "trips", (F.col("trips") / F.sum("trips").over(Window.partitionBy()))
                         .alias("share"))


def monthly_trips_from_cube(cube: DataFrame) -> DataFrame:
    return cube.groupBy("month").agg(F.sum("trips").alias("trips"))


def unmapped_from_cube(cube: DataFrame) -> DataFrame:
    return (cube.groupBy("month")
            .agg(F.coalesce(F.sum(F.when(F.col("borough").isin(*UNKNOWN_LABELS), F.col("trips"))), F.lit(0))
                 .cast("long").alias("unknown_trips"),
                 F.coalesce(F.sum(F.when(F.col("unmatched"), F.col("trips"))), F.lit(0))
                 .cast("long").alias("unmatched_trips")))
