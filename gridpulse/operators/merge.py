"""The parts that incremental results are made of.

* The **latest state** competes row by row: candidates of a device carry the fields that decide
  which is newest, so old and new rows can be folded in any order and any number of steps.
* The **rollup** keeps, per UTC minute and building, the row count and the sums and counts behind
  each mean, so parts of a bucket add up exactly (never a mean of means).

Both reduce new rows before they meet stored data, so a device or minute with many new rows costs
one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridpulse.functions import minute_of
from gridpulse.schemas import LATEST_COLUMNS, ROLLUP_COLUMNS

# ---------------------------------------------------------------- latest state

# Order in which candidate rows of one device compete; the greatest wins.  Stored rows
# carry NULL arrival fields and is_new = false, so among them the id decides, and a new
# row beats a stored row of equal event time.
LATEST_ORDER = ["event_ts", "is_new", "ingest_ts", "partition", "offset", "id"]


def candidates(rows: DataFrame, is_new: bool) -> DataFrame:
    """``rows`` with the fields that decide which is a device's newest."""
    cols = {c: F.col(c) for c in LATEST_COLUMNS}
    cols["is_new"] = F.lit(is_new)
    for c, t in (("ingest_ts", "timestamp"), ("partition", "int"), ("offset", "long"), ("id", "long")):
        cols[c] = F.col(c).cast(t) if c in rows.columns else F.lit(None).cast(t)
    return rows.select(*[v.alias(k) for k, v in cols.items()])


def newest_candidates(rows: DataFrame) -> DataFrame:
    """The winning candidate of each device, ready to compete again."""
    winner = F.max_by(F.struct(*rows.columns), F.struct(*LATEST_ORDER)).alias("w")
    return rows.groupBy("device_id").agg(winner).select("w.*")


# ---------------------------------------------------------------- stored rollup


def _sum_parts(prefix: str, x: Column) -> list[Column]:
    return [F.sum(x).alias(f"sum_{prefix}"), F.count(x).alias(f"n_{prefix}")]


def rollup_parts(readings: DataFrame) -> DataFrame:
    """Per UTC minute and building: row count and the sum and count behind each mean."""
    return (readings.groupBy(minute_of(F.col("event_ts")).alias("ts_minute"), "building")
            .agg(F.count(F.lit(1)).alias("events"),
                 *_sum_parts("temp", F.col("temperature_c")),
                 *_sum_parts("hum", F.col("humidity_pct")),
                 *_sum_parts("lat", F.col("latency_ms").cast("double"))))


PARTS = T.StructType([T.StructField("ts_minute", T.TimestampType()), T.StructField("building", T.StringType()),
                      T.StructField("events", T.LongType()),
                      *[T.StructField(f"{kind}_{p}", t) for p in ("temp", "hum", "lat")
                        for kind, t in (("sum", T.DoubleType()), ("n", T.LongType()))]])
_PART_COLUMNS = ["events", "sum_temp", "n_temp", "sum_hum", "n_hum", "sum_lat", "n_lat"]


def combine_parts(parts: DataFrame) -> DataFrame:
    """Add up partial rollups of the same buckets."""
    return parts.groupBy("ts_minute", "building").agg(*[F.sum(c).alias(c) for c in _PART_COLUMNS])


def rollup_from_parts(parts: DataFrame) -> DataFrame:
    """The six rollup columns from stored parts; a mean is NULL when it has no values."""
    def mean(p: str) -> Column:
        return F.when(F.col(f"n_{p}") > 0, F.col(f"sum_{p}") / F.col(f"n_{p}"))
    return parts.select("ts_minute", "building", mean("temp").alias("avg_temp"), mean("hum").alias("avg_hum"),
                        mean("lat").alias("avg_latency"), F.col("events").cast("long").alias("events")
                        ).select(*ROLLUP_COLUMNS)
