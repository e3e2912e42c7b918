"""Upkeep of the reading table: old rows move to an archive."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.operators import telemetry as tm
from gridpulse.plans.dashboard import LATEST_PER_DEVICE_SQL, SNAPSHOT_AS_OF
from gridpulse.schemas import READINGS
from gridpulse.session import checkpointed, run_dir
from gridpulse.sources import Dataset, scan_readings
from gridpulse.sources.commits import CommitLog, read_parts

LIVE, ARCHIVE = "live", "archive"

ARCHIVE_READINGS_SQL = f"""
SELECT * FROM readings
WHERE event_ts > TIMESTAMPTZ '2024-06-15 00:00:00+00' - INTERVAL 30 MINUTE
   OR id IN (SELECT id FROM ({LATEST_PER_DEVICE_SQL.replace("SELECT device_id,", "SELECT id, device_id,", 1)}))
"""


def move_to_archive(spark: SparkSession, path: str, as_of, minutes: int = tm.DEFAULT_HORIZON_MINUTES) -> bool:
    """Move the live rows that the dashboard doesn't need at ``as_of`` to the archive; False if there are none.

    One commit changes both tables, so every row is in exactly one of them whenever a reader looks or a run stops.
    """
    change = CommitLog(spark, path).begin()
    rows = checkpointed(tm.needed_by_dashboard(change.read(LIVE, READINGS).select(*READINGS.names), as_of, minutes))
    old = rows.filter(~F.col("needed")).drop("needed")
    if old.isEmpty():
        return False
    before = list(change.parts[LIVE])
    change.write(ARCHIVE, old)
    change.write(LIVE, rows.filter("needed").drop("needed"), before)
    return change.commit()


def read_history(spark: SparkSession, path: str, tables: tuple[str, ...] = (LIVE, ARCHIVE)) -> DataFrame:
    """Live and archived rows as one table, both of the same commit."""
    parts = CommitLog(spark, path).newest()[1]["parts"]
    rows = [read_parts(spark, path, [(t, p) for p in parts.get(t, [])], READINGS).select(*READINGS.names) for t in tables]
    return reduce(DataFrame.unionByName, rows)


def archive_readings(spark: SparkSession, root: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """Store the readings as a live table, archive what the dashboard doesn't need at ``as_of``, and return the rows left."""
    path = run_dir(spark, "archive")
    change = CommitLog(spark, path).begin()
    change.write(LIVE, scan_readings(spark, Dataset(root).path("readings")))
    change.commit()
    move_to_archive(spark, path, as_of)
    return read_history(spark, path, (LIVE,))
