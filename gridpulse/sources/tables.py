"""Batch scans of the stored tables, always with a declared schema.

A declared schema keeps reads stable when files disagree on a physical type and lets
Spark prune unread columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gridpulse import schemas


@dataclass(frozen=True)
class Dataset:
    """A folder holding one Parquet file or folder per table, named ``<table>.parquet``."""

    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}.parquet"


def stream_glob(path: str) -> str:
    """The table path as a one-name glob, so a file stream can read a table stored as a
    single Parquet file as well as one stored as a folder of files."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def _scan(spark: SparkSession, schema: T.StructType, *paths: str) -> DataFrame:
    return spark.read.schema(schema).parquet(*paths)


def scan_readings(spark: SparkSession, *paths: str) -> DataFrame:
    """The stored reading table (15 columns)."""
    return _scan(spark, schemas.READINGS, *paths)


def scan_messages(spark: SparkSession, *paths: str) -> DataFrame:
    """Captured topic records: partition, offset, timestamp, value, ingest_ts."""
    return _scan(spark, schemas.TOPIC_RECORDS, *paths)


def scan_samples(spark: SparkSession, *paths: str) -> DataFrame:
    """Raw device samples waiting to be published."""
    return _scan(spark, schemas.SAMPLES, *paths)


def scan_devices(spark: SparkSession, *paths: str) -> DataFrame:
    """The device registry."""
    return _scan(spark, schemas.DEVICES, *paths)


def scan_trips(spark: SparkSession, *paths: str, fields_only: bool = True) -> DataFrame:
    """Many trip files read as one table; by default only the six report fields are read."""
    return _scan(spark, schemas.TRIP_FIELDS if fields_only else schemas.TRIPS, *paths)


def scan_zones(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The zone lookup.  It ships as CSV with a header row; a ``.parquet`` path (or
    ``fmt="parquet"``) reads a Parquet copy with the same columns."""
    fmt = fmt or ("parquet" if path.rstrip("/").endswith(".parquet") else "csv")
    if fmt == "csv":
        return spark.read.schema(schemas.ZONES).option("header", True).option("escape", '"').csv(path)
    return _scan(spark, schemas.ZONES, path)
