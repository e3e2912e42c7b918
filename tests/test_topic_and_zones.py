"""Offsets of a file topic with several publishers, and the zone lookup in its CSV form."""

from __future__ import annotations

import uuid

from gridpulse import schemas
from gridpulse.sources import scan_zones


def _positions(spark, topic):
    return [tuple(r) for r in spark.read.schema(schemas.TOPIC_RECORDS).parquet(topic).select("partition", "offset").collect()]


def test_zone_lookup_reads_alike_from_csv_and_parquet(spark, scratch):
    base = f"{scratch}/zones-{uuid.uuid4().hex[:8]}"
    rows = [(1, "North, upper", 'The "Old" Port', "Yellow"), (2, "Élan", None, "Boro"), (3, None, "N/A", None)]
    names = schemas.ZONES.names
    zones = spark.createDataFrame([r[:len(names)] for r in rows], schemas.ZONES)
    zones.write.parquet(f"{base}/zones.parquet")
    zones.write.option("header", True).option("escape", '"').csv(f"{base}/zones.csv")
    read = lambda name: sorted(map(tuple, scan_zones(spark, f"{base}/{name}").collect()))
    assert read("zones.csv") == read("zones.parquet") == sorted(map(tuple, zones.collect()))
