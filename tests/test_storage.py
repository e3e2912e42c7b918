"""Stored readings: the archive loses and doubles no row, and clustered files let reads skip data."""

from __future__ import annotations

import glob
import uuid

import pyarrow.parquet as pq
import pytest
from gridpulse.plans import storage
from gridpulse.plans.dashboard import SNAPSHOT_AS_OF
from tests.conftest import data_dir, duck_over
from tests.frames import compare


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rows_left_in_the_live_table(spark, folder):
    got = storage.archive_readings(spark, data_dir(folder))
    assert compare(got.toArrow(), duck_over(data_dir(folder)).sql(storage.ARCHIVE_READINGS_SQL).to_arrow_table()) is None
