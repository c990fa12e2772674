"""Recovery behaviour of the daily refresh over a snapshot store."""

import datetime as dt
import os

import pytest

from towerreach.operators.merge import merge_snapshot
from towerreach.sources import files
from towerreach.sources.snapshot import SnapshotStore

DAY = dt.date(2024, 3, 15)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture()
def store(spark):
    return SnapshotStore(spark, files.fresh_dir(spark, "test-store"))


def test_latest_run_of_a_day_is_current(spark, store):
    row = lambda n: spark.createDataFrame([("a", "GSM", 1.0, 1.0, n)], "identifier string, radio string, lat double, lon double, range int")
    for n in range(4):
        path, _ = store.write(row(n), DAY)
        assert store.current() == (DAY, path)
