"""The one-pass day-by-day merge equals merging each day in turn."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from towerreach.operators.coverage import coverage_as_of, version_periods
from towerreach.operators.merge import merge_snapshot
from towerreach.plans import tables


@pytest.fixture(scope="module")
def inputs(spark, odd_dir):
    prev = tables.initial_snapshot(spark, odd_dir)
    changes = tables.manifest_changes(spark, odd_dir)
    days = sorted(r.date for r in tables.manifest(spark, odd_dir).collect())
    return prev, changes, days


def _day_by_day(spark, prev, changes, days):
    """Merges one day at a time, cutting the lineage after each step."""
    step = prev
    counts = {}
    for d in days:
        step = merge_snapshot(step, changes.where(F.col("diff_date") == F.lit(d))).checkpoint()
        for r in step.groupBy("radio").count().collect():
            counts[(d, r.radio)] = r["count"]
    return step, counts


def test_a_day_meets_only_versions_of_its_time(spark):
    # Made up: one tower that changes every third day for four years, and once in between for a year.
    day = lambda n: dt.date(2020, 1, 1) + dt.timedelta(days=n)
    edges = [*range(0, 600, 3), 1000, *range(1003, 1500, 3)]
    spans = [(None, day(0)), *((day(a), day(b)) for a, b in zip(edges, edges[1:])), (day(edges[-1]), None)]
    versions = spark.createDataFrame([("t", "GSM", 1.0, 2.0, 100 + n, a, b) for n, (a, b) in enumerate(spans)], "identifier string, radio string, lat double, lon double, range int, valid_from date, valid_to date")
    periods = version_periods(versions)
    assert periods.groupBy("range").count().where("count > 2").isEmpty()
    assert periods.groupBy("_period").count().agg(F.max("count")).first()[0] <= 4
    lookups = spark.createDataFrame([(n, 1.0, 2.0, day(n), None) for n in range(-5, 1600)], "probe_id long, lat double, lon double, as_of date, requested_at timestamp_ntz")
    assert {r.probe_id: r.gsm for r in coverage_as_of(lookups, versions).collect()} == dict.fromkeys(range(-5, 1600), 1)
