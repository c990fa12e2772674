"""Reports on the current snapshot against brute force, over the small tables and made-up towers."""

import datetime as dt
import math
import os

import pytest
from towerreach.operators import  reports
from towerreach.plans import  tables
from towerreach.schemas import SNAPSHOT_SCHEMA


def _snapshot(spark, rows):
    return spark.createDataFrame(rows, SNAPSHOT_SCHEMA)


def _positions(spark, places):
    return spark.createDataFrame([(n, float(a), float(b)) for n, (a, b) in enumerate(places)], "probe_id long, lat double, lon double")


def _distance(lat1, lon1, lat2, lon2):
    a, b = math.radians(lat1), math.radians(lat2)
    h = math.sin((a - b) / 2) ** 2 + math.cos(a) * math.cos(b) * math.sin(math.radians(lon1 - lon2) / 2) ** 2
    return 2 * 6378137.0 * math.asin(math.sqrt(min(1.0, max(0.0, h))))


# Made up: towers around both poles, the antimeridian and (0, 0), latitudes beyond a pole, and unusable positions.
AWKWARD = [
    ("a", "GSM", 89.9, 0.0, 60_000), ("b", "GSM", -89.99, 170.0, 3_000), ("c", "GSM", 10.0, 179.99, 40_000), ("d", "GSM", 10.2, -179.99, 900_000),
    ("e", "UMTS", 91.0, 20.0, 500_000), ("f", "UMTS", 0.0, 0.0, 2_000_000), ("g", "UMTS", -45.0, 725.0, 100_000), ("h", "LTE", 52.0, 13.0, 2_147_483_647),
    ("i", "GSM", None, 1.0, 10), ("j", "GSM", 1.0, float("nan"), 10), ("k", "UMTS", 90.0, 5.0, 20_000), ("l", "UMTS", 30.0, 30.0, None), ("c", "GSM", 10.0, 179.99, 40_000),
]
PLACES = [(90, 0), (-90, 77), (89.95, 179), (10.1, -180), (10.1, 180), (10.1, 540), (0, 0), (-52, -167), (52, 13), (52.000001, 13), (-30, 100), (95, 10), (30, 30)]


def test_percentile_of_ranges_is_exact(spark):
    rows = [(str(n), "GSM", None, None, 100 if n < 99 else 2_000_000_000) for n in range(100)] + [("z", "GSM", 0.0, 0.0, r) for r in (0, None, -5)]
    rows += [(f"l{n}", "LTE", 0.0, 0.0, 100 if n < 98 else 501) for n in range(100)]
    assert [tuple(r) for r in reports.range_outliers(_snapshot(spark, rows), 5).collect()] == [("99", "GSM", None, None, 2_000_000_000, 100)]
