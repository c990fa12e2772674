import pytest
from pyspark.sql import functions as F

from towerreach.operators.coverage import rejected_positions, valid_positions

# Made-up coordinate texts as clients might send them.
ACCEPTED = {
    "48.7": 48.7,
    "  48.7 ": 48.7,
    "\t-17.2\n": -17.2,
    "+3": 3.0,
    "4.8770e+01": 48.77,
    "-1.7329E+02": -173.29,
    "360.005": 360.005,
    "0": 0.0,
    "5.": 5.0,
}
REJECTED = [None, "", "   ", "NaN", "Infinity", "-Infinity", "48.7abc", "32,684", "abc", ".", "1e999", "x" * 320]


@pytest.fixture(scope="module")
def probes(spark):
    rows = [(i, t, "1.0") for i, t in enumerate(list(ACCEPTED) + REJECTED)]
    return spark.createDataFrame(rows, "probe_id bigint, lat string, lon string")


def test_accepts_finite_decimals(probes):
    got = {r.probe_id: r.lat for r in valid_positions(probes).collect()}
    for i, (text, value) in enumerate(ACCEPTED.items()):
        assert got[i] == value, text


def test_rejects_everything_else(probes):
    got = {r.probe_id for r in valid_positions(probes).collect()}
    for i in range(len(ACCEPTED), len(ACCEPTED) + len(REJECTED)):
        assert i not in got


def test_valid_and_rejected_partition_the_probes(probes):
    v = {r.probe_id for r in valid_positions(probes).collect()}
    r = {x.probe_id for x in rejected_positions(probes).collect()}
    assert not v & r
    assert v | r == set(range(len(ACCEPTED) + len(REJECTED)))


def test_rejected_keeps_raw_text(probes):
    raw = {r.probe_id: r.lat for r in rejected_positions(probes).collect()}
    assert raw[len(ACCEPTED) + 2] == "   "
    assert raw[len(ACCEPTED)] is None


def test_no_python_in_plan(probes):
    plan = valid_positions(probes)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert valid_positions(probes).where(F.col("lat").isNull()).count() == 0
