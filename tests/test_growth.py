"""Coverage work that must not grow faster than its tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from towerreach.operators import coverage as cov


def _plan(table) -> str:
    return table._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def positions(spark):
    return spark.range(200).select(F.col("id").alias("probe_id"), (F.col("id") / 1000.0).alias("lat"), F.lit(8.0).alias("lon"))


@pytest.fixture(scope="module")
def towers(spark):
    n = F.col("id")
    return spark.range(100).select(
        n.cast("string").alias("identifier"), F.lit("GSM").alias("radio"), (n / 500.0).alias("lat"), F.lit(8.001).alias("lon"), F.lit(700).alias("range"), (n % 3).cast("int").alias("mcc"), F.lit(1).alias("net")
    )


def test_position_cells_are_never_broadcast(positions, towers):
    assert "SortMergeJoin" in _plan(cov.coverage_join(positions, towers))


def test_dense_cells_have_limited_parts(positions, towers):
    cells = cov.position_cells(positions, cov.tower_levels(towers), ["probe_id"]), cov.tower_cells(towers)
    parts = cov.dense_cells(*cells, block_rows=1).agg(F.max("_pparts"), F.max("_tparts")).first()
    assert cells[0].count() == 200 and max(parts) <= cov.MAX_PARTS


def test_towers_are_only_in_cells_on_the_globe(towers):
    edge = F.pow(F.lit(2.0), F.col("_level"))
    far = sum(F.pow(F.greatest(F.abs(F.col(a) * edge), F.abs((F.col(a) + 1) * edge)), F.lit(2.0)) for a in ("_ix", "_iy", "_iz"))
    assert cov.tower_cells(towers).where(far < 1 - 1e-6).isEmpty()


def test_merges_read_changed_towers_once(positions, towers):
    changes = cov.coverage_changes(positions, towers, towers.where("range < 0"), towers.limit(5))
    assert any("changed-counts" in path for path in changes.inputFiles()) and changes.count() > 0
