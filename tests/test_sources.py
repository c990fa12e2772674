import datetime as dt
import gzip

from pyspark.sql import functions as F

from towerreach.plans import tables
from towerreach.sources import files
from towerreach.sources.snapshot import read_technology, register_table, write_snapshot

HEADER = "radio,mcc,net,area,cell,unit,lon,lat,range,samples,changeable,created,updated,averageSignal\n"


def test_partitioned_snapshot_round_trip_and_pruning(spark, sf001):
    snap = tables.initial_snapshot(spark, sf001)
    path = files.fresh_dir(spark, "test-snap")
    rows = write_snapshot(snap, path)
    assert rows == snap.count()
    assert sorted(files.list_dirs(spark, path)) == sorted(
        f"radio={r.radio}" for r in snap.select("radio").distinct().collect()
    )
    lte = read_technology(spark, path, "LTE")
    plan = lte._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(radio" in plan and "(radio#" in plan
    assert lte.count() == snap.where(F.col("radio") == "LTE").count()
    register_table(spark, "cell_towers_test", path)
    assert spark.table("cell_towers_test").count() == rows


def test_export_filter_reaches_the_scan(spark, sf001):
    plan = tables.initial_snapshot(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(radio" in plan
