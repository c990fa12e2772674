import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.murmur3 import spark_hash
from towerreach.operators.membership import maybe_among
from towerreach.operators.merge import rows_of_towers
from towerreach.operators.reports import bag_difference
from towerreach.plans import reports, snapshots, tables
from towerreach.schemas import KEY_FIELDS


def test_merge_statistics_laws(spark, odd_dir):
    r = reports.merge_statistics(spark, odd_dir).first()
    assert r.previous_rows == r.unchanged_rows + r.replaced_rows
    assert r.merged_rows == r.unchanged_rows + r.change_rows


def test_key_mode_differences_are_the_bag_difference(spark, odd_dir):
    columns = ["radio", "lat", "lon", "range"]
    rows = {k: Counter(map(tuple, snapshots.merged_snapshot(spark, odd_dir, k).select(columns).collect())) for k in ("md5", "hash32")}
    want = Counter({("md5_only", *r): n for r, n in (rows["md5"] - rows["hash32"]).items()})
    want += Counter({("hash32_only", *r): n for r, n in (rows["hash32"] - rows["md5"]).items()})
    found = reports.key_mode_differences(spark, odd_dir).select("side", *columns).collect()
    assert Counter(map(tuple, found)) == want


def _narrow(v):
    return v if v is not None and -(2**31) <= v < 2**31 else None


def test_hash32_collisions_brute_force(spark, odd_dir):
    rows = tables.export(spark, odd_dir).where(F.col("radio").isin("GSM", "UMTS", "LTE", "NR")).collect()
    keys = {tuple(_narrow(r[c]) if c in ("cell", "created") else r[c] for c in KEY_FIELDS) for r in rows}
    by_hash = {}
    for k in keys:
        by_hash.setdefault(spark_hash(k), set()).add(k)
    want = {h: len(v) for h, v in by_hash.items() if len(v) >= 2}
    got = {r.identifier: r.towers for r in reports.hash32_collisions(spark, odd_dir).collect()}
    assert got == want


def test_approx_changed_towers_within_five_percent(spark, sf001):
    approx = {r.day: r.towers for r in reports.approx_changed_towers_per_day(spark, sf001).collect()}
    exact = {r.day: r.towers for r in reports.tower_changes_per_day(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n


def test_approx_range_quantiles_rank_error(spark, odd_dir):
    snap = tables.initial_snapshot(spark, odd_dir)
    got = {r.radio: r for r in reports.approx_range_quantiles(spark, odd_dir).collect()}
    values = {}
    for r in snap.where(F.col("range").isNotNull()).collect():
        values.setdefault(r.radio, []).append(r.range)
    for radio, vals in values.items():
        vals.sort()
        n = len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[radio][col]
            assert v in vals
            rank = sum(1 for x in vals if x <= v)
            assert abs(rank - q * n) <= 0.01 * n, (radio, q, v, rank, n)


def test_reports_have_no_python(spark, sf001):
    for fn in (reports.tie_changes, reports.snapshot_delta, reports.ignored_diff_rows):
        plan = fn(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan


def test_late_rows_do_not_depend_on_the_session_time_zone(spark, sf001):
    utc = sorted(map(tuple, reports.late_change_rows(spark, sf001).collect()))
    tz = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = sorted(map(tuple, reports.late_change_rows(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", tz)
    assert utc == other


def _brute_hash32_merge(export_rows, diff_rows):
    """The legacy-key merge in plain Python: latest rows per 32-bit key among
    all radios, replacing every snapshot row of the key, then the filter."""
    techs = {"GSM", "UMTS", "LTE", "NR"}

    def key(r):
        return spark_hash([_narrow(r[c]) if c in ("cell", "created") else r[c] for c in KEY_FIELDS])

    snap = [(key(r), r.radio, r.lat, r.lon, r.range) for r in export_rows if r.radio in techs]
    latest = {}
    for r in diff_rows:
        if r.updated is None:
            continue
        k = key(r)
        best = latest.get(k)
        if best is None or r.updated > best[0]:
            latest[k] = (r.updated, [r])
        elif r.updated == best[0]:
            best[1].append(r)
    changed = set(latest)
    out = [row for row in snap if row[0] not in changed]
    for k, (_, rows) in latest.items():
        out += [(k, r.radio, r.lat, r.lon, r.range) for r in rows]
    return [row for row in out if row[1] in techs]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_legacy_key_load_and_merge_brute_force(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    export_rows = tables.export(spark, data_dir).collect()
    days = {f"{r.date:%Y-%m-%d}.csv" for r in tables.manifest(spark, data_dir).collect()}
    diff_rows = [r for r in tables.diffs(spark, data_dir).collect() if r.file_name in days]
    want_load = sorted((
        (spark_hash([_narrow(r[c]) if c in ("cell", "created") else r[c] for c in KEY_FIELDS]), r.radio, r.lat, r.lon, r.range)
        for r in export_rows
        if r.radio in {"GSM", "UMTS", "LTE", "NR"}
    ), key=str)
    got_load = sorted(map(tuple, snapshots.initial_load_compat(spark, data_dir).collect()), key=str)
    assert got_load == want_load
    want = sorted(_brute_hash32_merge(export_rows, diff_rows), key=str)
    got = sorted(map(tuple, snapshots.merge_diffs_compat(spark, data_dir).collect()), key=str)
    assert got == want


def test_merge_difference_leaves_other_rows_unshuffled(spark):
    # Made-up towers, one in a hundred of them wanted.
    rows = spark.range(20000).select(F.col("id").cast("string").alias("identifier"), "id")
    wanted = rows.where("id % 100 = 0")
    assert maybe_among(rows, wanted, "identifier").count() < 300
    assert {r.id for r in rows_of_towers(rows, wanted).collect()} == set(range(0, 20000, 100))
    assert rows_of_towers(rows, wanted.limit(0)).count() == 0


def test_bag_difference_writes_out_a_large_surplus(spark):
    many = spark.range(10001).select(F.lit("x").alias("v"))
    one = spark.createDataFrame([("x",), ("y",)], "v string")
    got = bag_difference(many, one, ["v"], "left", "right").groupBy("side", "v").count().collect()
    assert {tuple(r) for r in got} == {("left", "x", 10000), ("right", "y", 1)}
