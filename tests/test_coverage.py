import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from towerreach.functions.geo import haversine_m
from towerreach.operators import coverage as cov
from towerreach.plans import tables
from towerreach.schemas import EARTH_RADIUS_M, LEGACY_EARTH_RADIUS_M
from towerreach.sources import files
from towerreach.sources.snapshot import read_snapshot, write_snapshot

SNAP = "identifier string, radio string, lat double, lon double, range int"
POS = "probe_id bigint, lat double, lon double"

# (probe lat, probe lon, tower lat, tower lon, range, distance m, in reach, in reach with the legacy radius)
CASES = [
    ("same point", 0, 0, 0, 0, 1, 0.0, True, True),
    ("strict comparison", 0, 0, 0, 0, 0, 0.0, False, False),
    ("near", 0, 0, 0, 0.0005, 1000, 55.660, True, True),
    ("radius matters", 0, 0, 0, 0.005, 1000, 556.597, True, False),
    ("too far", 0, 0, 0, 0.01, 1000, 1113.195, False, False),
    ("antimeridian", 0, 179.999, 0, -179.999, 1000, 222.639, True, False),
    ("pole", 89.999, 0, 89.999, 180, 1000, 222.639, True, False),
    ("unwrapped longitude", 0, 360.005, 0, 0, 1000, 556.597, True, False),
    ("antipode", 0, 0, 0, 180, 1000, 20037508.343, False, False),
    ("null range", 0, 0, 0, 0, None, 0.0, False, False),
    ("null coordinate", 0, 0, None, 0, 1000, None, False, False),
]


@pytest.fixture(scope="module")
def case_frames(spark):
    probes = spark.createDataFrame([(i, float(c[1]), float(c[2])) for i, c in enumerate(CASES)], POS)
    towers = spark.createDataFrame(
        [(f"t{i}", "LTE", None if c[3] is None else float(c[3]), float(c[4]), c[5]) for i, c in enumerate(CASES)],
        SNAP,
    )
    return probes, towers


def test_distances(spark, case_frames):
    probes, towers = case_frames
    d = probes.join(towers, F.concat(F.lit("t"), probes.probe_id.cast("string")) == towers.identifier).select(
        probes.probe_id, haversine_m(probes.lat, probes.lon, towers.lat, towers.lon).alias("d")
    )
    got = {r.probe_id: r.d for r in d.collect()}
    for i, c in enumerate(CASES):
        if c[6] is None:
            assert got[i] is None, c[0]
        else:
            assert got[i] == pytest.approx(c[6], abs=1e-3), c[0]


@pytest.mark.parametrize("radius,col", [(EARTH_RADIUS_M, 7), (LEGACY_EARTH_RADIUS_M, 8)])
def test_in_reach_cases(spark, case_frames, radius, col):
    probes, towers = case_frames
    pairs = cov.coverage_join(probes, towers, radius).collect()
    got = {(r.probe_id, r.identifier) for r in pairs}
    for i, c in enumerate(CASES):
        assert ((i, f"t{i}") in got) == c[col], c[0]


def test_summary_zero_fill_and_duplicates(spark):
    probes = spark.createDataFrame([(1, 0.0, 0.0), (2, 10.0, 10.0), (3, 0.0, 0.0)], POS)
    towers = spark.createDataFrame(
        [("a", "GSM", 0.0, 0.0, 100), ("a", "GSM", 0.0, 0.0, 100), ("b", "NR", 0.0, 0.0005, 100)], SNAP
    )
    got = {r.probe_id: tuple(r)[3:] for r in cov.coverage_summary(probes, towers).collect()}
    assert got == {1: (2, 0, 0, 1), 2: (0, 0, 0, 0), 3: (2, 0, 0, 1)}


# Positions cluster near the poles, the antimeridian and the origin.
lat_s = st.one_of(st.floats(-90, 90), st.sampled_from([90.0, -90.0, 89.9999, 0.0]), st.floats(89.9, 90))
lon_s = st.one_of(st.floats(-540, 540), st.sampled_from([180.0, -180.0, 179.9999, 0.0]), st.floats(179.9, 180.1))
range_s = st.one_of(st.integers(-5, 5), st.integers(1, 3000), st.integers(1, 30_000_000), st.none())


@settings(max_examples=15, deadline=None)
@given(
    probes=st.lists(st.tuples(lat_s, lon_s), min_size=1, max_size=25),
    towers=st.lists(st.tuples(lat_s, lon_s, range_s), min_size=1, max_size=25),
)
def test_grid_join_equals_brute_force(spark, probes, towers):
    p = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(probes)], POS)
    t = spark.createDataFrame([(f"t{i}", "LTE", float(a), float(b), r) for i, (a, b, r) in enumerate(towers)], SNAP)
    got = sorted((r.probe_id, r.identifier) for r in cov.coverage_join(p, t).collect())
    # The nested loop over all pairs, with the same distance expression, for a
    # handful of made-up rows.
    d = haversine_m(p.lat, p.lon, t.lat, t.lon)
    brute = p.crossJoin(t).where(t.range > d).select(p.probe_id, t.identifier)
    assert got == sorted((r.probe_id, r.identifier) for r in brute.collect())


def test_one_position_on_a_stored_snapshot(spark):
    # Made-up towers: near and far, short and long reach, beyond the pole.
    places = [(48.1, 9.1, 800), (48.4, 9.1, 40_000), (48.7, 9.1, 49_000), (51.0, 9.1, 400_000), (95.0, 0.0, 9_000), (None, 9.1, 5)]
    towers = spark.createDataFrame([(f"t{i}", "LTE", *p) for i, p in enumerate(places)], SNAP)
    path = files.fresh_dir(spark, "test-lookup")
    write_snapshot(towers, path)
    stored = read_snapshot(spark, path)
    for lat, lon, count in [("48.1 ", "9.1", 3), ("95", "0", 1), ("-48.1", "9.1", 0)]:
        row = cov.position_counts(stored, lat, lon).first()
        assert tuple(row) == (float(lat), float(lon), 0, 0, count, 0)
    assert cov.position_counts(stored, "x", "9.1").count() == 0
    plan = cov.position_counts(stored, "48.1", "9.1")._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan.split("PushedFilters")[0] and "GreaterThanOrEqual(lat," in plan and "LessThanOrEqual(lat," in plan


def test_distance_is_symmetric(spark):
    df = spark.createDataFrame([(48.1, 9.2, -16.8, 179.9), (89.0, 0.0, -89.0, 180.0)], "a double, b double, c double, d double")
    r = df.select(haversine_m("a", "b", "c", "d").alias("x"), haversine_m("c", "d", "a", "b").alias("y")).collect()
    for row in r:
        assert row.x == pytest.approx(row.y, rel=1e-12)


def test_reach_of_nearly_half_the_earth(spark):
    # A reach just below half the circumference pads to the coarsest level.
    probes = spark.createDataFrame([(0, 0.0, 0.0), (1, 0.0, 179.0), (2, 0.0, 180.0)], POS)
    towers = spark.createDataFrame([("t", "NR", 0.0, 0.0, 20037496)], SNAP)
    got = sorted(r.probe_id for r in cov.coverage_join(probes, towers).collect())
    assert got == [0, 1]


def test_hot_cell_is_split_by_adaptive_execution(spark):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        # Made-up positions: a third in one small spot, the rest over the globe;
        # one tower in fifty stands at that spot.
        pos = spark.range(30000).select(
            F.col("id").alias("probe_id"),
            F.when(F.col("id") % 3 == 0, F.lit(48.1) + F.rand(1) * 0.001).otherwise(F.rand(2) * 160 - 80).alias("lat"),
            F.when(F.col("id") % 3 == 0, F.lit(11.5) + F.rand(3) * 0.001).otherwise(F.rand(4) * 360 - 180).alias("lon"),
        )
        tw = spark.range(5000).select(
            F.col("id").cast("string").alias("identifier"),
            F.lit("LTE").alias("radio"),
            F.when(F.col("id") % 50 == 0, F.lit(48.1) + F.rand(5) * 0.002).otherwise(F.rand(6) * 160 - 80).alias("lat"),
            F.when(F.col("id") % 50 == 0, F.lit(11.5) + F.rand(7) * 0.002).otherwise(F.rand(8) * 360 - 180).alias("lon"),
            F.lit(800).alias("range"),
        )
        per_probe = cov.coverage_join(pos, tw).groupBy("probe_id").count()
        rows = per_probe.collect()
        plan = per_probe._jdf.queryExecution().executedPlan().toString()
        assert "skew=true" in plan
        assert sum(r[1] for r in rows) >= 10000 * 100
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_two_names_of_a_point_beyond_a_pole_are_one_point(spark):
    rows = [(91.0 + n / 7, float(n), 89.0 - n / 7, n + 180.0) for n in range(60)]
    rows = spark.createDataFrame(rows + [(float("nan"), 0.0, 1.0, 1.0), (None, 0.0, 1.0, 1.0)], "a double, b double, c double, d double")
    found = [r[0] for r in rows.select(haversine_m("a", "b", "c", "d")).collect()]
    assert max(found[:60]) < 0.2 and found[60] != found[60] and found[61] is None


def test_dense_cells_are_shared_by_tasks(spark):
    # Made up: a third of all positions and of all towers stand in one place.
    third = lambda n: F.when(F.col("id") % 3 == 0, 50.0 + F.col("id") / 1e9).otherwise(F.col("id") * 180.0 / n - 90)
    positions = spark.range(6000).select(F.col("id").alias("probe_id"), third(6000).alias("lat"), F.lit(8.0).alias("lon"))
    towers = spark.range(3000).select(F.col("id").cast("string").alias("identifier"), F.lit("GSM").alias("radio"), third(3000).alias("lat"), F.lit(8.001).alias("lon"), F.lit(300).alias("range"))
    pc, tc = cov.position_cells(positions, cov.tower_levels(towers), ["probe_id"]), cov.tower_cells(towers)
    plain = pc.join(tc, cov.CELL_KEY)
    shared = cov.join_cells(pc, tc, block_rows=100)
    assert shared.columns == plain.columns and plain.exceptAll(shared).isEmpty() and shared.count() == plain.count()
    dense = cov.dense_cells(pc, tc, 100)
    row = dense.first()
    assert dense.count() == 1 and (row._pparts, row._tparts) == (20, 10)
    blocks = cov._in_blocks(pc, dense, "_pparts", "_tparts").join(cov._in_blocks(tc, dense, "_tparts", "_pparts"), [*cov.CELL_KEY, "_pparts", "_tparts"])
    sizes = [r["count"] for r in blocks.groupBy(*cov.CELL_KEY, "_pparts", "_tparts").count().where("count > 1000").collect()]
    assert len(sizes) == 200 and max(sizes) < 2 * min(sizes)


def test_many_possible_pairs_are_joined_in_blocks(spark, sf001, monkeypatch):
    snapshot, positions = tables.initial_snapshot(spark, sf001), cov.valid_positions(tables.probes(spark, sf001))
    plain = cov.coverage_join(positions, snapshot)
    monkeypatch.setattr(cov, "FEW_PAIRS", 0)
    monkeypatch.setattr(cov, "BLOCK_ROWS", 4)
    for sent in (100_000, 3):
        monkeypatch.setattr(cov, "MAX_SENT_CELLS", sent)
        shared = cov.coverage_join(positions, snapshot)
        assert plain.exceptAll(shared).isEmpty() and shared.count() == plain.count()
