"""Coverage: which towers reach which positions.

A tower reaches a position when its ``range`` (metres) is strictly greater
than the great-circle distance between them. A NULL coordinate or range, or
a range that is not positive, never reaches anything.

The join between positions and towers is a theta join in which every tower
has its own radius. Planned naively it is a nested loop over all pairs. Here
it is an equi-join on a multi-level grid over the unit sphere in 3-D, which
has no special cases at the poles or the antimeridian:

1. A tower at unit vector ``v`` with reach angle ``θ = range / R`` covers the
   points within chord ``c = 2 sin(θ / 2)`` of ``v``. Its level ``L`` is the
   smallest integer with ``2^L >= 2c`` (at least ``MIN_LEVEL``), so its
   bounding box ``v ± c`` touches at most two cells per axis of the grid with
   edge ``2^L``: at most eight cells.
2. Each position is placed once per level in use, in the cell containing it.
3. Towers and positions equi-join on ``(level, ix, iy, iz)``; the exact
   distance test runs on the candidates. A pair meets in exactly one cell,
   so no deduplication is needed and repeated tower rows keep counting.

Both sides are shuffled on the cell key and never broadcast: positions and
towers are in many cells each, so a small file can make a table that fits no
single process. A cell costs its positions times its towers, which its size in
bytes does not tell. So cells are counted first, and those that cost much are
cut into blocks of positions and towers that meet in tasks of their own.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerreach.functions.geo import haversine_m, unit_vector
from towerreach.functions.positions import parse_coordinate
from towerreach.schemas import EARTH_RADIUS_M, TECHNOLOGIES
from towerreach.sources import files
from towerreach.sources.snapshot import NEAR_REACH_M

# Finest and coarsest grid levels. Cells at MIN_LEVEL have an edge of 2^-14
# of the Earth radius (about 390 m); a chord never exceeds 2, so level 2 holds
# every tower.
MIN_LEVEL = -14
MAX_LEVEL = 2

# Added to the chord so that rounding in the unit vectors cannot drop a pair.
CHORD_PAD = 1e-12

def finite(c):
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


# --------------------------------------------------------------------------
# Positions


def parse_positions(probes: DataFrame) -> DataFrame:
    """Probes with ``lat``/``lon`` parsed from text (NULL when rejected)."""
    return probes.select(
        "probe_id",
        parse_coordinate("lat").alias("lat"),
        parse_coordinate("lon").alias("lon"),
        *[c for c in probes.columns if c not in ("probe_id", "lat", "lon")],
    )


def valid_positions(probes: DataFrame) -> DataFrame:
    """(probe_id, lat, lon) of probes whose two coordinates are valid numbers."""
    parsed = parse_positions(probes)
    return parsed.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        "probe_id", "lat", "lon", *[c for c in parsed.columns if c not in ("probe_id", "lat", "lon")]
    )


def rejected_positions(probes: DataFrame) -> DataFrame:
    """(probe_id, lat, lon) with the raw text of probes that are rejected."""
    ok = parse_coordinate("lat").isNotNull() & parse_coordinate("lon").isNotNull()
    return probes.where(~ok).select("probe_id", "lat", "lon")


# --------------------------------------------------------------------------
# Single position


def distances_to(snapshot: DataFrame, lat0: float, lon0: float, radius_m: float = EARTH_RADIUS_M):
    """Snapshot rows with ``distance_m`` to one position (NULL if unknown)."""
    return snapshot.withColumn(
        "distance_m", haversine_m("lat", "lon", F.lit(float(lat0)), F.lit(float(lon0)), radius_m)
    )


def towers_in_reach(snapshot: DataFrame, lat0: float, lon0: float, radius_m: float = EARTH_RADIUS_M):
    """Snapshot rows whose range exceeds their distance to one position."""
    d = distances_to(snapshot, lat0, lon0, radius_m)
    return d.where(F.col("range") > F.col("distance_m"))


def _may_reach(lat0, radius_m: float):
    """False only for towers that are too far north or south to reach ``lat0``.

    Made of comparisons of stored columns with constants, which the Parquet
    scan checks against the statistics of its row groups.
    """
    band = F.lit(math.degrees(NEAR_REACH_M / radius_m) * (1 + 1e-9) + 1e-9)
    near = F.col("lat").between(lat0 - band, lat0 + band)
    # The distance is at least that along the meridian only between the poles.
    beyond_pole = (F.col("lat") < -90) | (F.col("lat") > 90) | (F.abs(lat0) > 90)
    return near | (F.col("range") > NEAR_REACH_M) | beyond_pole


def position_counts(snapshot: DataFrame, lat_text: str, lon_text: str, radius_m: float = EARTH_RADIUS_M) -> DataFrame:
    """One row for a position given as text: lat, lon, gsm, umts, lte, nr.

    No row if either text is not a valid coordinate. The texts are parsed by
    the same expression as tables of lookups. On a stored snapshot, only the
    row groups near the position and those of towers with a long reach are read.
    """
    lat, lon = parse_coordinate(F.lit(lat_text)), parse_coordinate(F.lit(lon_text))
    near = reachable_towers(snapshot.where(_may_reach(lat, radius_m)))
    reach = near.where(F.col("range") > haversine_m(lat, lon, "lat", "lon", radius_m))
    counts = [F.count(F.when(F.col("radio") == t, F.lit(1))).cast("bigint").alias(t.lower()) for t in TECHNOLOGIES]
    out = reach.agg(*counts).select(lat.alias("lat"), lon.alias("lon"), "*")
    return out.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())


# --------------------------------------------------------------------------
# Grid join


def reachable_towers(towers: DataFrame) -> DataFrame:
    """Towers that can reach some position: finite position, range > 0."""
    return towers.where(finite(F.col("lat")) & finite(F.col("lon")) & (F.col("range") > 0))


def weighted_towers(towers: DataFrame, extra_columns=()) -> DataFrame:
    """Reachable tower rows collapsed to distinct values with a multiplicity.

    Counting queries only need how many rows of a technology stand at a
    position with a range, so identical rows become one row with weight
    ``_w``. The aggregate is combined map-side, so a tower copied millions
    of times ships one row per task and enters the grid join once.
    """
    keys = ["radio", "lat", "lon", "range", *extra_columns]
    return reachable_towers(towers).groupBy(*keys).agg(F.count(F.lit(1)).alias("_w"))


def _chord_and_level(radius_m: float):
    """Padded chord of a tower's reach and its grid level, from ``range``."""
    angle = F.least(F.col("range").cast("double") / F.lit(radius_m), F.lit(math.pi))
    chord = F.lit(2.0) * F.sin(angle / 2) + F.lit(CHORD_PAD)
    # The padded chord of a reach near half the circumference can exceed 2;
    # level MAX_LEVEL (edge 4) still spans every such box in two cells per axis.
    level = F.least(F.greatest(F.ceil(F.log2(chord * 2)).cast("int"), F.lit(MIN_LEVEL)), F.lit(MAX_LEVEL))
    return chord, level


def tower_levels(towers: DataFrame, radius_m: float = EARTH_RADIUS_M) -> DataFrame:
    """The distinct grid levels used by reachable towers (at most 17 rows)."""
    return reachable_towers(towers).select(_chord_and_level(radius_m)[1].alias("_level")).distinct()


def _cell_span(axis: str):
    """All cell indices along one axis touched by [axis - c, axis + c]."""
    edge = F.pow(F.lit(2.0), F.col("_level"))
    lo = F.floor((F.col(axis) - F.col("_c")) / edge)
    hi = F.floor((F.col(axis) + F.col("_c")) / edge)
    return F.sequence(lo, hi)


def _in_reach():
    """Whether a cell may hold a position within the chord of its tower: it touches the ball around the tower, and the unit sphere."""
    edge, away, least, most = F.pow(F.lit(2.0), F.col("_level")), F.lit(0.0), F.lit(0.0), F.lit(0.0)
    for axis in ("x", "y", "z"):
        low, high, at = F.col(f"_i{axis}") * edge, (F.col(f"_i{axis}") + 1) * edge, F.col(f"_{axis}")
        away += F.pow(F.greatest(low - at, at - high, F.lit(0.0)), F.lit(2.0))
        least += F.pow(F.greatest(low, -high, F.lit(0.0)), F.lit(2.0))
        most += F.pow(F.greatest(-low, high), F.lit(2.0))
    # The margins cover rounding.
    return (F.sqrt(away) <= F.col("_c") * (1 + 1e-9) + CHORD_PAD) & (least <= 1 + 1e-9) & (most >= 1 - 1e-9)


def tower_cells(towers: DataFrame, radius_m: float = EARTH_RADIUS_M, columns=None) -> DataFrame:
    """Each reachable tower once per grid cell in which it may reach a position (1 to 8).

    Keeps ``columns`` (default: all) plus lat, lon, range and the cell key.
    """
    cols = list(columns) if columns is not None else [c for c in towers.columns if c not in ("lat", "lon", "range")]
    x, y, z = unit_vector("lat", "lon")
    chord, level = _chord_and_level(radius_m)
    keep = [*cols, "lat", "lon", "range"]
    t = reachable_towers(towers).select(
        *keep, x.alias("_x"), y.alias("_y"), z.alias("_z"), chord.alias("_c"), level.alias("_level")
    )
    for axis in ("_x", "_y", "_z"):
        t = t.select("*", F.explode(_cell_span(axis)).alias(f"_i{axis[1:]}"))
    return t.where(_in_reach()).select(*keep, *CELL_KEY)


def position_cells(positions: DataFrame, levels: DataFrame, columns) -> DataFrame:
    """Each position once per grid level in ``levels``, in the cell holding it.

    Keeps ``columns`` and the coordinates as ``_plat``/``_plon``. ``levels``
    holds at most MAX_LEVEL - MIN_LEVEL + 1 rows, so the semi join that
    keeps only the levels in use is broadcast with a fixed bound.
    """
    x, y, z = unit_vector("lat", "lon")
    ok = finite(F.col("lat")) & finite(F.col("lon"))
    p = positions.where(ok).select(
        *columns,
        F.col("lat").alias("_plat"),
        F.col("lon").alias("_plon"),
        x.alias("_x"),
        y.alias("_y"),
        z.alias("_z"),
        F.explode(F.sequence(F.lit(MIN_LEVEL), F.lit(MAX_LEVEL))).alias("_level"),
    )
    p = p.join(F.broadcast(levels), "_level", "left_semi")
    edge = F.pow(F.lit(2.0), F.col("_level"))
    return p.select(
        *columns,
        "_plat",
        "_plon",
        "_level",
        F.floor(F.col("_x") / edge).alias("_ix"),
        F.floor(F.col("_y") / edge).alias("_iy"),
        F.floor(F.col("_z") / edge).alias("_iz"),
    )


CELL_KEY = ["_level", "_ix", "_iy", "_iz"]

# A dense cell is cut into blocks of about so many positions and so many towers,
# which one task joins in seconds. Each row is repeated for all parts of the other
# side. These are limited, so that no cell shuffles more than so many times its rows.
BLOCK_ROWS = 16384
MAX_PARTS = 32

# Up to so many dense cells are sent to all tasks; more are joined like any table.
MAX_SENT_CELLS = 100_000

# If positions times towers are fewer than this, one task could join them all,
# and cells need not be counted. A row takes at least ROW_BYTES in a file.
FEW_PAIRS = 1 << 36
ROW_BYTES = 24


def _most_rows(table: DataFrame) -> int:
    """An upper estimate of a table's rows, from the sizes of the files that it comes from."""
    leaves = table._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(int(leaves.apply(n).stats().sizeInBytes()) for n in range(leaves.length())) // ROW_BYTES


def many_pairs(positions: DataFrame, towers: DataFrame) -> bool:
    """Whether so many pairs might meet in one cell that one task should not join them."""
    return _most_rows(positions) * _most_rows(towers) >= FEW_PAIRS


def dense_cells(position_cells: DataFrame, tower_cells: DataFrame, block_rows: int = BLOCK_ROWS, key=CELL_KEY) -> DataFrame:
    """Cells where more pairs meet than in one block, with the number of parts to cut each side into."""
    p = position_cells.groupBy(*key).agg(F.count(F.lit(1)).alias("_np"))
    t = tower_cells.groupBy(*key).agg(F.count(F.lit(1)).alias("_nt"))
    dense = p.join(t, key).where(F.col("_np") * F.col("_nt") > block_rows**2)
    return dense.select(*key, *(F.least(F.ceil(F.col(n) / block_rows), F.lit(MAX_PARTS)).cast("int").alias(parts) for n, parts in (("_np", "_pparts"), ("_nt", "_tparts"))))


def _in_blocks(rows: DataFrame, dense: DataFrame, own: str, other: str) -> DataFrame:
    """Rows dealt to the ``own`` parts of their cell and repeated for each of the ``other`` side's parts."""
    one = F.lit(1)
    return rows.join(dense, [c for c in dense.columns if c not in (own, other)], "left").select(
        *rows.columns,
        F.pmod(F.xxhash64(*rows.columns), F.coalesce(own, one)).cast("int").alias(own),
        F.explode(F.sequence(F.lit(0), F.coalesce(other, one) - 1)).alias(other),
    )


def join_cells(position_cells: DataFrame, tower_cells: DataFrame, block_rows: int | None = None, key=CELL_KEY) -> DataFrame:
    """Positions and towers that meet in a cell (``key``); dense cells are shared by many tasks."""
    spark = position_cells.sparkSession
    dense = dense_cells(position_cells, tower_cells, block_rows or BLOCK_ROWS, key)
    found = dense.limit(MAX_SENT_CELLS + 1).collect()
    if not found:
        return position_cells.join(tower_cells.hint("merge"), key)
    if len(found) <= MAX_SENT_CELLS:
        dense = F.broadcast(spark.createDataFrame(found, dense.schema))
    else:
        path = files.fresh_dir(spark, "dense-cells")
        dense.write.parquet(path)
        dense = spark.read.schema(dense.schema).parquet(path)
    parts = ["_pparts", "_tparts"]
    return _in_blocks(position_cells, dense, *parts).join(_in_blocks(tower_cells, dense, *reversed(parts)).hint("merge"), [*key, *parts]).drop(*parts)


def _same_latitudes(radius_m: float):
    """False only for pairs too far apart in latitude to reach each other, which is quicker to tell than their distance."""
    apart = F.abs(F.col("_plat") - F.col("lat")) <= F.col("range") * F.lit(math.degrees(1 / radius_m) * (1 + 1e-9)) + 1e-9
    # The distance is at least that along the meridian only between the poles.
    return apart | (F.abs("_plat") > 90) | (F.abs("lat") > 90)


def coverage_pairs(
    positions: DataFrame,
    towers: DataFrame,
    radius_m: float = EARTH_RADIUS_M,
    position_columns=("probe_id",),
    tower_columns=("identifier", "radio"),
    cells: DataFrame | None = None,
    same_columns=(),
    in_blocks: bool | None = None,
) -> DataFrame:
    """Every (position, tower) pair with range > distance, with ``distance_m``.

    Both may have ``same_columns``, in which the rows of a pair must agree.
    ``in_blocks`` says whether to look for dense cells and cut them into blocks;
    by default the sizes of the inputs' files decide.

    ``positions`` need ``lat``/``lon`` (doubles) and ``position_columns``;
    ``towers`` need ``lat``, ``lon``, ``range`` and ``tower_columns``. Only
    the named columns travel through the shuffle. Output columns: the
    position columns, ``_plat``, ``_plon``, the tower columns, ``range`` and
    ``distance_m``. ``cells``, when given, is ``tower_cells(towers, radius_m,
    tower_columns)`` computed once and stored, for repeated lookups against
    the same snapshot; few positions at a time then need no blocks.
    """
    if cells is None:
        tw = tower_cells(towers, radius_m, [*tower_columns, *same_columns])
        levels = tower_levels(towers, radius_m)
    else:
        tw = cells
        levels = cells.select("_level").distinct()
    pc = position_cells(positions, levels, [*position_columns, *same_columns])
    key = [*CELL_KEY, *same_columns]
    d = haversine_m("_plat", "_plon", "lat", "lon", radius_m)
    if in_blocks is None:
        in_blocks = cells is None and many_pairs(positions, towers)
    joined = join_cells(pc, tw, key=key) if in_blocks else pc.join(tw if cells is not None else tw.hint("merge"), key)
    near = joined.where(_same_latitudes(radius_m) & (F.col("range") > d))
    return near.select(*position_columns, "_plat", "_plon", *tower_columns, "range", d.alias("distance_m"))


def coverage_join(probes: DataFrame, snapshot: DataFrame, radius_m: float = EARTH_RADIUS_M) -> DataFrame:
    """(probe_id, identifier, radio, distance_m) for every pair in reach."""
    pairs = coverage_pairs(probes, snapshot, radius_m)
    return pairs.select("probe_id", "identifier", "radio", "distance_m")


def coverage_summary(
    positions: DataFrame,
    snapshot: DataFrame,
    radius_m: float = EARTH_RADIUS_M,
    extra_columns=(),
    cells: DataFrame | None = None,
    in_blocks: bool | None = None,
) -> DataFrame:
    """One row per position: probe_id, lat, lon, gsm, umts, lte, nr counts.

    Work is done per distinct spot, not per request: positions collapse to
    distinct (lat, lon) (combined map-side, so a position sent by a third of
    all clients is one row), identical tower rows collapse to weighted rows
    (see ``weighted_towers``), the grid join runs on those, and the counts
    per spot join back to every request at that spot. Spots with no tower
    in reach get zeros through a union into the same aggregate, not an
    outer join. ``extra_columns`` of the positions are carried through.
    ``cells`` are precomputed tower cells with ``radio`` and, if weighted,
    ``_w``. ``in_blocks`` is that of ``coverage_pairs``.
    """
    extra = list(extra_columns)
    if cells is None:
        towers, tower_cols = weighted_towers(snapshot), ("radio", "_w")
    else:
        towers, tower_cols = snapshot, tuple(c for c in ("radio", "_w") if c in cells.columns)
    spots = positions.select("lat", "lon").distinct()
    pairs = coverage_pairs(spots, towers, radius_m, position_columns=(), tower_columns=tower_cols, cells=cells, in_blocks=in_blocks)
    weight = F.col("_w") if "_w" in tower_cols else F.lit(1)
    pairs = pairs.select("_plat", "_plon", "radio", weight.cast("bigint").alias("_w"))
    base = spots.select(
        F.col("lat").alias("_plat"),
        F.col("lon").alias("_plon"),
        F.lit(None).cast("string").alias("radio"),
        F.lit(0).cast("bigint").alias("_w"),
    )
    counts = [
        F.sum(F.when(F.col("radio") == t, F.col("_w")).otherwise(F.lit(0))).cast("bigint").alias(t.lower())
        for t in TECHNOLOGIES
    ]
    per_spot = base.unionByName(pairs).groupBy("_plat", "_plon").agg(*counts)
    out = positions.join(per_spot, (positions["lat"] == per_spot["_plat"]) & (positions["lon"] == per_spot["_plon"]))
    return out.select("probe_id", "lat", "lon", *[t.lower() for t in TECHNOLOGIES], *extra)


def reachable_count(summary: DataFrame) -> DataFrame:
    """Long form of a coverage summary: (probe_id, radio, reachable)."""
    pairs = ", ".join(f"'{t}', {t.lower()}" for t in TECHNOLOGIES)
    return summary.selectExpr("probe_id", f"stack({len(TECHNOLOGIES)}, {pairs}) as (radio, reachable)")


def uncovered(summary: DataFrame) -> DataFrame:
    """Positions with no tower of any technology in reach."""
    none = F.lit(True)
    for t in TECHNOLOGIES:
        none = none & (F.col(t.lower()) == 0)
    return summary.where(none).select("probe_id", "lat", "lon")


def coverage_rates(summary: DataFrame) -> DataFrame:
    """Per technology: valid positions, positions covered, share covered."""
    aggs = [F.count(F.lit(1)).alias("probes")]
    aggs += [F.count(F.when(F.col(t.lower()) > 0, F.lit(1))).alias(f"c_{t}") for t in TECHNOLOGIES]
    totals = summary.agg(*aggs)
    pairs = ", ".join(f"'{t}', c_{t}" for t in TECHNOLOGIES)
    long = totals.selectExpr("probes", f"stack({len(TECHNOLOGIES)}, {pairs}) as (radio, covered)")
    return long.select(
        "radio",
        F.col("probes").cast("bigint").alias("probes"),
        F.col("covered").cast("bigint").alias("covered"),
        F.when(F.col("probes") > 0, F.col("covered") / F.col("probes")).alias("share"),
    )


def gap_cells(summary: DataFrame, cell_degrees: float = 1.0) -> DataFrame:
    """Uncovered positions counted per latitude/longitude cell.

    Longitudes are wrapped into [-180, 180) first, so 360.5 and 0.5 share a
    cell. Output: (cell_lat, cell_lon) of the cell's south-west corner in
    degrees, and probes = the number of uncovered positions in it.
    """
    lon = F.pmod(F.col("lon") + 180.0, F.lit(360.0)) - 180.0
    size = F.lit(float(cell_degrees))
    cells = uncovered(summary).select(
        (F.floor(F.col("lat") / size) * size).alias("cell_lat"),
        (F.floor(lon / size) * size).alias("cell_lon"),
    )
    return cells.groupBy("cell_lat", "cell_lon").agg(F.count(F.lit(1)).alias("probes"))


def lookups_per_day(probes: DataFrame) -> DataFrame:
    """Per day of ``requested_at``: lookups received, valid and rejected."""
    ok = parse_coordinate("lat").isNotNull() & parse_coordinate("lon").isNotNull()
    g = probes.groupBy(F.to_date("requested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(ok, F.lit(1))).alias("valid"),
        F.count(F.when(~ok, F.lit(1))).alias("rejected"),
    )
    return g


def coverage_changes(
    positions: DataFrame,
    before: DataFrame,
    removed: DataFrame,
    added: DataFrame,
    radius_m: float = EARTH_RADIUS_M,
) -> DataFrame:
    """(probe_id, radio, before, after) where a merge changed a position's count.

    ``removed`` and ``added`` are the rows that the merge takes out of the
    snapshot ``before`` and puts in (``operators.merge.merge_difference``).
    Work follows the size of the change, and distinct spots, not requests:

    1. Each distinct reachable (radio, lat, lon, range) gets a weight, its
       rows added minus its rows removed. Rows put back as they were drop out.
    2. All spots are joined with the weighted towers; a spot and technology
       whose weights do not sum to zero changed.
    3. Only those spots are joined with the whole ``before`` snapshot to get
       their previous counts; ``after`` is previous plus the change.
    """
    cols = ["radio", "lat", "lon", "range"]
    tagged = reachable_towers(removed).select(*cols, F.lit(-1).alias("_w")).unionByName(
        reachable_towers(added).select(*cols, F.lit(1).alias("_w"))
    )
    delta = files.stored(tagged.groupBy(*cols).agg(F.sum("_w").alias("_w")).where(F.col("_w") != 0), "changed-towers")
    spots = positions.select("lat", "lon").distinct()
    # The rows that a merge changes and the spots that they touch are parts of these tables.
    weighted = {"position_columns": (), "tower_columns": ("radio", "_w"), "in_blocks": many_pairs(positions, before)}
    change = (
        coverage_pairs(spots, delta, radius_m, **weighted)
        .groupBy("_plat", "_plon", "radio")
        .agg(F.sum("_w").alias("_d"))
        .where((F.col("_d") != 0) & F.col("radio").isin(*TECHNOLOGIES))
    )
    # Used several times below, without running the join with the differing towers again.
    change = files.stored(change, "changed-counts")
    affected = change.select(F.col("_plat").alias("lat"), F.col("_plon").alias("lon")).distinct()
    prior = (
        coverage_pairs(affected, weighted_towers(before), radius_m, **weighted)
        .groupBy("_plat", "_plon", "radio")
        .agg(F.sum("_w").alias("_n"))
    )
    per_spot = change.join(prior, ["_plat", "_plon", "radio"], "left")
    was = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    out = positions.join(per_spot, (positions["lat"] == per_spot["_plat"]) & (positions["lon"] == per_spot["_plon"]))
    return out.select("probe_id", "radio", was.alias("before"), (was + F.col("_d")).cast("bigint").alias("after"))


# Versions are sorted by how long they were valid, into periods of so many days.
# One that is valid from the start or still current is in the only period without end.
PERIOD_DAYS = (8, 128, 2048)
ENDLESS = "endless"


def _period(days: int, day):
    return F.concat(F.lit(f"{days}:"), F.floor(F.unix_date(day) / days).cast("string"))


def version_periods(history: DataFrame) -> DataFrame:
    """Tower versions once for each ``_period`` that they touch: one or two, of a length that fits theirs.

    A day lies in one period of each length, so that it meets the versions of
    its time and hardly any others of a tower: its first and its current one.
    """
    length = F.date_diff("valid_to", "valid_from")
    last = F.date_sub("valid_to", 1)
    periods = F.when(length.isNull(), F.array(F.lit(ENDLESS)))
    for days in PERIOD_DAYS:
        periods = periods.when(length <= days, F.array_distinct(F.array(_period(days, F.col("valid_from")), _period(days, last))))
    return history.select("*", F.explode(periods.otherwise(F.array(F.lit(ENDLESS)))).alias("_period"))


def coverage_as_of(positions: DataFrame, history: DataFrame, radius_m: float = EARTH_RADIUS_M) -> DataFrame:
    """Coverage of each position against the snapshot version of its ``as_of`` day.

    ``positions`` have probe_id, lat, lon, as_of (date) and requested_at;
    ``history`` comes from ``operators.history.tower_history``. Requests
    collapse to distinct (lat, lon, as_of) spots and tower versions to
    weighted distinct rows; the grid join runs over versions of the spot's time
    and keeps the pairs whose version is valid on its day: an as-of join
    expressed as an equi-join on grid cells and periods plus an interval
    condition. Candidates do not grow with the days of history.
    """
    versions = version_periods(files.stored(weighted_towers(history, ("valid_from", "valid_to")), "versions"))
    spots = positions.select("lat", "lon", "as_of").distinct()
    periods = F.array(F.lit(ENDLESS), *(_period(days, F.col("as_of")) for days in PERIOD_DAYS))
    pairs = coverage_pairs(
        spots.select("*", F.explode(periods).alias("_period")),
        versions,
        radius_m,
        position_columns=("as_of",),
        tower_columns=("radio", "valid_from", "valid_to", "_w"),
        same_columns=("_period",),
    )
    d = F.col("as_of")
    valid = (F.col("valid_from").isNull() | (F.col("valid_from") <= d)) & (
        F.col("valid_to").isNull() | (d < F.col("valid_to"))
    )
    pairs = pairs.where(valid).select("_plat", "_plon", "as_of", "radio", "_w")
    base = spots.select(
        F.col("lat").alias("_plat"),
        F.col("lon").alias("_plon"),
        "as_of",
        F.lit(None).cast("string").alias("radio"),
        F.lit(0).cast("bigint").alias("_w"),
    )
    counts = [
        F.sum(F.when(F.col("radio") == t, F.col("_w")).otherwise(F.lit(0))).cast("bigint").alias(t.lower())
        for t in TECHNOLOGIES
    ]
    per_spot = base.unionByName(pairs).groupBy("_plat", "_plon", "as_of").agg(*counts).withColumnRenamed("as_of", "_d")
    cond = (
        (positions["lat"] == per_spot["_plat"])
        & (positions["lon"] == per_spot["_plon"])
        & (positions["as_of"] == per_spot["_d"])
    )
    out = positions.join(per_spot, cond)
    return out.select("probe_id", "requested_at", "as_of", "lat", "lon", *[t.lower() for t in TECHNOLOGIES])


