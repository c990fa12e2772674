"""Audit and monitoring reports over exports, change files and snapshots.

All are aggregates with map-side partial aggregation, so a tower or a file
holding a large share of the rows is reduced before it is shuffled. Exact
distinct counts group on (group, key) first; approximate ones use
HyperLogLog++ sketches and never materialise the distinct keys.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from towerreach.functions.files import file_name_day
from towerreach.functions.keys import _narrow_to_int, tower_identifier_hash32
from towerreach.operators.merge import last_update_per_tower, latest_change_rows
from towerreach.operators.towers import is_technology
from towerreach.schemas import KEY_FIELDS, TECHNOLOGIES


def _bag_key(*cols):
    """A struct usable in COUNT(DISTINCT ...) with NULL fields equal."""
    return F.struct(*[F.col(c) for c in cols])


def technology_filter_report(raw: DataFrame) -> DataFrame:
    """(radio, rows, kept) per raw radio value, NULL its own group."""
    return raw.groupBy("radio").agg(F.count(F.lit(1)).alias("rows")).select(
        "radio", "rows", is_technology("radio").alias("kept")
    )


def unreachable(snapshot: DataFrame) -> DataFrame:
    """Snapshot rows that can never be in reach of any position."""
    bad = F.col("lat").isNull() | F.col("lon").isNull() | F.col("range").isNull() | (F.col("range") <= 0)
    return snapshot.where(bad)


def duplicate_rows(snapshot: DataFrame) -> DataFrame:
    """Identifiers with two or more snapshot rows, and how many distinct."""
    g = snapshot.groupBy("identifier").agg(
        F.max("radio").alias("radio"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(_bag_key("lat", "lon", "range")).alias("distinct_rows"),
    )
    return g.where(F.col("rows") >= 2)


def hash32_collisions(raw: DataFrame) -> DataFrame:
    """32-bit key values shared by two or more distinct tower keys.

    Keys are compared as the legacy reader saw them: ``cell`` and ``created``
    narrowed to 32 bits (NULL when out of range).
    """
    fields = [
        (_narrow_to_int(c) if c in ("cell", "created") else F.col(c)).alias(c) for c in KEY_FIELDS
    ]
    keys = raw.where(F.col("radio").isin(*TECHNOLOGIES)).select(*fields).distinct()
    keyed = keys.select(tower_identifier_hash32().alias("identifier"))
    g = keyed.groupBy("identifier").agg(F.count(F.lit(1)).alias("towers"))
    return g.where(F.col("towers") >= 2)


def changes_per_file(keyed_diffs: DataFrame) -> DataFrame:
    """(day, rows, towers, null_updated) for every change file, exact.

    The exact distinct count is split: per (file, identifier) first, which
    the map side pre-aggregates, then per file.
    """
    per_tower = keyed_diffs.groupBy("file_name", "identifier").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("updated").isNull(), F.lit(1))).alias("nn")
    )
    g = per_tower.groupBy("file_name").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("towers"),
        F.sum("nn").cast("bigint").alias("null_updated"),
    )
    return g.select(file_name_day("file_name").alias("day"), "rows", "towers", "null_updated")


def approx_changes_per_file(keyed_diffs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """(day, towers) with towers an HyperLogLog++ estimate of distinct keys."""
    g = keyed_diffs.groupBy("file_name").agg(F.approx_count_distinct("identifier", rsd).alias("towers"))
    return g.select(file_name_day("file_name").alias("day"), F.col("towers").cast("bigint"))


def late_rows_per_file(diffs: DataFrame) -> DataFrame:
    """(day, rows, late_rows): rows updated before the day the file covers.

    The file for day D covers changes from D-1 00:00 UTC.
    """
    day = file_name_day("file_name")
    # Epoch seconds of D-1 00:00 UTC by date arithmetic, independent of the
    # session time zone.
    start = (F.datediff(day, F.lit("1970-01-01").cast("date")) - 1).cast("bigint") * 86400
    g = diffs.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("updated") < start, F.lit(1))).alias("late_rows"),
    )
    return g.select(file_name_day("file_name").alias("day"), "rows", "late_rows")


def range_quantiles(snapshot: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90, p99 of range per radio (rank error <= n / accuracy)."""
    q = F.percentile_approx("range", [0.5, 0.9, 0.99], accuracy)
    g = snapshot.groupBy("radio").agg(q.alias("q"))
    return g.select(
        "radio",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def tied_changes(keyed_changes: DataFrame) -> DataFrame:
    """Identifiers whose latest change is tied across two or more rows."""
    latest = latest_change_rows(keyed_changes).where(is_technology("radio"))
    g = latest.groupBy("identifier").agg(
        F.max("radio").alias("radio"),
        F.max("updated").alias("last_updated"),
        F.count(F.lit(1)).alias("tied_rows"),
        F.count_distinct(_bag_key("lat", "lon", "range")).alias("distinct_rows"),
    )
    return g.where(F.col("tied_rows") >= 2)


def ignored_rows(keyed_changes: DataFrame) -> DataFrame:
    """Change rows that do not reach the merged snapshot, with the reason.

    Reasons, first applying: 'technology', 'null_updated', 'superseded'. A
    row is superseded when it does not carry its identifier's latest
    ``updated``; the test is a join on (identifier, updated), so a tower
    reported over and over spreads across partitions.
    """
    latest = (
        last_update_per_tower(keyed_changes)
        .where(F.col("last_updated").isNotNull())
        .select("identifier", F.col("last_updated").alias("updated"), F.lit(True).alias("_latest"))
    )
    j = keyed_changes.join(latest, ["identifier", "updated"], "left")
    reason = (
        F.when(~is_technology("radio"), F.lit("technology"))
        .when(F.col("updated").isNull(), F.lit("null_updated"))
        .when(F.col("_latest").isNull(), F.lit("superseded"))
    )
    out = j.select("identifier", "file_name", "radio", "updated", reason.alias("reason"))
    return out.where(F.col("reason").isNotNull())


def stale_overwrites(keyed_export: DataFrame, keyed_changes: DataFrame) -> DataFrame:
    """Towers whose surviving change is older than their export row."""
    exp = (
        keyed_export.where(is_technology("radio"))
        .groupBy("identifier")
        .agg(F.max("updated").alias("export_updated"))
        .where(F.col("export_updated").isNotNull())
    )
    chg = (
        keyed_changes.groupBy("identifier")
        .agg(F.max("updated").alias("change_updated"), F.max("radio").alias("radio"))
        .where(F.col("change_updated").isNotNull())
    )
    j = chg.join(exp, "identifier")
    return j.where(F.col("change_updated") < F.col("export_updated")).select(
        "identifier", "radio", "change_updated", "export_updated"
    )


def new_towers_per_day(previous: DataFrame, keyed_changes: DataFrame, days: DataFrame) -> DataFrame:
    """(day, new_towers): identifiers first seen that day, absent before."""
    seen = (
        keyed_changes.where(F.col("updated").isNotNull() & is_technology("radio"))
        .groupBy("identifier")
        .agg(F.min("diff_date").alias("day"))
    )
    new = seen.join(previous.select("identifier"), "identifier", "left_anti")
    per_day = new.groupBy("day").agg(F.count(F.lit(1)).alias("new_towers"))
    all_days = days.select(F.col("date").alias("day")).distinct()
    out = all_days.join(per_day, "day", "left")
    return out.select("day", F.coalesce(F.col("new_towers"), F.lit(0)).cast("bigint").alias("new_towers"))


def bag_difference(left: DataFrame, right: DataFrame, cols, left_label: str, right_label: str) -> DataFrame:
    """Multiset difference both ways over ``cols`` (NULLs equal).

    One aggregate over the tagged union: the net multiplicity per value,
    then each value repeated by its surplus on the side that has more. A
    surplus is written out in blocks, so that no array grows with it.
    """
    block = 1 << 12
    tagged = left.select(*cols, F.lit(1).alias("_w")).unionByName(right.select(*cols, F.lit(-1).alias("_w")))
    net = tagged.groupBy(*cols).agg(F.sum("_w").alias("_n")).where(F.col("_n") != 0)
    side = F.when(F.col("_n") > 0, F.lit(left_label)).otherwise(F.lit(right_label))
    # First one row for each block of the blocks, then for each block, then for each copy.
    rep = net.select(side.alias("side"), *cols, F.abs("_n").alias("_left"))
    for size in (block * block, block, 1):
        starts = F.sequence(F.lit(0).cast("bigint"), F.col("_left") - 1, F.lit(size).cast("bigint"))
        rep = rep.select("side", *cols, "_left", F.explode(starts).alias("_at"))
        rep = rep.select("side", *cols, F.least(F.col("_left") - F.col("_at"), F.lit(size)).alias("_left"))
    return rep.drop("_left")


def snapshot_delta(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per identifier whose rows differ: status and row counts before/after.

    ``before`` and ``after`` are two snapshots, or just the rows that a merge
    takes out and puts in (``operators.merge.merge_difference``).

    Rows are first counted per distinct (identifier, radio, lat, lon, range)
    value with map-side partial aggregation, so a tower with many identical
    rows is collapsed before any shuffle; the per-identifier aggregate then
    sees one row per distinct value.
    """
    cols = ["identifier", "radio", "lat", "lon", "range"]
    both = before.select(*cols, F.lit(1).alias("b"), F.lit(0).alias("a")).unionByName(
        after.select(*cols, F.lit(0).alias("b"), F.lit(1).alias("a"))
    )
    per_value = both.groupBy(*cols).agg(F.sum("b").alias("b"), F.sum("a").alias("a"))
    per_id = per_value.groupBy("identifier").agg(
        F.sum("b").cast("bigint").alias("rows_before"),
        F.sum("a").cast("bigint").alias("rows_after"),
        F.max(F.when(F.col("a") != F.col("b"), 1).otherwise(0)).alias("_diff"),
    )
    status = (
        F.when(F.col("rows_before") == 0, F.lit("added"))
        .when(F.col("rows_after") == 0, F.lit("removed"))
        .otherwise(F.lit("changed"))
    )
    return per_id.where(F.col("_diff") == 1).select("identifier", status.alias("status"), "rows_before", "rows_after")


def merge_statistics(previous: DataFrame, removed: DataFrame, added: DataFrame) -> DataFrame:
    """One row of audit counts for a merge into the snapshot ``previous``.

    ``removed`` and ``added`` are the rows that the merge takes out and puts
    in (``operators.merge.merge_difference``); the other counts follow.
    """
    per_tower = (
        removed.select("identifier", F.lit(1).alias("_out"), F.lit(0).alias("_in"))
        .unionByName(added.select("identifier", F.lit(0).alias("_out"), F.lit(1).alias("_in")))
        .groupBy("identifier")
        .agg(F.sum("_out").alias("replaced"), F.sum("_in").alias("change"))
    )
    new = F.when((F.col("replaced") == 0) & (F.col("change") > 0), 1).otherwise(0)
    none = F.lit(0).cast("bigint")
    parts = per_tower.select(none.alias("previous"), "replaced", "change", new.cast("bigint").alias("new")).unionByName(
        previous.agg(F.count(F.lit(1)).alias("previous")).select(
            "previous", none.alias("replaced"), none.alias("change"), none.alias("new")
        )
    )
    totals = parts.agg(*[F.sum(c).alias(c) for c in parts.columns])
    unchanged = F.col("previous") - F.col("replaced")
    return totals.select(
        F.col("previous").alias("previous_rows"),
        unchanged.alias("unchanged_rows"),
        F.col("replaced").alias("replaced_rows"),
        F.col("change").alias("change_rows"),
        F.col("new").alias("new_identifiers"),
        (unchanged + F.col("change")).alias("merged_rows"),
    )


def range_outliers(snapshot: DataFrame, factor: float, percent: int = 99) -> DataFrame:
    """Snapshot rows whose range is over ``factor`` times their technology's percentile, with it as ``p99``.

    The percentile is exact: the smallest range that at least ``percent`` % of
    the rows with a positive range do not exceed. It follows from the number of
    rows with each range and running sums over those, not from sorted rows.
    """
    per_range = snapshot.where(F.col("range") > 0).groupBy("radio", "range").agg(F.count(F.lit(1)).alias("n"))
    upwards = Window.partitionBy("radio").orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    placed = per_range.select("radio", "range", F.sum("n").over(upwards).alias("below"), F.sum("n").over(Window.partitionBy("radio")).alias("all"))
    limits = placed.where(100 * F.col("below") >= percent * F.col("all")).groupBy("radio").agg(F.min("range").alias("p99"))
    # One row for each technology.
    found = snapshot.join(F.broadcast(limits), "radio").where(F.col("range") > factor * F.col("p99").cast("double"))
    return found.select(*snapshot.columns, "p99")


def rekeyed_towers(snapshot: DataFrame) -> DataFrame:
    """Cells that a snapshot holds under two or more identifiers, with their number and that of rows.

    ``snapshot`` rows carry ``mcc``, ``net``, ``area`` and ``cell``, which with
    ``radio`` name a cell; NULL is a value like any other. Such a cell counts
    more than once in coverage.
    """
    cell = ["radio", "mcc", "net", "area", "cell"]
    per_tower = snapshot.groupBy(*cell, "identifier").agg(F.count(F.lit(1)).alias("n"))
    return per_tower.groupBy(*cell).agg(F.count(F.lit(1)).alias("identifiers"), F.sum("n").alias("rows")).where(F.col("identifiers") > 1)


#: The finest zoom of the map, and the latitude at which the map ends.
MAX_ZOOM = 18
MAP_EDGE = 85.0511287798


def tower_map_tiles(snapshot: DataFrame) -> DataFrame:
    """(z, x, y, gsm, umts, lte, nr): towers that stand in each Web Mercator map tile, for all zooms from 0 to 18.

    Towers are counted in tiles of the finest zoom; coarser tiles add those up.
    Rows without a finite position on the map stand in no tile.
    """
    on_map = snapshot.where(F.col("lat").between(-MAP_EDGE, MAP_EDGE) & (F.abs("lon") < float("inf")))
    p, size = F.radians("lat"), float(2**MAX_ZOOM)
    x = F.floor(size * F.pmod(F.col("lon") + 180.0, F.lit(360.0)) / 360.0)
    y = F.floor(size * (1 - F.log(F.tan(p) + 1 / F.cos(p)) / math.pi) / 2)
    inside = lambda c: F.greatest(F.least(c, F.lit(2**MAX_ZOOM - 1)), F.lit(0)).cast("int")
    counts = [F.count(F.when(F.col("radio") == t, 1)).alias(t.lower()) for t in TECHNOLOGIES]
    finest = on_map.groupBy(inside(x).alias("x"), inside(y).alias("y")).agg(*counts)
    names = [t.lower() for t in TECHNOLOGIES]
    zooms = finest.select("x", "y", *names, F.explode(F.sequence(F.lit(0), F.lit(MAX_ZOOM))).alias("z"))
    tile = [F.expr(f"shiftright({a}, {MAX_ZOOM} - z)").alias(a) for a in ("x", "y")]
    return zooms.groupBy("z", *tile).agg(*(F.sum(n).alias(n) for n in names))
