"""Snapshot jobs over a data folder: load, merge, refresh, export, history."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerreach.operators import history, merge as mg
from towerreach.operators.changes import changes_of_days
from towerreach.operators.towers import preview, row_count, with_identifier
from towerreach.operators.towers import technology_filter as keep_technologies
from towerreach.plans import jobs, tables
from towerreach.sources import files
from towerreach.sources.jdbc import read_jdbc
from towerreach.sources.snapshot import TABLE_NAME, SnapshotStore, read_technology
from towerreach.schemas import SNAPSHOT_COLUMNS

def _seeded_store(spark: SparkSession, data_dir: str, key_mode: str = "md5") -> tuple[SnapshotStore, str]:
    """A fresh store holding the initial snapshot as of the export day."""
    store = SnapshotStore(spark, files.fresh_dir(spark, "snapshots"), key_mode)
    res = jobs.initial_load(store, tables.export(spark, data_dir), tables.EXPORT_DAY, table=None)
    return store, res.path


# ---------------------------------------------------------------- keys, filter


def tower_identifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export row with its md5 tower key."""
    return with_identifier(tables.export(spark, data_dir), "md5")


def tower_identifier_hash32(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export row with the legacy 32-bit tower key."""
    return with_identifier(tables.export(spark, data_dir), "hash32")


def technology_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rows of the four technologies, all columns."""
    return keep_technologies(tables.export(spark, data_dir))


# ---------------------------------------------------------------- initial load


def initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the export table of a data folder; see ``load_export``."""
    return load_export(spark, tables.export(spark, data_dir))


def load_export(spark: SparkSession, export: DataFrame, url: str | None = None, **database) -> DataFrame:
    """Loads an export: snapshot written, table registered, rows reported.

    With a JDBC ``url``, which all executors must reach, the rows are copied to
    that database; ``database`` holds more options of ``jobs.export_jdbc``.
    Returns the snapshot read back from the registered table.
    """
    store = SnapshotStore(spark, files.fresh_dir(spark, "snapshots"))
    res = jobs.initial_load(store, export, tables.EXPORT_DAY, table=TABLE_NAME)
    print(f"initial load: {res.rows} rows written to {res.path}")
    if url:
        jobs.export_jdbc(store.read(res.path), url, **database)
    return spark.table(TABLE_NAME).select(*SNAPSHOT_COLUMNS)


def initial_load_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The initial snapshot with the legacy 32-bit key."""
    return tables.initial_snapshot(spark, data_dir, "hash32")


def snapshot_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return row_count(tables.initial_snapshot(spark, data_dir))


def snapshot_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 20 snapshot rows in key order; prints the schema."""
    snap = tables.initial_snapshot(spark, data_dir)
    snap.printSchema()
    return preview(snap, 20)


def sink_partitioned_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the initial snapshot partitioned by radio and reads the table back."""
    store = SnapshotStore(spark, files.fresh_dir(spark, "snapshots"))
    store.write(tables.initial_snapshot(spark, data_dir), tables.EXPORT_DAY, table=TABLE_NAME)
    return spark.table(TABLE_NAME).select(*SNAPSHOT_COLUMNS)


def scan_technology(spark: SparkSession, data_dir: str, radio: str = "LTE") -> DataFrame:
    """lat, lon, range of one technology, read from its partition only."""
    store, path = _seeded_store(spark, data_dir)
    return read_technology(spark, path, radio)


def scan_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The initial snapshot written partitioned by radio, read back."""
    store, path = _seeded_store(spark, data_dir)
    return store.read(path)


def export_snapshot_jdbc(spark: SparkSession, data_dir: str, url: str, **database) -> DataFrame:
    """Copies the stored initial snapshot into the database at ``url`` and reads it back.

    Each technology's child table is filled from that technology's partition
    folder only.
    """
    store, path = _seeded_store(spark, data_dir)
    jobs.export_jdbc(store.read(path), url, **database)
    back = read_jdbc(spark, url, TABLE_NAME)
    return back.select(
        F.col("IDENTIFIER").cast("string").alias("identifier"),
        F.col("RADIO").cast("string").alias("radio"),
        F.col("LAT").cast("double").alias("lat"),
        F.col("LON").cast("double").alias("lon"),
        F.col("RANGE").cast("int").alias("range"),
    )


# ---------------------------------------------------------------- merge pieces


def _keyed_manifest_changes(spark, data_dir, key_mode="md5") -> DataFrame:
    return mg.keyed_changes(tables.manifest_changes(spark, data_dir), key_mode)


def last_update_per_tower(spark: SparkSession, data_dir: str) -> DataFrame:
    return mg.last_update_per_tower(_keyed_manifest_changes(spark, data_dir))


def latest_change_per_tower(spark: SparkSession, data_dir: str) -> DataFrame:
    return mg.latest_changes(_keyed_manifest_changes(spark, data_dir))


def unchanged_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = mg.latest_changes(_keyed_manifest_changes(spark, data_dir))
    return mg.unchanged_identifiers(tables.initial_snapshot(spark, data_dir), latest)


def unchanged_towers(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = mg.latest_changes(_keyed_manifest_changes(spark, data_dir))
    return mg.unchanged_rows(tables.initial_snapshot(spark, data_dir), latest)


def merged_snapshot(spark: SparkSession, data_dir: str, key_mode: str = "md5") -> DataFrame:
    """The merge as a plan, without writing (used by reports)."""
    prev = tables.initial_snapshot(spark, data_dir, key_mode)
    return mg.merge_snapshot(prev, tables.manifest_changes(spark, data_dir), key_mode)


def merge_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges the manifest's days of a data folder; see ``merge_changes``."""
    days = tables.manifest(spark, data_dir)
    return merge_changes(spark, tables.export(spark, data_dir), tables.diffs(spark, data_dir), days)


def merge_changes(
    spark: SparkSession, export: DataFrame, diffs: DataFrame, days: DataFrame, files_checked: bool = False, url: str | None = None, **database
) -> DataFrame:
    """Merges the change rows of ``days`` into the stored snapshot of an export.

    The new snapshot is written to its own folder and, with a JDBC ``url``,
    copied to that database; the rows are returned as read back from the new
    folder. Without days, it holds what the export does.
    """
    store = SnapshotStore(spark, files.fresh_dir(spark, "snapshots"))
    path = jobs.initial_load(store, export, tables.EXPORT_DAY, table=None).path
    as_of = tables.merged_day(days)
    res = jobs.merge(store, path, diffs, days, as_of, table=TABLE_NAME, files_checked=files_checked)
    snap = store.read(res.path)
    if url:
        jobs.export_jdbc(snap, url, **database)
    return snap


def merge_diffs_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merge with the legacy 32-bit key, collisions and all."""
    return merged_snapshot(spark, data_dir, "hash32")


def snapshot_as_of(spark: SparkSession, data_dir: str, day: dt.date = dt.date(2024, 4, 1)) -> DataFrame:
    """The snapshot with only the manifest days up to ``day`` merged."""
    days = tables.manifest(spark, data_dir).where(F.col("date") <= F.lit(day))
    prev = tables.initial_snapshot(spark, data_dir)
    return mg.merge_snapshot(prev, changes_of_days(tables.diffs(spark, data_dir), days))


def merge_days_sequentially(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot after merging the manifest's days one at a time, in order."""
    prev = tables.initial_snapshot(spark, data_dir)
    return history.sequential_merge(prev, tables.manifest_changes(spark, data_dir))


def tower_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every snapshot row, with the days it is valid.

    valid_from NULL: an initial row; valid_to NULL: still current. The
    snapshot after any manifest day D is ``valid_from <= D < valid_to``.
    """
    prev = tables.initial_snapshot(spark, data_dir)
    return history.tower_history(prev, tables.manifest_changes(spark, data_dir))


def daily_tower_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per technology after each day of a day-by-day merge."""
    prev = tables.initial_snapshot(spark, data_dir)
    return history.daily_counts(prev, tables.manifest_changes(spark, data_dir), tables.manifest(spark, data_dir))


# ---------------------------------------------------------------- refresh


def refresh_snapshot(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2024, 4, 14)) -> DataFrame:
    """Runs the daily refresh from the initial snapshot up to ``as_of``."""
    store, _ = _seeded_store(spark, data_dir)
    res = jobs.refresh(spark, store, as_of, diffs=tables.diffs(spark, data_dir), table=None)
    return store.read(res.path).withColumn("as_of", F.lit(res.as_of))


def stored_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest's days merged into the initial snapshot, written and read back."""
    store = SnapshotStore(spark, files.fresh_dir(spark, "snapshots"))
    days = tables.manifest(spark, data_dir)
    as_of = tables.merged_day(days)
    previous = tables.initial_snapshot(spark, data_dir)
    res = jobs.merge(store, previous, tables.diffs(spark, data_dir), days, as_of, table=None)
    return store.read(res.path)


def refresh_then_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges the pending files, writes the snapshot, then answers all lookups."""
    from towerreach.plans.coverage import _summary

    return _summary(spark, data_dir, snapshot=stored_merge(spark, data_dir))


# Reference SQL (DuckDB) for the snapshot and merge queries.

TOWER_IDENTIFIER_SQL = f"SELECT *, {tables.IDENTIFIER_SQL} AS identifier FROM tower_export"

TECHNOLOGY_FILTER_SQL = f"SELECT * FROM tower_export WHERE radio IN {tables.TECHNOLOGY_LIST_SQL}"

INITIAL_SNAPSHOT_SQL = tables.SNAPSHOT_SQL

SNAPSHOT_ROW_COUNT_SQL = f"SELECT cast(count(*) AS BIGINT) AS rows FROM ({tables.SNAPSHOT_SQL})"

SNAPSHOT_PREVIEW_SQL = f"""
SELECT * FROM ({tables.SNAPSHOT_SQL})
ORDER BY identifier NULLS FIRST, radio NULLS FIRST, lat NULLS FIRST, lon NULLS FIRST, range NULLS FIRST LIMIT 20
"""

TECHNOLOGY_PARTITION_SQL = f"SELECT lat, lon, range FROM ({tables.SNAPSHOT_SQL}) WHERE radio = 'LTE'"

LAST_UPDATE_PER_TOWER_SQL = f"""
SELECT identifier, max(updated) AS last_updated FROM ({tables.MANIFEST_CHANGES_SQL}) GROUP BY identifier
"""

LATEST_CHANGE_PER_TOWER_SQL = f"SELECT identifier, radio, lat, lon, range FROM ({tables.LATEST_CHANGES_SQL})"

UNCHANGED_IDENTIFIERS_SQL = f"""
SELECT DISTINCT identifier FROM ({tables.SNAPSHOT_SQL})
WHERE identifier NOT IN (SELECT identifier FROM ({tables.LATEST_CHANGES_SQL}))
"""

UNCHANGED_TOWERS_SQL = f"""
SELECT * FROM ({tables.SNAPSHOT_SQL}) WHERE identifier NOT IN (SELECT identifier FROM ({tables.LATEST_CHANGES_SQL}))
"""

MERGED_SNAPSHOT_SQL = tables.MERGED_SQL

SNAPSHOT_AS_OF_SQL = tables.MERGED_SQL.replace(
    "FROM tower_diffs d JOIN diff_manifest m", "FROM tower_diffs d JOIN (SELECT * FROM diff_manifest WHERE date <= DATE '2024-04-01') m"
)

REFRESHED_SNAPSHOT_SQL = f"SELECT *, DATE '2024-04-14' AS as_of FROM ({tables.MERGED_SQL})"

# Day-by-day merging: each identifier ends with the rows of the last manifest
# day on which it has a change with non-NULL updated (that day's latest).
_DAY_CHANGES_SQL = f"""
SELECT * FROM ({tables.MANIFEST_CHANGES_SQL}) WHERE updated IS NOT NULL AND radio IN {tables.TECHNOLOGY_LIST_SQL}
"""
_DAY_SURVIVORS_SQL = f"""
SELECT c.* FROM ({_DAY_CHANGES_SQL}) c
JOIN (SELECT identifier, diff_date, max(updated) AS m FROM ({_DAY_CHANGES_SQL}) GROUP BY ALL) x
  ON c.identifier = x.identifier AND c.diff_date = x.diff_date AND c.updated = x.m
"""
SEQUENTIAL_MERGE_SQL = f"""
SELECT s.* FROM ({tables.SNAPSHOT_SQL}) s WHERE s.identifier NOT IN (SELECT identifier FROM ({_DAY_CHANGES_SQL}))
UNION ALL
SELECT c.identifier, c.radio, c.lat, c.lon, c.range FROM ({_DAY_SURVIVORS_SQL}) c
JOIN (SELECT identifier, max(diff_date) AS d FROM ({_DAY_CHANGES_SQL}) GROUP BY identifier) l
  ON c.identifier = l.identifier AND c.diff_date = l.d
"""

# Rows per technology after each day: for each day D, the initial rows of
# identifiers not changed up to D, plus each changed identifier's survivors
# of its last change day up to D.
DAILY_TOWER_COUNTS_SQL = f"""
WITH days AS (SELECT date FROM diff_manifest),
surv AS (SELECT identifier, diff_date, radio, count(*) AS n FROM ({_DAY_SURVIVORS_SQL}) GROUP BY ALL),
lastd AS (SELECT d.date AS as_of, s.identifier, max(s.diff_date) AS ld FROM days d JOIN surv s ON s.diff_date <= d.date GROUP BY ALL),
changed AS (SELECT l.as_of, s.radio, sum(s.n) AS n FROM lastd l JOIN surv s ON s.identifier = l.identifier AND s.diff_date = l.ld GROUP BY ALL),
snap AS ({tables.SNAPSHOT_SQL}),
kept AS (
  SELECT d.date AS as_of, s.radio, count(*) AS n FROM days d JOIN snap s ON true
  WHERE NOT EXISTS (SELECT 1 FROM lastd l WHERE l.as_of = d.date AND l.identifier = s.identifier)
  GROUP BY ALL),
grid AS (SELECT d.date AS as_of, r.radio FROM days d, (VALUES ('GSM'), ('UMTS'), ('LTE'), ('NR')) r(radio))
SELECT g.as_of, g.radio, cast(coalesce(k.n, 0) + coalesce(c.n, 0) AS BIGINT) AS rows
FROM grid g LEFT JOIN kept k ON g.as_of = k.as_of AND g.radio = k.radio
LEFT JOIN changed c ON g.as_of = c.as_of AND g.radio = c.radio
"""

REFRESH_THEN_COVERAGE_SQL = tables.summary_sql(tables.MERGED_SQL)

TOWER_HISTORY_SQL = f"""
WITH days AS (SELECT DISTINCT identifier, diff_date FROM ({_DAY_SURVIVORS_SQL})),
spans AS (SELECT identifier, diff_date,
                 lead(diff_date) OVER (PARTITION BY identifier ORDER BY diff_date) AS valid_to FROM days),
first AS (SELECT identifier, min(diff_date) AS valid_to FROM days GROUP BY identifier)
SELECT s.identifier, s.radio, s.lat, s.lon, s.range, CAST(NULL AS DATE) AS valid_from, f.valid_to
FROM ({tables.SNAPSHOT_SQL}) s LEFT JOIN first f ON s.identifier = f.identifier
UNION ALL
SELECT v.identifier, v.radio, v.lat, v.lon, v.range, v.diff_date AS valid_from, p.valid_to
FROM ({_DAY_SURVIVORS_SQL}) v JOIN spans p ON v.identifier = p.identifier AND v.diff_date = p.diff_date
"""
