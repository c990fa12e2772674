"""Report jobs over a data folder: feed monitoring, merge audits, key checks."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from towerreach.operators import coverage as cov
from towerreach.operators import merge as mg
from towerreach.operators import reports as rp
from towerreach.operators.changes import calendar_days, day_files, missing_days, pending_days
from towerreach.operators.towers import tower_counts
from towerreach.plans import tables
from towerreach.plans.snapshots import merged_snapshot, stored_merge


def _keyed_diffs(spark, data_dir) -> DataFrame:
    return mg.keyed_changes(tables.diffs(spark, data_dir))


def _keyed_manifest_changes(spark, data_dir) -> DataFrame:
    return mg.keyed_changes(tables.manifest_changes(spark, data_dir))


# ---------------------------------------------------------------- export


def technology_filter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.technology_filter_report(tables.export(spark, data_dir))


def unreachable_towers(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.unreachable(tables.initial_snapshot(spark, data_dir))


def duplicate_snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.duplicate_rows(tables.initial_snapshot(spark, data_dir))


def snapshot_tower_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tower_counts(tables.initial_snapshot(spark, data_dir))


def hash32_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.hash32_collisions(tables.export(spark, data_dir))


def approx_range_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.range_quantiles(tables.initial_snapshot(spark, data_dir))


# ---------------------------------------------------------------- change feed


def diff_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return day_files(tables.manifest(spark, data_dir))


def tower_changes_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.changes_per_file(_keyed_diffs(spark, data_dir))


def approx_changed_towers_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.approx_changes_per_file(_keyed_diffs(spark, data_dir))


def late_change_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.late_rows_per_file(tables.diffs(spark, data_dir))


def pending_diffs(
    spark: SparkSession, data_dir: str, mark: dt.date = dt.date(2024, 3, 15), as_of: dt.date = dt.date(2024, 4, 20)
) -> DataFrame:
    return pending_days(spark, tables.diffs(spark, data_dir), mark, as_of)


def missing_diff_days(
    spark: SparkSession, data_dir: str, mark: dt.date = dt.date(2024, 2, 20), as_of: dt.date = dt.date(2024, 4, 20)
) -> DataFrame:
    return missing_days(calendar_days(spark, mark, as_of), tables.diffs(spark, data_dir))


# ---------------------------------------------------------------- merge audits


def tie_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.tied_changes(_keyed_manifest_changes(spark, data_dir))


def ignored_diff_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.ignored_rows(_keyed_manifest_changes(spark, data_dir))


def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    keyed_export = mg.keyed_changes(tables.export(spark, data_dir))
    return rp.stale_overwrites(keyed_export, _keyed_manifest_changes(spark, data_dir))


def new_towers_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.new_towers_per_day(
        tables.initial_snapshot(spark, data_dir),
        _keyed_manifest_changes(spark, data_dir),
        tables.manifest(spark, data_dir),
    )


def merge_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    previous = tables.initial_snapshot(spark, data_dir)
    return rp.merge_statistics(previous, *mg.merge_difference(previous, tables.manifest_changes(spark, data_dir)))


def snapshot_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    previous = tables.initial_snapshot(spark, data_dir)
    return rp.snapshot_delta(*mg.merge_difference(previous, tables.manifest_changes(spark, data_dir)))


def key_mode_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["radio", "lat", "lon", "range"]
    return rp.bag_difference(
        merged_snapshot(spark, data_dir, "md5"),
        merged_snapshot(spark, data_dir, "hash32"),
        cols,
        "md5_only",
        "hash32_only",
    )


# ---------------------------------------------------------------- coverage audits


def coverage_change_after_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """(probe_id, radio, before, after) where the merge changed the count."""
    pos = cov.valid_positions(tables.probes(spark, data_dir)).select("probe_id", "lat", "lon")
    previous = tables.initial_snapshot(spark, data_dir)
    return cov.coverage_changes(pos, previous, *mg.merge_difference(previous, tables.manifest_changes(spark, data_dir)))


def lookup_position(
    spark: SparkSession, data_dir: str, lat_text: str = " -17.2 ", lon_text: str = "179.99"
) -> DataFrame:
    """Counts per technology in reach of one position given as text.

    The merged snapshot is stored first; the lookup then reads the part of it
    around the position.
    """
    return cov.position_counts(stored_merge(spark, data_dir), lat_text, lon_text)


# Reference SQL (DuckDB) for the reports.

TECHNOLOGY_FILTER_REPORT_SQL = f"""
SELECT radio, count(*) AS rows, coalesce(radio IN {tables.TECHNOLOGY_LIST_SQL}, false) AS kept
FROM tower_export GROUP BY radio
"""

UNREACHABLE_TOWERS_SQL = f"""
SELECT * FROM ({tables.SNAPSHOT_SQL}) WHERE lat IS NULL OR lon IS NULL OR range IS NULL OR range <= 0
"""

DUPLICATE_SNAPSHOT_ROWS_SQL = f"""
SELECT identifier, max(radio) AS radio, count(*) AS rows, count(DISTINCT (lat, lon, range)) AS distinct_rows
FROM ({tables.SNAPSHOT_SQL}) GROUP BY identifier HAVING count(*) >= 2
"""

SNAPSHOT_TOWER_COUNTS_SQL = f"""
SELECT radio, count(*) AS rows, count(DISTINCT identifier) AS towers FROM ({tables.SNAPSHOT_SQL}) GROUP BY radio
"""

DIFF_FILE_NAMES_SQL = "SELECT date, strftime(date, '%Y-%m-%d') || '.csv' AS file_name FROM diff_manifest"

_KEYED_DIFFS_SQL = f"SELECT *, {tables.IDENTIFIER_SQL} AS identifier FROM tower_diffs"

TOWER_CHANGES_PER_DAY_SQL = f"""
SELECT cast(substr(file_name, 1, 10) AS DATE) AS day, count(*) AS rows, count(DISTINCT identifier) AS towers,
       count(*) FILTER (WHERE updated IS NULL) AS null_updated
FROM ({_KEYED_DIFFS_SQL}) GROUP BY file_name
"""

LATE_CHANGE_ROWS_SQL = """
SELECT cast(substr(file_name, 1, 10) AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE updated < epoch(cast(substr(file_name, 1, 10) AS DATE) - INTERVAL 1 DAY)) AS late_rows
FROM tower_diffs GROUP BY file_name
"""

PENDING_DIFFS_SQL = """
SELECT cast(g.d AS DATE) AS date, strftime(g.d, '%Y-%m-%d') || '.csv' AS file_name,
       strftime(g.d, '%Y-%m-%d') || '.csv' IN (SELECT file_name FROM tower_diffs) AS present
FROM generate_series(DATE '2024-03-16', DATE '2024-04-20', INTERVAL 1 DAY) g(d)
"""

MISSING_DIFF_DAYS_SQL = """
SELECT cast(g.d AS DATE) AS date
FROM generate_series(DATE '2024-02-21', DATE '2024-04-20', INTERVAL 1 DAY) g(d)
WHERE strftime(g.d, '%Y-%m-%d') || '.csv' NOT IN (SELECT file_name FROM tower_diffs)
"""

TIE_CHANGES_SQL = f"""
SELECT identifier, max(radio) AS radio, max(updated) AS last_updated, count(*) AS tied_rows,
       count(DISTINCT (lat, lon, range)) AS distinct_rows
FROM ({tables.LATEST_CHANGES_SQL}) WHERE radio IN {tables.TECHNOLOGY_LIST_SQL}
GROUP BY identifier HAVING count(*) >= 2
"""

IGNORED_DIFF_ROWS_SQL = f"""
SELECT * FROM (
  SELECT c.identifier, c.file_name, c.radio, c.updated,
    CASE WHEN c.radio IS NULL OR c.radio NOT IN {tables.TECHNOLOGY_LIST_SQL} THEN 'technology'
         WHEN c.updated IS NULL THEN 'null_updated'
         WHEN c.updated < x.lu THEN 'superseded' END AS reason
  FROM ({tables.MANIFEST_CHANGES_SQL}) c
  JOIN (SELECT identifier, max(updated) AS lu FROM ({tables.MANIFEST_CHANGES_SQL}) GROUP BY identifier) x
    ON c.identifier = x.identifier
) WHERE reason IS NOT NULL
"""

STALE_OVERWRITES_SQL = f"""
SELECT c.identifier, c.radio, c.change_updated, e.export_updated FROM
  (SELECT identifier, max(radio) AS radio, max(updated) AS change_updated FROM ({tables.LATEST_CHANGES_SQL})
   GROUP BY identifier) c
JOIN (SELECT {tables.IDENTIFIER_SQL} AS identifier, max(updated) AS export_updated FROM tower_export
      WHERE radio IN {tables.TECHNOLOGY_LIST_SQL} GROUP BY 1) e ON c.identifier = e.identifier
WHERE c.change_updated < e.export_updated
"""

NEW_TOWERS_PER_DAY_SQL = f"""
WITH first_seen AS (
  SELECT identifier, min(diff_date) AS day FROM ({tables.MANIFEST_CHANGES_SQL})
  WHERE updated IS NOT NULL AND radio IN {tables.TECHNOLOGY_LIST_SQL} GROUP BY identifier),
new AS (SELECT * FROM first_seen WHERE identifier NOT IN (SELECT identifier FROM ({tables.SNAPSHOT_SQL})))
SELECT m.date AS day, cast(count(n.identifier) AS BIGINT) AS new_towers
FROM diff_manifest m LEFT JOIN new n ON n.day = m.date GROUP BY m.date
"""

MERGE_STATISTICS_SQL = f"""
WITH p AS ({tables.SNAPSHOT_SQL}), l AS ({tables.LATEST_CHANGES_SQL}),
x AS (SELECT * FROM l WHERE radio IN {tables.TECHNOLOGY_LIST_SQL}), m AS ({tables.MERGED_SQL})
SELECT (SELECT count(*) FROM p) AS previous_rows,
       (SELECT count(*) FROM p WHERE identifier NOT IN (SELECT identifier FROM l)) AS unchanged_rows,
       (SELECT count(*) FROM p WHERE identifier IN (SELECT identifier FROM l)) AS replaced_rows,
       (SELECT count(*) FROM x) AS change_rows,
       (SELECT count(DISTINCT identifier) FROM x WHERE identifier NOT IN (SELECT identifier FROM p)) AS new_identifiers,
       (SELECT count(*) FROM m) AS merged_rows
"""

SNAPSHOT_DELTA_SQL = f"""
WITH b AS (SELECT identifier, radio, lat, lon, range, count(*) AS c FROM ({tables.SNAPSHOT_SQL}) GROUP BY ALL),
a AS (SELECT identifier, radio, lat, lon, range, count(*) AS c FROM ({tables.MERGED_SQL}) GROUP BY ALL),
j AS (
  SELECT coalesce(b.identifier, a.identifier) AS identifier, coalesce(b.c, 0) AS cb, coalesce(a.c, 0) AS ca
  FROM b FULL OUTER JOIN a ON b.identifier = a.identifier AND b.radio IS NOT DISTINCT FROM a.radio
    AND b.lat IS NOT DISTINCT FROM a.lat AND b.lon IS NOT DISTINCT FROM a.lon AND b.range IS NOT DISTINCT FROM a.range)
SELECT identifier,
  CASE WHEN sum(cb) = 0 THEN 'added' WHEN sum(ca) = 0 THEN 'removed' ELSE 'changed' END AS status,
  cast(sum(cb) AS BIGINT) AS rows_before, cast(sum(ca) AS BIGINT) AS rows_after
FROM j GROUP BY identifier HAVING max(CASE WHEN cb <> ca THEN 1 ELSE 0 END) = 1
"""

COVERAGE_CHANGE_AFTER_MERGE_SQL = f"""
WITH b AS ({tables.summary_sql(tables.SNAPSHOT_SQL)}), a AS ({tables.summary_sql(tables.MERGED_SQL)}),
lb AS (SELECT probe_id, r, v FROM b, LATERAL (VALUES ('GSM', gsm), ('UMTS', umts), ('LTE', lte), ('NR', nr)) t(r, v)),
la AS (SELECT probe_id, r, v FROM a, LATERAL (VALUES ('GSM', gsm), ('UMTS', umts), ('LTE', lte), ('NR', nr)) t(r, v))
SELECT lb.probe_id, lb.r AS radio, lb.v AS before, la.v AS after
FROM lb JOIN la ON lb.probe_id = la.probe_id AND lb.r = la.r WHERE lb.v <> la.v
"""

LOOKUP_POSITION_SQL = f"""
SELECT CAST(-17.2 AS DOUBLE) AS lat, CAST(179.99 AS DOUBLE) AS lon,
  cast(count(CASE WHEN radio = 'GSM' THEN 1 END) AS BIGINT) AS gsm,
  cast(count(CASE WHEN radio = 'UMTS' THEN 1 END) AS BIGINT) AS umts,
  cast(count(CASE WHEN radio = 'LTE' THEN 1 END) AS BIGINT) AS lte,
  cast(count(CASE WHEN radio = 'NR' THEN 1 END) AS BIGINT) AS nr
FROM ({tables.MERGED_SQL}) WHERE range > {tables.distance_sql('-17.2', '179.99', 'lat', 'lon')}
"""
