"""Loading the input tables of a data folder."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerreach.operators.changes import changes_of_days
from towerreach.operators.towers import build_snapshot

# The full export was taken at the end of this day: it is the high-water mark
# of the initial snapshot built from it.
EXPORT_DAY = dt.date(2024, 3, 15)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def export(spark, data_dir) -> DataFrame:
    return table(spark, data_dir, "tower_export")


def diffs(spark, data_dir) -> DataFrame:
    return table(spark, data_dir, "tower_diffs")


def manifest(spark, data_dir) -> DataFrame:
    return table(spark, data_dir, "diff_manifest")


def probes(spark, data_dir) -> DataFrame:
    return table(spark, data_dir, "probes")


def initial_snapshot(spark, data_dir, key_mode: str = "md5") -> DataFrame:
    """The snapshot built from the full export (not written)."""
    return build_snapshot(export(spark, data_dir), key_mode)


def merged_day(days: DataFrame) -> dt.date:
    """The newest day of ``days``, or the export's if there is none to merge."""
    return days.agg(F.max("date")).first()[0] or EXPORT_DAY


def manifest_changes(spark, data_dir) -> DataFrame:
    """Change rows of the manifest's days, with ``diff_date``."""
    return changes_of_days(diffs(spark, data_dir), manifest(spark, data_dir))


# Reference SQL fragments (DuckDB dialect) over the same tables registered as
# views under their names. Queries' reference SQL is composed from these.

# md5 tower key over the eight key fields, NULL written as empty text.
IDENTIFIER_SQL = (
    "md5(concat_ws(':', coalesce(radio, ''), coalesce(cast(mcc AS VARCHAR), ''), "
    "coalesce(cast(net AS VARCHAR), ''), coalesce(cast(area AS VARCHAR), ''), "
    "coalesce(cast(cell AS VARCHAR), ''), coalesce(cast(unit AS VARCHAR), ''), "
    "coalesce(cast(changeable AS VARCHAR), ''), coalesce(cast(created AS VARCHAR), '')))"
)

TECHNOLOGY_LIST_SQL = "('GSM', 'UMTS', 'LTE', 'NR')"

# The initial snapshot.
SNAPSHOT_SQL = f"""
SELECT {IDENTIFIER_SQL} AS identifier, radio, lat, lon, range
FROM tower_export WHERE radio IN {TECHNOLOGY_LIST_SQL}
"""

# Change rows of the manifest's days, with their identifier and day.
MANIFEST_CHANGES_SQL = f"""
SELECT d.*, {IDENTIFIER_SQL} AS identifier, m.date AS diff_date
FROM tower_diffs d JOIN diff_manifest m ON d.file_name = strftime(m.date, '%Y-%m-%d') || '.csv'
"""

# Surviving change rows: the latest non-NULL updated per identifier, ties kept.
LATEST_CHANGES_SQL = f"""
SELECT c.identifier, c.radio, c.lat, c.lon, c.range, c.updated, c.file_name
FROM ({MANIFEST_CHANGES_SQL}) c
JOIN (SELECT identifier, max(updated) AS lu FROM ({MANIFEST_CHANGES_SQL}) GROUP BY identifier) x
  ON c.identifier = x.identifier AND c.updated = x.lu
"""

# The merged snapshot: unchanged rows plus surviving changes, four technologies.
MERGED_SQL = f"""
SELECT * FROM (
  SELECT s.* FROM ({SNAPSHOT_SQL}) s
  WHERE s.identifier NOT IN (SELECT identifier FROM ({LATEST_CHANGES_SQL}))
  UNION ALL
  SELECT identifier, radio, lat, lon, range FROM ({LATEST_CHANGES_SQL})
) WHERE radio IN {TECHNOLOGY_LIST_SQL}
"""

_TRIM = r"regexp_replace({c}, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')"
_NUMBER = r"'[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?'"


def _valid(c: str) -> str:
    t = _TRIM.format(c=c)
    return f"(regexp_full_match({t}, {_NUMBER}) AND isfinite(try_cast({t} AS DOUBLE)))"


# Valid lookup positions with parsed coordinates.
VALID_PROBES_SQL = f"""
SELECT probe_id, cast({_TRIM.format(c='lat')} AS DOUBLE) AS lat, cast({_TRIM.format(c='lon')} AS DOUBLE) AS lon,
       requested_at
FROM probes WHERE coalesce({_valid('lat')} AND {_valid('lon')}, false)
"""

REJECTED_PROBES_SQL = f"""
SELECT probe_id, lat, lon FROM probes WHERE NOT coalesce({_valid('lat')} AND {_valid('lon')}, false)
"""


def distance_sql(lat1: str, lon1: str, lat2: str, lon2: str, radius: float = 6378137.0) -> str:
    """Haversine distance in metres, the value under the root clamped to 0 and 1 (NULL stays NULL)."""
    a = (
        f"(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
        f"* pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))"
    )
    return f"(2 * {radius!r} * asin(sqrt(CASE WHEN {a} < 0 THEN 0.0 WHEN {a} > 1 AND NOT isnan({a}) THEN 1.0 ELSE {a} END)))"


def summary_sql(snapshot_sql: str, radius: float = 6378137.0) -> str:
    """Brute-force coverage summary of every valid probe against a snapshot."""
    d = distance_sql("p.lat", "p.lon", "t.lat", "t.lon", radius)
    return f"""
SELECT p.probe_id, p.lat, p.lon,
  cast(count(CASE WHEN t.radio = 'GSM' THEN 1 END) AS BIGINT) AS gsm,
  cast(count(CASE WHEN t.radio = 'UMTS' THEN 1 END) AS BIGINT) AS umts,
  cast(count(CASE WHEN t.radio = 'LTE' THEN 1 END) AS BIGINT) AS lte,
  cast(count(CASE WHEN t.radio = 'NR' THEN 1 END) AS BIGINT) AS nr
FROM ({VALID_PROBES_SQL}) p LEFT JOIN ({snapshot_sql}) t ON t.range > {d}
GROUP BY p.probe_id, p.lat, p.lon
"""
