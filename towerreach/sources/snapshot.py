"""Parquet snapshots partitioned by radio, and the as-of snapshot store.

A snapshot folder holds one ``radio=<X>`` sub-folder per technology present,
so a lookup of one technology reads only that folder (a partition filter,
visible as ``PartitionFilters`` in the plan). Snapshots are always written
to a new folder: overwriting the folder a plan reads from destroys the data.

The store keeps each snapshot in ``<root>/as_of=<yyyy-MM-dd>/run=<n>-<id>``,
where n rises with each run for a day, so that the latest run sorts last.
Spark's ``_SUCCESS`` marker, written when the job commits, marks a complete
snapshot; the newest complete one is current and its date is the high-water
mark. A failed run leaves an incomplete folder that is never read, so the
previous snapshot stays current and a retry simply writes a new folder.
"""

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from towerreach.schemas import SNAPSHOT_COLUMNS, snapshot_schema
from towerreach.sources import files

TABLE_NAME = "cell_towers"

# Towers that reach further than this many metres are stored apart from the
# rest, which a lookup of one position can then narrow down by latitude.
NEAR_REACH_M = 50_000


def read_snapshot(spark: SparkSession, path: str, key_mode: str = "md5") -> DataFrame:
    """A snapshot folder with the schema given (radio from the folder names)."""
    return spark.read.schema(snapshot_schema(key_mode)).parquet(path).select(*SNAPSHOT_COLUMNS)


def read_technology(spark: SparkSession, path: str, radio: str, key_mode: str = "md5") -> DataFrame:
    """(lat, lon, range) of one technology, reading only its partition."""
    return read_snapshot(spark, path, key_mode).where(F.col("radio") == radio).select("lat", "lon", "range")


def write_snapshot(snapshot: DataFrame, path: str, table: str | None = None) -> int:
    """Writes a snapshot as Parquet partitioned by radio; returns its row count.

    Rows are clustered by radio with a ``rebalance`` hint: adaptive execution
    splits the large technologies into advisory-sized tasks and merges the
    small ones, so each task writes few, evenly sized files. The row count is
    observed during the write instead of by a second pass. Within a file, rows
    are sorted by latitude, towers with a long reach last, so that a lookup of
    one position reads few row groups. ``path`` must not exist yet. With ``table``, a catalog table is registered over the folder.
    """
    spark = snapshot.sparkSession
    obs = Observation("snapshot_rows")
    counted = snapshot.select(*SNAPSHOT_COLUMNS).observe(obs, F.count(F.lit(1)).alias("rows"))
    placed = counted.hint("rebalance", "radio").sortWithinPartitions("radio", F.col("range") > NEAR_REACH_M, "lat")
    placed.write.mode("errorifexists").partitionBy("radio").parquet(path)
    rows = int(obs.get["rows"])
    if table:
        register_table(spark, table, path)
    return rows


def register_table(spark: SparkSession, table: str, path: str, key_mode: str = "md5") -> None:
    """Points catalog table ``table`` at a partitioned snapshot folder."""
    id_type = "INT" if key_mode == "hash32" else "STRING"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(
        f"CREATE TABLE {table} (identifier {id_type}, lat DOUBLE, lon DOUBLE, range INT, radio STRING) "
        f"USING parquet PARTITIONED BY (radio) LOCATION '{path}'"
    )
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")


class SnapshotStore:
    """Dated snapshots under one root folder; see the module docstring."""

    def __init__(self, spark: SparkSession, root: str, key_mode: str = "md5"):
        self.spark = spark
        self.root = root
        self.key_mode = key_mode

    def complete(self) -> list[tuple[dt.date, str]]:
        """(as_of, path) of every complete snapshot, oldest first."""
        out = []
        for day_dir in files.list_dirs(self.spark, self.root):
            if not day_dir.startswith("as_of="):
                continue
            day = dt.date.fromisoformat(day_dir[len("as_of=") :])
            base = files.join(self.root, day_dir)
            for run in files.list_dirs(self.spark, base):
                path = files.join(base, run)
                if "_SUCCESS" in files.list_files(self.spark, path):
                    out.append((day, path))
        return sorted(out)

    def current(self) -> tuple[dt.date, str] | None:
        """(as_of, path) of the newest complete snapshot, or None."""
        done = self.complete()
        return done[-1] if done else None

    def mark(self) -> dt.date | None:
        cur = self.current()
        return cur[0] if cur else None

    def read(self, path: str) -> DataFrame:
        return read_snapshot(self.spark, path, self.key_mode)

    def new_path(self, as_of: dt.date) -> str:
        day = files.join(self.root, f"as_of={as_of:%Y-%m-%d}")
        runs = [int(name.split("=")[1].split("-")[0]) for name in files.list_dirs(self.spark, day) if "-" in name]
        return files.join(day, f"run={max(runs, default=0) + 1:09d}-{uuid.uuid4().hex}")

    def write(self, snapshot: DataFrame, as_of: dt.date, table: str | None = None) -> tuple[str, int]:
        """Writes a complete snapshot for ``as_of``; returns (path, rows)."""
        path = self.new_path(as_of)
        rows = write_snapshot(snapshot, path)
        if table:
            register_table(self.spark, table, path, self.key_mode)
        return path, rows
