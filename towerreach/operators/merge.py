"""Upserting daily changes into a snapshot.

Change rows are whole tower rows without an operation code. Per identifier,
every change row carrying the identifier's largest non-NULL ``updated``
survives: ties and exact repeats all survive, rows with NULL ``updated``
never do. Surviving changes replace every snapshot row of their identifier
(even when older than the snapshot, which keeps no update time); other
snapshot rows carry over; new identifiers are added. There are no deletes.

Plan shape: one aggregate for the per-identifier maximum (partial aggregation
on the map side, so a tower reported a million times ships one row per map
task), one join back to the change rows, and one left-anti join of the
previous snapshot against the surviving identifiers. Skewed identifiers in
those joins are split by adaptive execution's skew-join handling.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerreach.operators.membership import maybe_among
from towerreach.operators.towers import snapshot_projection, with_identifier
from towerreach.schemas import SNAPSHOT_COLUMNS, TECHNOLOGIES


def keyed_changes(changes: DataFrame, key_mode: str = "md5") -> DataFrame:
    """Change rows with their tower identifier."""
    return with_identifier(changes, key_mode)


def last_update_per_tower(keyed: DataFrame) -> DataFrame:
    """(identifier, last_updated): largest non-NULL updated, NULL if none."""
    return keyed.groupBy("identifier").agg(F.max("updated").alias("last_updated"))


def latest_change_rows(keyed: DataFrame) -> DataFrame:
    """Change rows whose updated equals their identifier's maximum, all columns.

    An aggregate and an equi-join rather than a window: a window partitioned
    by identifier would put every row of a hot tower into one task. The join
    key includes ``updated``, so the rows of a tower reported over and over
    spread across partitions by their update times; only its latest rows
    meet the single maximum row.
    """
    last = (
        last_update_per_tower(keyed)
        .where(F.col("last_updated").isNotNull())
        .withColumnRenamed("last_updated", "updated")
    )
    return keyed.join(last, ["identifier", "updated"]).select(*keyed.columns)


def latest_changes(keyed: DataFrame) -> DataFrame:
    """Surviving change rows projected to snapshot columns, no technology filter."""
    return snapshot_projection(latest_change_rows(keyed))


def rows_of_towers(rows: DataFrame, towers: DataFrame) -> DataFrame:
    """The rows whose ``identifier`` is one of those in ``towers``.

    Made for few towers of many: other rows are dropped before the shuffle.
    """
    likely = maybe_among(rows, towers, "identifier")
    return likely.join(towers.select("identifier"), "identifier", "left_semi").select(*rows.columns)


def merge_difference(previous: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The snapshot rows that a merge takes out, and the rows that it puts in.

    Everything else in the merged snapshot is as before, so that comparing a
    snapshot with the merged one needs these rows only. For md5 keys, which
    keep each tower within one technology.
    """
    keyed = keyed_changes(changes.where(F.col("radio").isin(*TECHNOLOGIES)))
    touched = last_update_per_tower(keyed).where(F.col("last_updated").isNotNull())
    return rows_of_towers(previous, touched), latest_changes(keyed)


def unchanged_identifiers(previous: DataFrame, latest: DataFrame) -> DataFrame:
    """Distinct identifiers of ``previous`` that no surviving change touches."""
    return (
        previous.select("identifier")
        .distinct()
        .join(latest.select("identifier"), "identifier", "left_anti")
    )


def unchanged_rows(previous: DataFrame, latest: DataFrame) -> DataFrame:
    """Rows of ``previous`` whose identifier has no surviving change.

    The set difference and semi join of a textbook upsert fuse into one
    left-anti join, which keeps duplicate snapshot rows.
    """
    return previous.join(latest.select("identifier"), "identifier", "left_anti")


def merge_snapshot(previous: DataFrame, changes: DataFrame, key_mode: str = "md5", extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """The merged snapshot: unchanged previous rows plus surviving changes.

    ``extra_columns`` of raw tower rows, such as ``mcc``, are carried along if
    ``previous`` has them too.

    ``changes`` are raw tower rows (14 columns). In md5 mode the technology
    filter is applied to the changes first (and reaches the scan): radio is
    part of the key, so a dropped row can never share an identifier with a
    kept one, and filtering first shrinks every shuffle. In hash32 mode a
    dropped CDMA row can collide with a kept tower and must still remove it,
    so the filter comes last, as the legacy merge did.

    The identifiers with a surviving change are exactly those with a non-NULL
    maximum ``updated``, so the anti join reads the aggregate directly and
    its shuffle is shared with the join that picks the latest rows.
    """
    if key_mode == "md5":
        changes = changes.where(F.col("radio").isin(*TECHNOLOGIES))
    keyed = keyed_changes(changes, key_mode)
    last = last_update_per_tower(keyed).where(F.col("last_updated").isNotNull())
    latest = keyed.join(last.withColumnRenamed("last_updated", "updated"), ["identifier", "updated"])
    kept = previous.join(last.select("identifier"), "identifier", "left_anti")
    merged = kept.unionByName(latest.select(*SNAPSHOT_COLUMNS, *extra_columns))
    return merged.where(F.col("radio").isin(*TECHNOLOGIES))
