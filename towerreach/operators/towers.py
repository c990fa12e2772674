"""Building a tower snapshot from raw tower rows.

A snapshot row is ``(identifier, radio, lat, lon, range)`` for one raw row of
one of the four technologies. Nothing is deduplicated: a tower reported twice
is two rows, and each copy counts in a coverage lookup.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerreach.functions.keys import tower_identifier
from towerreach.schemas import SNAPSHOT_COLUMNS, TECHNOLOGIES


def is_technology(radio="radio"):
    """True iff radio is exactly one of GSM, UMTS, LTE, NR (NULL is false)."""
    c = F.col(radio) if isinstance(radio, str) else radio
    return F.coalesce(c.isin(*TECHNOLOGIES), F.lit(False))


def technology_filter(df: DataFrame) -> DataFrame:
    """Rows whose radio is exactly GSM, UMTS, LTE or NR; pushed to the scan."""
    return df.where(F.col("radio").isin(*TECHNOLOGIES))


def with_identifier(df: DataFrame, key_mode: str = "md5") -> DataFrame:
    """Adds the tower key column ``identifier`` (see ``functions.keys``)."""
    return df.withColumn("identifier", tower_identifier(key_mode))


def snapshot_projection(df: DataFrame) -> DataFrame:
    """Keeps the five snapshot columns."""
    return df.select(*SNAPSHOT_COLUMNS)


def build_snapshot(raw: DataFrame, key_mode: str = "md5", extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """Raw tower rows to snapshot rows: key, project, keep four technologies.

    ``extra_columns`` of the raw rows are kept as well.

    The filter is written first so that it reaches the scan; it commutes with
    the key because the key is computed per row.
    """
    return with_identifier(technology_filter(raw), key_mode).select(*SNAPSHOT_COLUMNS, *extra_columns)


def preview(snapshot: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows in (identifier, radio, lat, lon, range) order.

    Spark plans ``orderBy(...).limit(n)`` as a per-partition top-n followed by
    a merge of n rows per partition, so the snapshot is never sorted whole.
    """
    order = [F.col(c).asc_nulls_first() for c in SNAPSHOT_COLUMNS]
    return snapshot.orderBy(*order).limit(n)


def row_count(df: DataFrame) -> DataFrame:
    """One row with the number of rows, repeats counted."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def tower_counts(snapshot: DataFrame) -> DataFrame:
    """Rows and distinct towers per radio.

    Exact distinct counts shuffle on (radio, identifier) once: the aggregate
    is split into a distinct step and a count step by the optimizer.
    """
    per_tower = snapshot.groupBy("radio", "identifier").agg(F.count(F.lit(1)).alias("n"))
    return per_tower.groupBy("radio").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("towers"),
    )
