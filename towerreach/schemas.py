"""Schemas and constants shared by every job.

The raw tower schema binds CSV columns by position. ``cell``, ``created`` and
``updated`` are 64-bit: NR cell ids exceed 32 bits, and a narrower type would
silently turn them into NULL and merge distinct towers under one key.
"""

from pyspark.sql import types as T

# The four radio technologies kept in a snapshot, 2G to 5G. Matching is exact:
# case and surrounding spaces matter, so 'lte' or 'LTE ' are not kept.
TECHNOLOGIES = ("GSM", "UMTS", "LTE", "NR")

# Fields that identify a tower, in hashing order.
KEY_FIELDS = ("radio", "mcc", "net", "area", "cell", "unit", "changeable", "created")

# Columns of a snapshot row.
SNAPSHOT_COLUMNS = ("identifier", "radio", "lat", "lon", "range")

# WGS 84 equatorial radius in metres, and the legacy radius (ten times too
# large), kept so that counts computed with it can be reproduced.
EARTH_RADIUS_M = 6_378_137.0
LEGACY_EARTH_RADIUS_M = 63_781_370.0

RAW_TOWER_SCHEMA = T.StructType(
    [
        T.StructField("radio", T.StringType()),
        T.StructField("mcc", T.IntegerType()),
        T.StructField("net", T.IntegerType()),
        T.StructField("area", T.IntegerType()),
        T.StructField("cell", T.LongType()),
        T.StructField("unit", T.IntegerType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("range", T.IntegerType()),
        T.StructField("samples", T.IntegerType()),
        T.StructField("changeable", T.IntegerType()),
        T.StructField("created", T.LongType()),
        T.StructField("updated", T.LongType()),
        T.StructField("averageSignal", T.IntegerType()),
    ]
)

RAW_TOWER_COLUMNS = tuple(f.name for f in RAW_TOWER_SCHEMA.fields)

# Snapshot rows with the default 128-bit (md5 hex) identifier.
SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("identifier", T.StringType()),
        T.StructField("radio", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("range", T.IntegerType()),
    ]
)

# Snapshot rows with the legacy 32-bit identifier.
SNAPSHOT_SCHEMA_HASH32 = T.StructType(
    [T.StructField("identifier", T.IntegerType())] + SNAPSHOT_SCHEMA.fields[1:]
)

MANIFEST_SCHEMA = T.StructType([T.StructField("date", T.DateType())])


def snapshot_schema(key_mode: str = "md5") -> T.StructType:
    """Schema of a snapshot for the given key mode ('md5' or 'hash32')."""
    if key_mode == "md5":
        return SNAPSHOT_SCHEMA
    if key_mode == "hash32":
        return SNAPSHOT_SCHEMA_HASH32
    raise ValueError(f"unknown key mode {key_mode!r}")
