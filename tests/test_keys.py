import hashlib

from pyspark.sql import functions as F

from tests.murmur3 import spark_hash
from towerreach.operators.towers import with_identifier
from towerreach.schemas import KEY_FIELDS, RAW_TOWER_SCHEMA

# Made-up tower rows covering NULL fields, 36-bit cell ids, dirty radio text
# and non-ASCII text (to exercise leftover bytes in the 32-bit hash).
ROWS = [
    ("LTE", 262, 1, 10, 100, None, 6.1, 48.1, 500, 1, 1, 1400000000, 1700000000, 0),
    ("NR", 262, 1, 10, 68719476735, 0, 9.7, 48.7, 700, 1, 1, 1000, 4000, 0),
    ("NR", 262, 1, 10, 68719476734, 0, 9.6, 48.6, 600, 1, 1, 1000, 4000, 0),
    ("LTE ", 1, 2, 3, 4, 5, 0.0, 0.0, 1, 1, 0, 5000000000, None, 0),
    (None, None, None, None, None, None, None, None, None, None, None, None, None, None),
    ("Ümts", 7, 8, 9, -5, 3, 1.0, 1.0, 10, 1, 1, -7, 1, 0),
    ("GSM", 262, 2, 10, 2**31 - 1, 504, 1.0, 1.0, 10, 1, 0, -(2**31), 1, 0),
]


def _frame(spark):
    return spark.createDataFrame(ROWS, RAW_TOWER_SCHEMA)


def _md5(row):
    parts = ["" if row[i] is None else str(row[i]) for i in range(len(KEY_FIELDS))]
    key = dict(zip([f.name for f in RAW_TOWER_SCHEMA.fields], row))
    parts = ["" if key[c] is None else str(key[c]) for c in KEY_FIELDS]
    return hashlib.md5(":".join(parts).encode()).hexdigest()


def test_md5_identifier_matches_definition(spark):
    got = [r.identifier for r in with_identifier(_frame(spark), "md5").collect()]
    assert got == [_md5(r) for r in ROWS]


def test_md5_identifier_example(spark):
    df = spark.createDataFrame([ROWS[0]], RAW_TOWER_SCHEMA)
    assert with_identifier(df).first().identifier == "eccbb22fdb9ff3a397f6e2e186fffe3c"


def test_md5_keeps_36_bit_cells_apart(spark):
    ids = [r.identifier for r in with_identifier(_frame(spark)).collect()]
    assert ids[1] != ids[2]


def _narrow(v):
    return v if v is not None and -(2**31) <= v < 2**31 else None


def test_hash32_identifier_matches_brute_force(spark):
    got = [r.identifier for r in with_identifier(_frame(spark), "hash32").collect()]
    names = [f.name for f in RAW_TOWER_SCHEMA.fields]
    want = []
    for row in ROWS:
        key = dict(zip(names, row))
        vals = [_narrow(key[c]) if c in ("cell", "created") else key[c] for c in KEY_FIELDS]
        want.append(spark_hash(vals))
    assert got == want


def test_hash32_merges_narrowed_cells(spark):
    ids = [r.identifier for r in with_identifier(_frame(spark), "hash32").collect()]
    assert ids[1] == ids[2]


def test_hash32_on_export_matches_brute_force(spark, sf001):
    df = with_identifier(spark.read.parquet(f"{sf001}/tower_export.parquet"), "hash32")
    for r in df.limit(300).collect():
        vals = [_narrow(r[c]) if c in ("cell", "created") else r[c] for c in KEY_FIELDS]
        assert r.identifier == spark_hash(vals)


def test_identifier_ignores_non_key_fields(spark):
    a = ROWS[0]
    b = a[:6] + (1.5, 2.5, 999, 7) + a[10:12] + (123, -90)
    df = spark.createDataFrame([a, b], RAW_TOWER_SCHEMA)
    ids = {r.identifier for r in with_identifier(df).collect()}
    assert len(ids) == 1
    assert df.select(F.count("*")).first()[0] == 2
