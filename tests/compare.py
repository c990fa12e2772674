"""Comparing Spark results with reference SQL run by DuckDB."""

import datetime as dt
import math
import os

import duckdb

TABLES = ("tower_export", "tower_diffs", "diff_manifest", "probes")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x) if not isinstance(x, float) else (False, "f", x) for x in row)


def normalise(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-5)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-5)
    return a == b


def bag_diff(spark_rows, sql_rows, limit=5):
    """Empty list when equal as bags (floats within tolerance); else samples."""
    a = normalise(spark_rows)
    b = normalise(sql_rows)
    if len(a) != len(b):
        return [f"row counts differ: spark {len(a)} vs sql {len(b)}"] + [
            str(x) for x in (set(a) ^ set(b))
        ][:limit]
    bad = []
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(close(u, v) for u, v in zip(x, y)):
            bad.append(f"spark {x} vs sql {y}")
            if len(bad) >= limit:
                break
    return bad


def ordered_diff(spark_rows, sql_rows):
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in sql_rows]
    if len(a) != len(b):
        return [f"row counts differ: {len(a)} vs {len(b)}"]
    return [f"{x} vs {y}" for x, y in zip(a, b) if not all(close(u, v) for u, v in zip(x, y))][:5]
