"""Command line: the daily jobs, for ``spark-submit`` or ``python -m towerreach``.

    refresh   --store DIR --as-of DATE [--export PATH] [--diffs DIR | --diff-table PATH]
    merge     --store DIR --manifest FILE --diffs DIR
    coverage  --store DIR --lookups PATH --out DIR [--legacy-radius]
    lookup    --store DIR --lat TEXT --lon TEXT [--legacy-radius]
    export    --store DIR --url JDBC_URL [--table NAME] [--user U --password P]

``refresh`` loads the export when the store is empty, otherwise merges every
change file after the newest complete snapshot up to ``--as-of``: from a
folder of landed 'yyyy-MM-dd.csv[.gz]' files (``--diffs``) or a Parquet table
of change rows with a ``file_name`` column (``--diff-table``). ``merge`` merges
the days that a manifest file lists, whatever the calendar says. ``coverage``
writes the per-position counts of a Parquet table of lookups
(probe_id, lat, lon as text) against the current snapshot; ``lookup`` prints
the counts of one position as JSON. Write a negative coordinate as ``--lat=-17.2``.
"""

import argparse
import datetime as dt
import json
import sys

from pyspark.sql import SparkSession

from towerreach.operators.changes import calendar_days, day_list
from towerreach.operators.cell_index import snapshot_cells
from towerreach.operators.coverage import coverage_summary, many_pairs, position_counts, valid_positions
from towerreach.plans import jobs
from towerreach.schemas import EARTH_RADIUS_M, LEGACY_EARTH_RADIUS_M
from towerreach.sources.snapshot import SnapshotStore
from towerreach.sources.towers_csv import read_diff_files, read_manifest, read_towers


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="towerreach")
    sub = p.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="initial load or merge of pending days")
    r.add_argument("--store", required=True)
    r.add_argument("--as-of", required=True, type=dt.date.fromisoformat)
    r.add_argument("--export")
    r.add_argument("--diffs", help="folder of landed change files")
    r.add_argument("--diff-table", help="Parquet table of change rows with file_name")
    r.add_argument("--key-mode", default="md5", choices=["md5", "hash32"])
    m = sub.add_parser("merge", help="merge of the days in a manifest file")
    m.add_argument("--store", required=True)
    m.add_argument("--manifest", required=True)
    m.add_argument("--diffs", required=True, help="folder of landed change files")
    m.add_argument("--key-mode", default="md5", choices=["md5", "hash32"])
    c = sub.add_parser("coverage", help="tower counts per lookup position")
    c.add_argument("--store", required=True)
    c.add_argument("--lookups", required=True)
    c.add_argument("--out", required=True)
    c.add_argument("--legacy-radius", action="store_true")
    o = sub.add_parser("lookup", help="tower counts of one position")
    o.add_argument("--store", required=True)
    o.add_argument("--lat", required=True)
    o.add_argument("--lon", required=True)
    o.add_argument("--legacy-radius", action="store_true")
    e = sub.add_parser("export", help="copy the current snapshot over JDBC")
    e.add_argument("--store", required=True)
    e.add_argument("--url", required=True)
    e.add_argument("--table", default="cell_towers")
    e.add_argument("--user")
    e.add_argument("--password")
    return p


def _refresh(spark, args) -> None:
    store = SnapshotStore(spark, args.store, args.key_mode)
    export = read_towers(spark, args.export) if args.export else None
    diffs = None
    mark = store.mark()
    if mark is not None and mark < args.as_of:
        if args.diff_table:
            diffs = spark.read.parquet(args.diff_table)
        elif args.diffs:
            days = day_list(calendar_days(spark, mark, args.as_of))
            diffs = read_diff_files(spark, args.diffs, days)
    res = jobs.refresh(spark, store, args.as_of, export=export, diffs=diffs, files_checked=bool(args.diffs and not args.diff_table))
    print(f"{res.action}: as_of {res.as_of}, rows {res.rows}, path {res.path}")


def _current(store: SnapshotStore) -> tuple[dt.date, str]:
    current = store.current()
    if current is None:
        raise SystemExit("no complete snapshot in the store")
    return current


def _merge(spark, args) -> None:
    store = SnapshotStore(spark, args.store, args.key_mode)
    mark, path = _current(store)
    days = read_manifest(spark, args.manifest)
    listed = day_list(days)
    if not listed:
        print(f"unchanged: as_of {mark}, path {path}")
        return
    diffs = read_diff_files(spark, args.diffs, listed)
    res = jobs.merge(store, path, diffs, days, max(mark, *listed), files_checked=True)
    print(f"{res.action}: as_of {res.as_of}, rows {res.rows}, path {res.path}")


def _radius(args) -> float:
    return LEGACY_EARTH_RADIUS_M if args.legacy_radius else EARTH_RADIUS_M


def _coverage(spark, args) -> None:
    store = SnapshotStore(spark, args.store)
    path = _current(store)[1]
    snapshot = store.read(path)
    positions = valid_positions(spark.read.parquet(args.lookups)).select("probe_id", "lat", "lon")
    cells = snapshot_cells(store, path, _radius(args))
    summary = coverage_summary(positions, snapshot, _radius(args), cells=cells, in_blocks=many_pairs(positions, snapshot))
    summary.write.mode("errorifexists").parquet(args.out)


def _lookup(spark, args) -> None:
    store = SnapshotStore(spark, args.store)
    row = position_counts(store.read(_current(store)[1]), args.lat, args.lon, _radius(args)).first()
    if row is None:
        raise SystemExit("not a valid position")
    print(json.dumps(row.asDict()))


def _export(spark, args) -> None:
    store = SnapshotStore(spark, args.store)
    props = {k: v for k, v in (("user", args.user), ("password", args.password)) if v}
    jobs.export_jdbc(store.read(_current(store)[1]), args.url, args.table, props)


def main(argv=None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"towerreach-{args.command}").getOrCreate()
    commands = {"refresh": _refresh, "merge": _merge, "coverage": _coverage, "lookup": _lookup, "export": _export}
    commands[args.command](spark, args)


if __name__ == "__main__":
    main(sys.argv[1:])
