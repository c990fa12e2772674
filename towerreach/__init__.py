"""towerreach: cell-tower snapshots and coverage lookups on Apache Spark.

The package keeps a snapshot of cell towers current (initial load from a full
export, daily upserts from change files, in batch or as a stream) and answers
coverage questions ("how many GSM, UMTS, LTE and NR towers reach this
position?") for whole tables of positions with a distributed great-circle join.

Layout:

* ``functions`` - column expressions: tower keys, great-circle distance,
  coordinate parsing, change-file names.
* ``sources`` - readers and writers: CSV exports and change files, the
  manifest, Parquet snapshots, JDBC export.
* ``operators`` - DataFrame-to-DataFrame steps: snapshot building, merging,
  the coverage join and audit reports.
* ``plans`` - jobs that read tables from a folder and run the operators.
* ``streaming`` - Structured Streaming versions of the refresh, the
  latest-change state and the lookup service.
"""

from towerreach.schemas import (
    EARTH_RADIUS_M,
    LEGACY_EARTH_RADIUS_M,
    RAW_TOWER_SCHEMA,
    SNAPSHOT_SCHEMA,
    TECHNOLOGIES,
)
