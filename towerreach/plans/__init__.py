"""Jobs over a folder of tables.

Each public function takes ``(spark, data_dir)``: ``data_dir`` holds the
tables ``tower_export``, ``tower_diffs``, ``diff_manifest`` and ``probes``
as ``<name>.parquet``. Jobs that write (snapshots, database copies, stream
checkpoints) use fresh folders under the session's checkpoint directory.
"""
