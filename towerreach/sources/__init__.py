"""Readers and writers: CSV exports and change files, manifests, Parquet
snapshots, the as-of snapshot store and the JDBC export."""
