"""Small file-system helpers on the Hadoop FileSystem API.

Only metadata calls (exists, list, marker files) run on the driver; data
always moves through Spark readers and writers.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files directly in ``path`` (empty when it does not exist)."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isFile())


def join(*parts: str) -> str:
    return "/".join(s.rstrip("/") for s in parts[:-1]) + "/" + parts[-1].lstrip("/")


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the directory that the session checkpoints to: the one given to
    ``setCheckpointDir``, or the setting ``spark.checkpoint.dir``. Executors
    must all reach it, so there is no local fallback.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if folder is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder under the work root for one run."""
    return join(work_root(spark), f"towerreach/{label}-{uuid.uuid4().hex}")


def stored(table: DataFrame, label: str) -> DataFrame:
    """The table written to a new folder and read back, so that what uses it several times computes it once."""
    path = fresh_dir(table.sparkSession, label)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
