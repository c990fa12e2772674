"""Selecting the change rows of given days, and the calendar of pending days.

Change rows carry ``file_name`` ('yyyy-MM-dd.csv'): the reader adds it from
the file metadata, and a landed table of change rows already holds it. A
set of days (a manifest, or the calendar between the high-water mark and
``as_of``) selects the rows of exactly those files. Day lists are bounded by
the calendar (one row per day), which is what makes broadcasting them safe.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerreach.functions.files import diff_file_name, file_name_day


def day_files(days: DataFrame) -> DataFrame:
    """(date, file_name) for a DataFrame with a ``date`` column."""
    return days.select("date", diff_file_name("date").alias("file_name")).where(F.col("date").isNotNull()).distinct()


def day_list(days: DataFrame) -> list[dt.date]:
    """The distinct dates of a day list, ascending, on the driver.

    Day lists hold one row per calendar day, so this is a few hundred values
    at most; they become a literal filter the Parquet reader can use.
    """
    return sorted(r[0] for r in days.where(F.col("date").isNotNull()).select("date").distinct().collect())


def changes_of_days(diffs: DataFrame, days: DataFrame) -> DataFrame:
    """Rows of the change files of ``days``, with ``diff_date`` added.

    The day list becomes a literal ``file_name IN (...)`` filter, pushed to
    the scan: change rows are stored grouped by file, so row groups of other
    days are skipped by their statistics.
    """
    names = [f"{d:%Y-%m-%d}.csv" for d in day_list(days)]
    return diffs.where(F.col("file_name").isin(names)).withColumn("diff_date", file_name_day("file_name"))


def present_files(diffs: DataFrame) -> DataFrame:
    """Distinct file names present in the change rows."""
    return diffs.select("file_name").distinct()


def missing_days(days: DataFrame, diffs: DataFrame) -> DataFrame:
    """(date) of each day in ``days`` whose change file has no row."""
    return day_files(days).join(present_files(diffs), "file_name", "left_anti").select("date")


def calendar_days(spark: SparkSession, mark: dt.date, as_of: dt.date) -> DataFrame:
    """One row per day d with mark < d <= as_of (none when mark >= as_of)."""
    seq = F.when(
        F.lit(mark) < F.lit(as_of),
        F.sequence(F.date_add(F.lit(mark), 1), F.lit(as_of), F.expr("interval 1 day")),
    ).otherwise(F.array().cast("array<date>"))
    return spark.range(1).select(F.explode(seq).alias("date"))


def pending_days(spark: SparkSession, diffs: DataFrame, mark: dt.date, as_of: dt.date) -> DataFrame:
    """(date, file_name, present) for every day after ``mark`` up to ``as_of``."""
    days = day_files(calendar_days(spark, mark, as_of))
    present = present_files(diffs).select(F.col("file_name").alias("_fn"), F.lit(True).alias("present"))
    out = days.join(present, days["file_name"] == present["_fn"], "left").drop("_fn")
    return out.select("date", "file_name", F.coalesce(F.col("present"), F.lit(False)).alias("present"))


def require_files(days: DataFrame, diffs: DataFrame) -> None:
    """Raises FileNotFoundError naming the days of ``days`` without a change file."""
    missing = [r[0] for r in missing_days(days, diffs).orderBy("date").collect()]
    if missing:
        names = ", ".join(f"{d:%Y-%m-%d}.csv" for d in missing)
        raise FileNotFoundError(f"change files missing: {names}")
