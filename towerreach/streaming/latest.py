"""Latest change rows per tower, maintained from a stream of change files.

The state is a table of (identifier, radio, lat, lon, range, updated): per
identifier, the rows carrying the largest non-NULL ``updated`` seen so far,
ties and repeats kept. Keeping only the latest rows is associative, so the
result does not depend on how files are grouped into batches or in which order
they arrive.

A micro-batch writes the latest rows of its own files, not the whole state.
Like a binary counter, every second batch merges its rows with those of the
batch before, every fourth with those of the last three, and so on. After n
batches the state is in at most log2(n) + 1 folders, and a row has been written
as many times at most, so that a batch costs what it brings, not what the
stream has seen.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerreach.operators.merge import keyed_changes, latest_change_rows
from towerreach.streaming import batches
from towerreach.streaming.sources import change_file_stream

STATE_COLUMNS = ("identifier", "radio", "lat", "lon", "range", "updated")
STATE_SCHEMA = "identifier string, radio string, lat double, lon double, range int, updated bigint"


class LatestChangesStream:
    """Maintains latest change rows per tower from files landing in a folder.

    Only files of days after ``after`` are used.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str,
        state_root: str,
        checkpoint_dir: str,
        after: dt.date,
        key_mode: str = "md5",
        max_files_per_trigger: int | None = None,
    ):
        self.spark = spark
        self.landing_dir = landing_dir
        self.state_root = state_root
        self.checkpoint_dir = checkpoint_dir
        self.after = after
        self.key_mode = key_mode
        self.max_files_per_trigger = max_files_per_trigger

    def _folders(self, before_epoch: int, back_to: int = 0) -> list[str]:
        """The folders that hold the rows of all batches from ``back_to`` to before ``before_epoch``."""
        found, epoch = [], before_epoch
        while epoch > back_to:
            last = batches.latest_before(self.spark, self.state_root, epoch)
            if last is None:
                break
            found.append(last[1])
            epoch = last[0] + 1 - int(last[2].removeprefix("batches="))
        return found

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], STATE_SCHEMA)
        return self.spark.read.schema(STATE_SCHEMA).parquet(*folders)

    def state(self) -> DataFrame:
        """Current state: latest rows with their ``updated``."""
        return latest_change_rows(self._read(self._folders(2**62))).select(*STATE_COLUMNS)

    def latest(self) -> DataFrame:
        """Current latest rows projected to snapshot columns."""
        return self.state().select("identifier", "radio", "lat", "lon", "range")

    def _process(self, batch: DataFrame, epoch: int) -> None:
        if batches.is_complete(self.spark, self.state_root, epoch):
            return
        merged = (epoch + 1) & -(epoch + 1)  # the largest power of two that divides the number of batches
        rows = keyed_changes(batch.where(F.col("diff_date") > F.lit(self.after)), self.key_mode).select(*STATE_COLUMNS)
        earlier = self._read(self._folders(epoch, back_to=epoch + 1 - merged))
        latest = latest_change_rows(earlier.unionByName(rows)).select(*STATE_COLUMNS)
        latest.write.mode("errorifexists").parquet(batches.new_attempt_dir(self.state_root, epoch, f"batches={merged}"))

    def run_available(self):
        """Processes every file landed so far, then stops."""
        stream = change_file_stream(self.spark, self.landing_dir, self.max_files_per_trigger)
        q = (
            stream.writeStream.foreachBatch(lambda df, epoch: self._process(df, epoch))
            .option("checkpointLocation", self.checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()
        return q
