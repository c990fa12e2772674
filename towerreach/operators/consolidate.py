"""One row for each cell: its newest sighting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerreach.operators.towers import technology_filter, with_identifier
from towerreach.schemas import SNAPSHOT_COLUMNS


def newest_sightings(export: DataFrame, changes: DataFrame) -> DataFrame:
    """A snapshot with one row for each (radio, mcc, net, area, cell), NULL being a value like any other.

    It is copied whole from the cell's raw row with the largest ``updated``, be
    it in the export or in a change file; change rows without one do not count.
    Ties go to the larger samples, range, lat, lon and identifier. Rows are
    compared on the map side, so that a cell reported over and over sends one
    row from each task.
    """
    raw = [c for c in export.columns if c in changes.columns]
    rows = technology_filter(export).select(*raw).unionByName(technology_filter(changes).where(F.col("updated").isNotNull()).select(*raw))
    rank = F.struct("updated", "samples", "range", "lat", "lon", "identifier")
    newest = with_identifier(rows).groupBy("radio", "mcc", "net", "area", "cell").agg(F.max(rank).alias("row"))
    return newest.select("row.*", "radio").select(*SNAPSHOT_COLUMNS)
