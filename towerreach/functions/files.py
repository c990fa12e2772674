"""Names of daily change files.

The change file for day D is called 'yyyy-MM-dd.csv'.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

FILE_NAME_PATTERN = r"^(\d{4}-\d{2}-\d{2})\.csv(\.gz)?$"


def diff_file_name(day) -> Column:
    """'yyyy-MM-dd.csv' for a date column."""
    c = F.col(day) if isinstance(day, str) else day
    return F.concat(F.date_format(c, "yyyy-MM-dd"), F.lit(".csv"))


def file_name_day(file_name) -> Column:
    """The date in a change-file name, NULL when the name does not match."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.regexp_extract(c, FILE_NAME_PATTERN, 1).try_cast("date")
