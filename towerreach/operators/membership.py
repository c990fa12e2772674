"""Finding the few rows of a large table whose keys are in a given set."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def maybe_among(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` may be in ``wanted``: all that are, and few others.

    A bit for each hash of a wanted key tells, before rows are shuffled, which
    ones are needed. There are 2**23 bits in at most 2**17 words, however many
    keys there are, so every executor can hold them. Rows with a null key are
    kept only if ``wanted`` has one.
    """
    word = F.shiftright(F.pmod(F.xxhash64(key), F.lit(1 << 23)), 6)
    bit = F.expr(f"shiftleft(1L, cast(pmod(xxhash64({key}), 64) as int))")
    words = wanted.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    found = rows.join(F.broadcast(words), word == F.col("_word")).where(F.col("_bits").bitwiseAND(bit) != 0)
    return found.select(*rows.columns)
