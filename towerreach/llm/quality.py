"""Quality rules: word statistics of a document, and lines that many documents of a host share.

Lines are normalised (trimmed, lower-cased, digits as 0) and hashed. The first
and last lines of keys and certificates are never common, since they tell a
secret scan what lies between them. Any other line that more than ``max_documents`` different texts of one host contain is removed
from all of them but the first document whose own words pass the rules. A
document is rejected if a rule on its own words fails, or if too little is left
of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from towerreach.llm.words import NOT_BLANK, hash_pieces, parts, text_bytes, windows, word_starts
from towerreach.sources.files import fresh_dir

_SYMBOLS = np.array([chr(b) in "#*$%&|<>" for b in range(256)])
_BLANKS = b" \t\n\x0b\x0c\r"
_KEY_BORDER = r"-----(BEGIN|END) [A-Z ]+-----"
_STATISTICS = "doc_id bigint, text_hash bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"


def _counts(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    at = np.flatnonzero(marks)
    return np.diff(np.searchsorted(at, bounds))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in parts(batches):
        data, bounds = text_bytes(batch["text"])
        in_word = NOT_BLANK[data]
        starts = word_starts(in_word, bounds)
        words = np.searchsorted(starts, bounds)
        runs, run_bounds = windows(hash_pieces(data, starts, NOT_BLANK), words, 3)
        raw, same_lines, repeats = data.tobytes(), [], []
        for n, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
            lines = [x for x in raw[a:b].split(b"\n") if x.strip(_BLANKS)]
            same_lines.append(len(lines) - len(set(lines)))
            own = runs[run_bounds[n] : run_bounds[n + 1]]
            ordered = np.sort(own)
            twice = ordered[1:][ordered[1:] == ordered[:-1]]
            covered = np.zeros(len(own) + 2, dtype=bool)
            if len(twice):
                found = np.isin(own, twice)
                for k in range(3):
                    covered[k : len(own) + k] |= found
            repeats.append(int(covered.sum()))
        columns = {
            "doc_id": batch["doc_id"],
            "text_hash": batch["text_hash"],
            "n_words": pa.array(np.diff(words).astype(np.int64)),
            "word_chars": pa.array(_counts(in_word & (data & 0xC0 != 0x80), bounds).astype(np.int64)),
            "n_symbols": pa.array(_counts(_SYMBOLS[data], bounds).astype(np.int64)),
            "n_dup_lines": pa.array(same_lines, pa.int64()),
            "n_repeat_words": pa.array(repeats, pa.int64()),
        }
        yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.translate(F.lower(F.btrim(line, F.lit(_BLANKS.decode()))), "123456789", "000000000"))


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _text_hash() -> Column:
    return F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit("")))


def _stored(frame: DataFrame, label: str) -> DataFrame:
    path = fresh_dir(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def judge(documents: DataFrame, max_documents: int = 100, min_words: int = 50, max_repeated: int = 50, min_left: int = 30) -> DataFrame:
    """The statistics and the verdict of each document (``doc_id``, ``text``, ``source``).

    Returns ``doc_id``, ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (lines equal to an earlier one),
    ``n_repeat_words`` (words in runs of three that occur again),
    ``base_failed`` (fewer than ``min_words`` words, or more than
    ``max_repeated`` % of them repeated), ``common_lines`` (hashes of lines to
    remove), ``chars_left`` and ``kept``: not ``base_failed``, and at least
    ``min_left`` % of ``word_chars`` left. ``text_hash`` tells rows that repeat a
    ``doc_id`` apart.

    Exact copies count as one document of their host. A null text is empty and
    fails; a null ``source`` is a host of its own.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), F.col("text").cast("string").alias("text"), _text_hash().alias("text_hash"))
    measured = _stored(texts.select("doc_id", "text_hash", "text").mapInArrow(_measure, _STATISTICS), "statistics")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))

    of_line = F.transform(_lines(F.col("text")), lambda x: F.struct(_line_hash(x).alias("line"), F.when(x.rlike(_KEY_BORDER), 0).otherwise(F.length(F.translate(x, _BLANKS.decode(), ""))).alias("chars")))
    lines = texts.select("doc_id", "source", "text_hash", F.posexplode(of_line).alias("place", "x")).where("x.chars > 0").select("doc_id", "source", "text_hash", "place", "x.*")
    common = lines.groupBy("source", "line", "text_hash").agg(F.lit(1).alias("one")).groupBy("source", "line").agg(F.count("*").alias("n")).where(F.col("n") > max_documents)
    common = common.select(F.col("source").alias("host"), F.col("line").alias("common"))
    of_host = F.col("source").eqNullSafe(F.col("host")) & (F.col("line") == F.col("common"))
    shared = _stored(lines.join(common, of_host, "left_semi"), "common-lines")
    passing = shared.join(measured.where(failed).select("text_hash").distinct(), "text_hash", "left_anti")
    first = passing.groupBy(F.col("source").alias("host"), F.col("line").alias("common")).agg(F.min("doc_id").alias("first"))
    removed = shared.join(first, of_host, "left").where(~F.col("doc_id").eqNullSafe(F.col("first")))
    # Rows that repeat a document have the same lines at the same places.
    removed = removed.groupBy("doc_id", "text_hash", "place").agg(F.min("line").alias("line"), F.max("chars").alias("chars"))
    removed = removed.groupBy("doc_id", "text_hash").agg(F.collect_set("line").alias("common_lines"), F.sum("chars").alias("n_removed"))
    removed = removed.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "common_lines", "n_removed")

    judged = measured.join(removed, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")), "left")
    left = F.col("word_chars") - F.coalesce("n_removed", F.lit(0))
    judged = judged.withColumns({"base_failed": failed, "chars_left": left, "common_lines": F.coalesce("common_lines", F.array().cast("array<bigint>"))})
    return judged.withColumn("kept", ~failed & (100 * F.col("chars_left") >= min_left * F.col("word_chars"))).drop("id", "hash", "n_removed")


def clean(documents: DataFrame, **options) -> DataFrame:
    """The documents that pass, with all their columns and without the lines that are to be removed.

    ``n_chars``, if there is such a column, is the length of what is left.
    """
    verdict = judge(documents, **options).where("kept").select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "common_lines").dropDuplicates(["id", "hash"])
    row = documents.select(F.struct("*").alias("row"), _text_hash().alias("text_hash"))
    passed = row.join(verdict, F.col("row.doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")))
    kept_lines = F.array_join(F.filter(_lines(F.col("row.text")), lambda x: ~F.array_contains("common_lines", _line_hash(x))), "\n")
    text = F.when(F.size("common_lines") > 0, kept_lines).otherwise(F.col("row.text"))
    changed = {"text": text} | ({"n_chars": F.length(text).cast("long")} if "n_chars" in documents.columns else {})
    return passed.select(*(changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in documents.columns))
