"""What each quality filter removes, by the order in which filters run.

A document's mask says which filters it fails. Whatever the order, the mask
alone decides at which step the document goes. So every mask is mapped to one
big integer with a field for each step of each order, in which the step that
removes the document holds 1. Adding up these integers counts all steps of all
orders at once, and fields are wide enough never to run over into the next.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerreach.llm.words import NOT_BLANK, hash_pieces, parts, text_bytes, word_starts
from towerreach.sources.files import fresh_dir

FILTERS = "ABCDE"
_COPIED = 1 << FILTERS.index("E")
_ORDERS = ["".join(order) for order in permutations(FILTERS)]
_STEPS = [(order, step) for order in _ORDERS for step in range(len(FILTERS))]
#: No count of rows needs more.
_FIELD_BITS = 64

_UPPER = np.array([65 <= b <= 90 for b in range(256)])
_SYMBOL = np.array([chr(b) in "#$%&*|" for b in range(256)])
_STARTS_CHARACTER = np.array([b & 0xC0 != 0x80 for b in range(256)])

_RESULT = (
    "part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, "
    "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint"
)


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[bounds])


def failures(column: pa.Array) -> np.ndarray:
    """The mask of each text for all filters but the one for copies, which needs the whole table."""
    data, bounds = text_bytes(column)
    starts = word_starts(NOT_BLANK[data], bounds)
    firsts = np.searchsorted(starts, bounds)
    words, hashes = np.diff(firsts), hash_pieces(data, starts, NOT_BLANK)
    owner = np.repeat(np.arange(len(words)), words)
    order = np.lexsort((hashes, owner))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    distinct = _per_text(new, firsts)
    failed = [
        words < 50,
        100 * distinct < 65 * words,
        100 * _per_text(_UPPER[data], bounds) > 5 * _per_text(_STARTS_CHARACTER[data], bounds),
        _per_text(_SYMBOL[data], bounds) > 0,
    ]
    return sum(f.astype(np.int32) << k for k, f in enumerate(failed))


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts(batches):
        masks = pa.array(failures(part["text"]), pa.int32())
        yield pa.RecordBatch.from_arrays([part["doc_id"], part["part"], part["digest"], masks], names=["doc_id", "part", "digest", "mask"])


def _outcomes() -> list[int]:
    """For each mask the integer whose field for a step holds 1 if that step removes the document."""
    found = []
    for mask in range(1 << len(FILTERS)):
        total = 0
        for at, (order, step) in enumerate(_STEPS):
            failed = [bool(mask >> FILTERS.index(letter) & 1) for letter in order[: step + 1]]
            total |= (failed[-1] and not any(failed[:-1])) << _FIELD_BITS * at
        found.append(total)
    return found


def _unpack(total: int) -> np.ndarray:
    return np.frombuffer(total.to_bytes(len(_STEPS) * _FIELD_BITS // 8, "little"), dtype="<i8").reshape(-1, len(FILTERS))


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    outcomes = _outcomes()
    letters = np.array([[FILTERS.index(letter) for letter in order] for order in _ORDERS])
    for batch in batches:
        for row in batch.to_pylist():
            removed, good, toxic = (_unpack(sum(m[name] * outcomes[m["mask"]] for m in row["masks"])) for name in ("n", "good", "toxic"))
            rows = sum(m["n"] for m in row["masks"])
            fails, alone, shapley = (np.zeros(len(FILTERS), dtype=np.int64) for _ in range(3))
            for m in row["masks"]:
                for k in range(len(FILTERS)):
                    fails[k] += m["n"] * (m["mask"] >> k & 1)
                    alone[k] += m["n"] * (m["mask"] == 1 << k)
            np.add.at(shapley, letters, removed)
            values = [rows - np.cumsum(removed, axis=1), removed, fails[letters] - removed, alone[letters], good, toxic, shapley[letters]]
            names = [pa.array([row["part"]] * len(_STEPS), pa.string()), pa.array([o for o, _ in _STEPS]), pa.array([s + 1 for _, s in _STEPS], pa.int32())]
            yield pa.RecordBatch.from_arrays([*names, *(pa.array(v.ravel(), pa.int64()) for v in values)], names=re.findall(r"(\w+) \w+", _RESULT))


def audit_filters(documents: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """What five filters do to ``documents`` (``doc_id``, ``text``, ``part``), in each of their 120 orders.

    A text fails filter A with under 50 words; B with under 65 distinct words
    in 100; C with over 5 capital letters (A-Z) in 100 characters; D with one
    of ``#$%&*|``; E if a smaller ``doc_id`` has the same text, whether that
    document is removed or not. Words are separated by ASCII white space.

    Returns a row for each part, ``filter_order`` and ``step`` (from 1): the
    documents ``kept`` after the step and ``removed`` by it; ``redundant``,
    those that fail its filter but had gone before; ``unique_fails``, which
    fail no other filter; ``good_lost`` and ``toxic_lost``, removed here and
    labelled ``quality`` = 1 or ``toxic`` = 1; and ``shapley``, the documents
    that the filter removes in all orders together.

    A null text is empty and a null part is ''. A null ``doc_id`` counts as
    the largest. A document labelled more than once has a label if any row
    says so. Without documents there are no rows.
    """
    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.unhex(F.md5(F.coalesce(F.col("text").cast("string"), F.lit("")))).alias("digest"),
        F.col("text").cast("string").alias("text"),
    )
    path = fresh_dir(documents.sparkSession, "masks")
    rows.mapInArrow(_judge, "doc_id bigint, part string, digest binary, mask int").write.parquet(path)
    judged = documents.sparkSession.read.parquet(path).withColumn("place", F.coalesce("doc_id", F.lit((1 << 63) - 1)))
    # The key of the join holds the document, so that copies of one text spread over all tasks.
    first = judged.groupBy("digest").agg(F.min("place").alias("place")).withColumn("is_first", F.lit(True))
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    copied = F.when(F.col("is_first").isNull(), F.lit(_COPIED)).otherwise(F.lit(0))
    full = judged.join(first, ["digest", "place"], "left").join(known, "doc_id", "left")
    by_mask = full.groupBy("part", F.col("mask").bitwiseOR(copied).alias("mask")).agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")
    )
    # At most 32 masks for each part.
    masks = by_mask.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("masks"))
    return masks.mapInArrow(_sum_up, _RESULT)
