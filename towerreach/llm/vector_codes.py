"""Compression of vectors: each part of a vector becomes the number of the nearest entry in a codebook.

Codebooks are trained by k-means for each part. Between passes, every part
keeps its closest entries with a lower bound on the distance to each, and one
outer bound on the distance to all others. When entries move, bounds shrink by
how far they moved. A part whose own entry is nearer than every bound stays
where it is. Only for the others are exact distances computed: to the entries
kept and, if the outer bound asks for it, to the whole codebook. How many
entries are kept adapts to how many the last pass needed.

Vectors are scaled to integers, so all distances that decide are exact.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerreach.sources.files import fresh_dir

SCALE = 256
#: Scaled components beyond this count as this much, so that sums of squares stay exact.
LARGEST = 1 << 27
#: Bounds are stored in steps of 1/64 and at most 65,535 of them: rounded down, a bound stays true.
_STEP, _MOST = 64, 65535
_UP = 1 + 1e-12
#: Parts that needed the whole codebook are counted here.
_ALL = 256
_ROWS = 1 << 13

_STATE = "vec_id bigint, label int, vector binary, near binary, bounds binary, outer binary, sums array<bigint>, is_state boolean"


@dataclass
class Codebooks:
    """``entries`` (parts, entries, components), how far each ``moved`` in the last update, and how many closest ones to keep."""

    entries: np.ndarray
    moved: np.ndarray
    kept: int


def _distances(vectors: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances between (rows, components) and (entries, components)."""
    if max(np.abs(vectors).max(initial=0), np.abs(entries).max(initial=0)) >= 1 << 23:
        return ((vectors[:, None, :] - entries[None]) ** 2).sum(axis=2)
    a, b = vectors.astype(np.float64), entries.astype(np.float64)  # whole numbers, and exact as such
    return ((a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * (a @ b.T)).astype(np.int64)


def _stored(distances: np.ndarray) -> np.ndarray:
    return np.minimum(np.maximum(distances, 0) * _STEP / _UP, _MOST).astype(np.uint16)


def _closest(squared: np.ndarray, kept: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``kept`` closest entries, nearest first and ties by number; bounds on them; and one on all others."""
    order = np.argsort(squared, axis=1, kind="stable")[:, : kept + 1]
    bounds = _stored(np.sqrt(np.take_along_axis(squared, order, axis=1)))
    outer = bounds[:, kept] if squared.shape[1] > kept else np.full(len(squared), _MOST, dtype=np.uint16)
    return order[:, :kept].astype(np.uint8), bounds[:, :kept], outer


@dataclass
class State:
    """A block of vectors (rows, parts, components) with their closest entries and the bounds."""

    vectors: np.ndarray
    near: np.ndarray
    bounds: np.ndarray
    outer: np.ndarray

    @classmethod
    def first(cls, vectors: np.ndarray, books: Codebooks) -> State:
        found = [_closest(_distances(vectors[:, p], book), books.kept) for p, book in enumerate(books.entries)]
        return cls(vectors, *(np.stack(x, axis=1) for x in zip(*found)))

    def _keep(self, kept: int) -> None:
        """Keep fewer entries: the assigned one and those with the least bounds."""
        self.bounds[:, :, 0] = 0
        order = np.argsort(self.bounds, axis=2, kind="stable")
        self.near, self.bounds = (np.take_along_axis(x, order, axis=2) for x in (self.near, self.bounds))
        self.outer = np.minimum(self.outer, self.bounds[:, :, kept])
        self.near, self.bounds = self.near[:, :, :kept], self.bounds[:, :, :kept]

    def update(self, books: Codebooks) -> np.ndarray:
        """Find the nearest entries after they moved; returns how many parts needed 1, 2, ... entries, or all."""
        needed = np.zeros(_ALL + 1, dtype=np.int64)
        if books.kept < self.near.shape[2]:
            self._keep(books.kept)
        for p, entries in enumerate(books.entries):
            vectors, near = self.vectors[:, p], self.near[:, p].astype(np.int64)
            bounds = self.bounds[:, p] / _STEP - books.moved[p][near]
            outer = self.outer[:, p] / _STEP - books.moved[p].max()
            own = np.sqrt(((vectors - entries[near[:, 0]]) ** 2).sum(axis=1)) * _UP
            unsure = np.flatnonzero((own >= bounds[:, 1:].min(axis=1, initial=np.inf)) | (own >= outer))
            needed[1] += len(near) - len(unsure)
            if len(unsure):
                exact = ((vectors[unsure, None] - entries[near[unsure]]) ** 2).sum(axis=2)
                depth = 1 + (own[unsure, None] >= bounds[unsure, 1:]).sum(axis=1)
                order = np.lexsort((near[unsure], exact), axis=1)
                near[unsure] = np.take_along_axis(near[unsure], order, axis=1)
                exact = np.take_along_axis(exact, order, axis=1)
                bounds[unsure] = np.sqrt(exact)
                beyond = np.sqrt(exact[:, 0]) * _UP >= outer[unsure]
                needed += np.bincount(np.where(beyond, _ALL, depth), minlength=_ALL + 1)
                far = unsure[beyond]
            self.near[:, p], self.bounds[:, p], self.outer[:, p] = near, _stored(bounds), _stored(outer)
            if len(unsure) and len(far):
                self.near[far, p], self.bounds[far, p], self.outer[far, p] = _closest(_distances(vectors[far], entries), near.shape[1])
        return needed

    def sums(self, entries: int) -> np.ndarray:
        """For each part and entry, the number of its vectors' parts and their sums."""
        _, parts, components = self.vectors.shape
        slot = (self.near[:, :, 0] + np.arange(parts) * entries).ravel()
        columns = [None, *np.moveaxis(self.vectors.astype(np.float64), 2, 0).reshape(components, -1)]
        return np.stack([np.bincount(slot, weights=c, minlength=parts * entries) for c in columns], axis=1).astype(np.int64)


def _integers(vectors: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(vectors.astype(np.float64) * SCALE), -LARGEST, LARGEST).astype(np.int64)


def _binary(values: np.ndarray) -> pa.Array:
    """One binary value for each row."""
    raw = np.ascontiguousarray(values).tobytes()
    offsets = np.arange(len(values) + 1, dtype=np.int32) * (len(raw) // max(1, len(values)))
    return pa.Array.from_buffers(pa.binary(), len(values), [None, pa.py_buffer(offsets), pa.py_buffer(raw)])


def _array(column: pa.Array, kind: type, *shape: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind).reshape(len(column), *shape).copy()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), _ROWS):
            yield batch.slice(at, _ROWS)


def _read(block: pa.RecordBatch, parts: int) -> State:
    vectors = _array(block["vector"], np.int32, parts, -1).astype(np.int64)
    return State(vectors, _array(block["near"], np.uint8, parts, -1), _array(block["bounds"], np.uint16, parts, -1), _array(block["outer"], np.uint16, parts))


def _rows(block: pa.RecordBatch, state: State) -> pa.RecordBatch:
    columns = [block["vec_id"], block["label"], *map(_binary, (state.vectors.astype(np.int32), state.near, state.bounds, state.outer))]
    empty = pa.nulls(len(block), pa.list_(pa.int64()))
    return pa.RecordBatch.from_arrays([*columns, empty, pa.array([True] * len(block))], names=re.findall(r"(\w+) \S+", _STATE))


def _assign(books: Codebooks, is_first: bool):
    """States of all vectors and, at the end of a task, one row with its sums and how many entries its parts needed."""
    parts, entries, _ = books.entries.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, needed = 0, np.zeros(_ALL + 1, dtype=np.int64)
        for block in _blocks(batches):
            if is_first:
                vectors = block["embedding"].flatten().to_numpy(zero_copy_only=False).reshape(len(block), parts, -1)
                state = State.first(_integers(vectors), books)
            else:
                state = _read(block, parts)
                needed += state.update(books)
            sums = sums + state.sums(entries)
            yield _rows(block, state)
        if not np.isscalar(sums):
            schema = pa.schema([("vec_id", pa.int64()), ("label", pa.int32()), *((n, pa.binary()) for n in ("vector", "near", "bounds", "outer")), ("sums", pa.list_(pa.int64())), ("is_state", pa.bool_())])
            yield pa.RecordBatch.from_pylist([{"sums": [*needed.tolist(), *sums.ravel().tolist()], "is_state": False}], schema=schema)

    return assign


def _encode(books: Codebooks):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            state = _read(block, len(books.entries))
            state.update(books)
            codes = state.near[:, :, 0]
            chosen = books.entries[np.arange(codes.shape[1]), codes]
            errors = ((state.vectors - chosen) ** 2).sum(axis=(1, 2))
            text = pa.array([c.tobytes().hex() for c in codes], pa.string())
            yield pa.RecordBatch.from_arrays([block["vec_id"], block["label"], text, pa.array(errors)], names=["vec_id", "label", "code", "error"])

    return encode


def _moved(books: Codebooks, counted: DataFrame) -> Codebooks:
    """The codebooks after an update from the sums of all tasks, which are as many numbers as one task's."""
    each = counted.select(F.posexplode("sums").alias("at", "n")).groupBy("at").agg(F.sum("n").alias("n"))
    found = np.array([n for _, n in sorted(each.collect())], dtype=np.int64)
    parts, entries, components = books.entries.shape
    needed, sums = found[: _ALL + 1], found[_ALL + 1 :].reshape(parts, entries, components + 1)
    count = sums[:, :, :1]
    new = np.where(count > 0, sums[:, :, 1:] // np.maximum(count, 1), books.entries)
    kept = books.kept
    if needed.sum():
        # Enough for 99 of 100 parts that did not need all entries anyway.
        enough = int(np.searchsorted(np.cumsum(needed[:_ALL]), 0.99 * needed[:_ALL].sum()))
        kept = min(kept, max(enough, entries // 16, 1))
    return Codebooks(new, np.sqrt(((new - books.entries) ** 2).sum(axis=2)) * _UP, kept)


def compress_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> DataFrame:
    """Codes of ``embedding``, each cut into ``parts`` equal parts, with codebooks of up to 256 ``entries``.

    Components are multiplied by 256 and rounded down. The codebooks start as
    the vectors with the smallest ``vec_id`` (equal ones in order of their
    components). In each of ``rounds``, every part is assigned to its nearest
    entry, ties to the lower number, and every entry becomes the mean of its
    parts, rounded down; unused entries stay.

    Returns for each vector: ``vec_id``; ``code``, two hex digits for each
    part; ``error``, the squared distance to what the code stands for;
    ``label_error``, the sum of errors over vectors with the same ``label``,
    null being one; and ``codebooks_sha256`` of the final codebooks.

    Vectors that are null or hold null, NaN or infinite components are left
    out, and so are those of another length than most. If none is left, there
    are no rows. Repeated rows are coded each on its own. Components beyond
    ±524,288 count as that.
    """
    if not 0 < entries <= 256 or rounds < 1:
        raise ValueError("there must be 1 to 256 entries and at least one round")
    spark = vectors.sparkSession
    result = "vec_id bigint, code string, error bigint, label_error bigint, codebooks_sha256 string"
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("int").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"))
    rows = rows.where(F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & (F.size("embedding") > 0))
    usual = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    if usual is None:
        return spark.createDataFrame([], result)
    if usual.n % parts:
        raise ValueError(f"vectors of {usual.n} components cannot be cut into {parts} equal parts")
    rows = rows.where(F.size("embedding") == usual.n)
    first = np.array([r.embedding for r in rows.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).collect()])
    start = _integers(first).reshape(len(first), parts, -1).transpose(1, 0, 2)
    books = Codebooks(start, np.zeros(start.shape[:2]), max(1, len(first) // 8))
    for number in range(rounds):
        path = fresh_dir(spark, "vector-codes")
        rows.mapInArrow(_assign(books, number == 0), _STATE).write.partitionBy("is_state").parquet(path)
        stored = spark.read.schema(_STATE).parquet(path)
        books = _moved(books, stored.where("not is_state"))
        rows = stored.where("is_state").drop("sums", "is_state")
    path = fresh_dir(spark, "vector-codes")
    rows.mapInArrow(_encode(books), "vec_id bigint, label int, code string, error bigint").write.parquet(path)
    coded = spark.read.parquet(path)
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.entries.ravel().tolist())).encode()).hexdigest()
    joined = coded.join(by_label, F.col("label").eqNullSafe(F.col("of")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
