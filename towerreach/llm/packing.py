"""Packing of tokenised documents into sequences of fixed length.

Every task keeps a fixed number of open windows. A document's full-length
pieces are sequences of their own; what remains goes to the window that it
fills best. When none has room, the fullest window is emitted, topped up with
the head of the piece unless only a few tokens are free. Windows still open at
the end of a task are merged with those of other tasks.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerreach.llm.tokens import read_tokenizer, shared_encoder
from towerreach.llm.words import parts
from towerreach.sources.files import fresh_dir

_PIECE = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint, is_open boolean, tokens array<int>"
_MERGED_FIRST = 1 << 62
_ROWS = 4096


class _Packer:
    """Open windows of one task. An item is a list of pieces (doc_id, start, tokens, doc_tokens)."""

    def __init__(self, size: int, windows: int, max_padding: int, first_id: int):
        self.size, self.windows, self.max_padding, self.next_id = size, windows, max_padding, first_id
        self.open: list[tuple[int, int]] = []  # free tokens and window, ascending
        self.pieces: dict[int, list] = {}
        self.done: list[tuple] = []

    def _emit(self, pieces: list, is_open: bool = False) -> None:
        offset = 0
        for doc_id, start, tokens, doc_tokens in pieces:
            self.done.append((doc_id, start, tokens, doc_tokens, self.next_id, offset, is_open))
            offset += len(tokens)
        self.next_id += 1

    def _close_fullest(self) -> None:
        self._emit(self.pieces.pop(self.open.pop(0)[1]))

    def add(self, item: list) -> None:
        length = sum(len(p[2]) for p in item)
        while length:
            at = bisect_left(self.open, (length, -1))
            if at < len(self.open):
                free, window = self.open.pop(at)
                self.pieces[window] += item
                if free == length:
                    self._emit(self.pieces.pop(window))
                else:
                    insort(self.open, (free - length, window))
                return
            if len(self.open) < self.windows:
                window = max(self.pieces, default=-1) + 1
                self.pieces[window] = list(item)
                insort(self.open, (self.size - length, window))
                return
            if self.open[0][0] > self.max_padding:
                head, item = self._cut(item, self.open[0][0])
                self.pieces[self.open[0][1]] += head
                length -= self.open[0][0]
            self._close_fullest()

    @staticmethod
    def _cut(item: list, room: int) -> tuple[list, list]:
        head, rest = [], []
        for doc_id, start, tokens, doc_tokens in item:
            if room:
                head.append((doc_id, start, tokens[:room], doc_tokens))
            if len(tokens) > room:
                rest.append((doc_id, start + room, tokens[room:], doc_tokens))
            room = max(0, room - len(tokens))
        return head, rest

    def leave(self) -> None:
        """Hand the open windows on, to be merged with those of other tasks."""
        for _, window in self.open:
            self._emit(self.pieces[window], is_open=True)
        self.open, self.pieces = [], {}

    def finish(self) -> None:
        """Fill the fullest windows from the emptiest until one is left."""
        while len(self.open) > 1:
            free, window = self.open.pop(0)
            _, emptiest = self.open.pop()
            head, rest = self._cut(self.pieces.pop(emptiest), free)
            self.pieces[window] += head
            left = free - sum(len(p[2]) for p in head)
            if left:
                insort(self.open, (left, window))
            else:
                self._emit(self.pieces.pop(window))
                if rest:
                    self.pieces[emptiest] = rest
                    insort(self.open, (self.size - sum(len(p[2]) for p in rest), emptiest))
        while self.open:
            self._close_fullest()

    def rows(self) -> pa.RecordBatch:
        done, self.done = self.done, []
        tokens = [p[2] for p in done]
        bounds = np.concatenate(([0], np.cumsum([len(t) for t in tokens], dtype=np.int64))).astype(np.int32)
        flat = np.concatenate(tokens).astype(np.int32) if tokens else np.zeros(0, dtype=np.int32)
        long = lambda values: pa.array(values, pa.int64())
        columns = {
            "doc_id": long([p[0] for p in done]),
            "start": long([p[1] for p in done]),
            "length": long([len(t) for t in tokens]),
            "ids_crc32": long([zlib.crc32(t.astype("<u4").tobytes()) for t in tokens]),
            "doc_tokens": long([p[3] for p in done]),
            "sequence_id": long([p[4] for p in done]),
            "offset": long([p[5] for p in done]),
            "is_open": pa.array([p[6] for p in done], pa.bool_()),
            "tokens": pa.ListArray.from_arrays(pa.array(bounds), pa.array(flat)),
        }
        return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def _pack(tokenizer: str, end_id: int, size: int, windows: int, max_padding: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer, end_id)
        packer = _Packer(size, windows, max_padding, TaskContext.get().partitionId() << 36)
        for part in parts(batches, 1 << 20):
            ids, bounds = encoder.encode(part["text"])
            for doc_id, first, stop in zip(part["doc_id"].to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                number = stop - first
                for at in range(0, number, size):
                    piece = (doc_id, at, ids[first + at : min(first + at + size, stop)], number)
                    if len(piece[2]) == size:
                        packer._emit([piece])
                    else:
                        packer.add([(doc_id, at, piece[2].copy(), number)])
                if len(packer.done) >= _ROWS:
                    yield packer.rows()
            yield packer.rows()
        packer.leave()
        yield packer.rows()

    return pack


def _merge(size: int, windows: int, max_padding: int):
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(size, windows, max_padding, _MERGED_FIRST + (TaskContext.get().partitionId() << 36))
        item, current = [], None
        for batch in batches:
            bounds, flat = batch["tokens"].offsets.to_numpy(), batch["tokens"].values.to_numpy()
            columns = (batch[c].to_pylist() for c in ("sequence_id", "doc_id", "start", "doc_tokens"))
            for n, (window, doc_id, start, doc_tokens) in enumerate(zip(*columns)):
                if window != current and item:
                    packer.add(item)
                    item = []
                current = window
                item.append((doc_id, start, flat[bounds[n] : bounds[n + 1]].copy(), doc_tokens))
            yield packer.rows()
        if item:
            packer.add(item)
        packer.finish()
        yield packer.rows()

    return merge


def pack_documents(documents: DataFrame, tokenizer: str | None = None, end_id: int = 0, size: int = 1024, windows: int = 64, max_padding: int = 4, merged_tokens: int = 1 << 24) -> DataFrame:
    """Pieces of documents (``doc_id``, ``text``), placed in sequences of at most ``size`` tokens.

    Returns for each piece: ``doc_id``; ``start``, its place among the
    document's ids; ``length``; ``ids_crc32`` of its ids as little-endian
    unsigned 32-bit integers; ``doc_tokens`` with the end id; ``sequence_id``;
    ``offset`` in the sequence; and ``tokens``. Every id of every document is
    in exactly one piece. Trainers pad sequences to ``size``: at most
    ``max_padding`` tokens each, but for one sequence of each merging task.

    A null or empty text is the end id alone. Repeated rows are packed each
    on its own; a null ``doc_id`` stays null. No documents give no pieces.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    path = fresh_dir(spark, "packed")
    pack = _pack(read_tokenizer(tokenizer), end_id, size, windows, max_padding)
    texts.mapInArrow(pack, _PIECE).write.partitionBy("is_open").parquet(path)
    stored = spark.read.schema(_PIECE).parquet(path)
    left = stored.where("is_open")
    tasks = 1 + (left.agg(F.sum("length")).first()[0] or 0) // merged_tokens
    # Whole windows go to one task each, in an order that a repeated task finds again.
    by_window = left.repartition(tasks, "sequence_id").sortWithinPartitions("sequence_id", "offset")
    merged = by_window.select(*(c.split(" ")[0] for c in _PIECE.split(", "))).mapInArrow(_merge(size, windows, max_padding), _PIECE)
    return stored.where("not is_open").unionByName(merged).drop("is_open")
