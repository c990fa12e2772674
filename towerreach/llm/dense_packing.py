"""Packing of tokenised documents into as few sequences as possible.

Only the number of pieces of each length matters for how well they fit, and
there are at most ``size`` lengths. The driver therefore plans with that
histogram alone. Its linear program has a variable for each configuration, a
set of lengths that fits one sequence. It is solved by multiplicative weights:

1. Every length has a price, which falls as its pieces are placed.
2. A knapsack over the prices finds the most valuable configuration and, from
   the same table, the best one around each length.
3. Those close to the best are used for a share of the pieces left, always a
   whole number of times, so that the solution is rounded as it grows.

The few pieces that no whole step fits any more are placed best-fit, longest
first. Tasks then look up their pieces' places in the plan: a piece's number
among those of its length decides its place.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from towerreach.llm.tokens import read_tokenizer, shared_encoder
from towerreach.llm.words import parts
from towerreach.sources.files import fresh_dir

_PIECE = "part bigint, nth bigint, doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
_PLACED = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"

#: How often one configuration is used: {length: copies} in each of so many sequences.
Plan = list[tuple[int, dict[int, int]]]


def knapsack(values: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """The best value for each room up to ``len(values) - 1``, and the length to take first (0: leave one token free).

    ``values[n]`` is the value of a piece of n tokens; any number of each may be taken.
    """
    size = len(values) - 1
    best, take = np.zeros(size + 1), [0] * (size + 1)  # best is kept in descending order of room
    for room in range(1, size + 1):
        value = best[size - room + 1 :] + values[1 : room + 1]
        length = int(value.argmax())
        best[size - room] = best[size - room + 1]
        if value[length] > best[size - room]:
            best[size - room], take[room] = value[length], length + 1
    return best[::-1], take


def _around(length: int, take: list[int]) -> dict[int, int]:
    """The best configuration that holds a piece of ``length``."""
    found, room = {length: 1}, len(take) - 1 - length
    while room:
        if take[room]:
            found[take[room]] = found.get(take[room], 0) + 1
        room -= take[room] or 1
    return found


def _best_fit(left: np.ndarray) -> Plan:
    """Best-fit with the longest pieces first; equal sequences are handled together."""
    size = len(left) - 1
    rooms: list[int] = []  # ascending
    filled: dict[int, Plan] = {}

    def keep(room: int, count: int, content: dict[int, int]) -> None:
        if room not in filled:
            insort(rooms, room)
        filled.setdefault(room, []).append((count, content))

    for length in range(size, 0, -1):
        number = int(left[length])
        while number:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                each = min(size // length, number)
                keep(size - each * length, number // each, {length: each})
                number %= each
                continue
            room = rooms[at]
            count, content = filled[room].pop()
            if not filled[room]:
                del filled[room], rooms[at]
            used = min(count, number)
            if used < count:
                keep(room, count - used, content)
            keep(room - length, used, {**content, length: content.get(length, 0) + 1})
            number -= used
    return [entry for entries in filled.values() for entry in entries]


def plan_sequences(counts: np.ndarray, share: float = 0.25, rate: float = 0.1, tolerance: float = 0.002, rounds: int = 200) -> Plan:
    """Configurations that together hold ``counts[n]`` pieces of n tokens, in few sequences of ``len(counts) - 1``.

    Each step uses a configuration for ``share`` of what it could hold;
    ``rate`` says how fast prices fall, ``tolerance`` how far below the best a
    configuration may be, and ``rounds`` how often prices are set. The plan's
    size depends on these and the sequences' length, not on the number of pieces.
    """
    size, left = len(counts) - 1, counts.astype(np.int64).copy()
    plan: Plan = [(int(left[size]), {size: 1})] if left[size] else []
    left[size] = 0
    lengths = np.arange(size + 1)
    # Long pieces are worth a little more for each token: short ones fill gaps to the end.
    worth = lengths * (1 + 0.05 * lengths / size)
    for _ in range(rounds):
        there = left > 0
        values = np.where(there, worth * np.exp(-rate * (1 - left / np.maximum(counts, 1))), -np.inf)
        best, take = knapsack(values)
        good = np.flatnonzero(there & (values + best[size - lengths] >= (1 - tolerance) * best[size]))
        moved = False
        for length in good[::-1].tolist():
            found = _around(length, take)
            most = min(int(left[n]) // copies for n, copies in found.items())
            if most:
                times, moved = max(1, int(share * most)), True
                for n, copies in found.items():
                    left[n] -= times * copies
                plan.append((times, found))
        if not moved:
            break
    return plan + _best_fit(left)


def _slots(plan: Plan) -> dict[int, np.ndarray]:
    """For each length, the places of its pieces: first number, copies in a sequence, first sequence, offset."""
    slots: dict[int, list] = {}
    used: dict[int, int] = {}
    sequence = 0
    for times, found in plan:
        offset = 0
        for length, copies in found.items():
            slots.setdefault(length, []).append((used.get(length, 0), copies, sequence, offset))
            used[length] = used.get(length, 0) + times * copies
            offset += length * copies
        sequence += times
    return {length: np.array(rows, dtype=np.int64).T for length, rows in slots.items()}


def _cut(tokenizer: str, end_id: int, size: int, with_tokens: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part_no = shared_encoder(tokenizer, end_id), TaskContext.get().partitionId()
        seen = np.zeros(size + 1, dtype=np.int64)
        for part in parts(batches, 2 << 20):
            ids, bounds = encoder.encode(part["text"])
            totals = np.diff(bounds)
            number = -(-totals // size)
            before = np.cumsum(number) - number
            piece = np.arange(number.sum()) - np.repeat(before, number)
            # Only the first piece may be shorter.
            head = np.repeat(totals - (number - 1) * size, number)
            start = np.where(piece == 0, 0, head + (piece - 1) * size)
            length = np.where(piece == 0, head, size)
            at = np.repeat(bounds[:-1], number) + start
            # Pieces of one length are numbered in the order in which they come.
            order = np.argsort(length, kind="stable")
            kinds, first, counts = np.unique(length[order], return_index=True, return_counts=True)
            nth = np.empty(len(length), dtype=np.int64)
            nth[order] = np.arange(len(length)) - np.repeat(first, counts) + seen[length[order]]
            seen[kinds] += counts
            raw = memoryview(ids.astype("<u4").tobytes())
            columns = {
                "part": pa.array(np.full(len(length), part_no)),
                "nth": pa.array(nth),
                "doc_id": part["doc_id"].take(pa.array(np.repeat(np.arange(len(part)), number))),
                "piece": pa.array(piece.astype(np.int32)),
                "start": pa.array(start),
                "length": pa.array(length),
                "ids_crc32": pa.array([zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(at.tolist(), (at + length).tolist())], pa.int64()),
            }
            if with_tokens:
                columns["tokens"] = pa.ListArray.from_arrays(pa.array(np.append(at, len(ids)).astype(np.int32)), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return cut


def _place(slots):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, nth = batch["length"].to_numpy(), batch["nth"].to_numpy()
            sequence, offset = np.empty(len(length), dtype=np.int64), np.empty(len(length), dtype=np.int64)
            order = np.argsort(length, kind="stable")
            kinds, first = np.unique(length[order], return_index=True)
            for kind, own in zip(kinds.tolist(), np.split(order, first[1:])):
                start, copies, in_sequence, at = slots.value[kind]
                row = np.searchsorted(start, nth[own], "right") - 1
                sequence[own] = in_sequence[row] + (nth[own] - start[row]) // copies[row]
                offset[own] = at[row] + (nth[own] - start[row]) % copies[row] * kind
            kept = [c for c in batch.schema.names if c != "nth"]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(sequence), pa.array(offset)], names=[*kept, "sequence_id", "offset"])

    return place


def pack_densely(documents: DataFrame, tokenizer: str | None = None, end_id: int = 0, size: int = 2048, with_tokens: bool = True) -> DataFrame:
    """Pieces of documents (``doc_id``, ``text``), placed in few sequences of at most ``size`` tokens.

    A document's ids end with ``end_id``. Only documents of over ``size`` ids
    are cut, into pieces of ``size``, of which the first may be shorter.
    Returns for each piece: ``doc_id``; ``piece``, from 0; ``start``, its place
    among the document's ids; ``length``; ``ids_crc32`` of its ids as
    little-endian unsigned 32-bit integers; ``sequence_id``; ``offset`` in the
    sequence; and, ``with_tokens``, its ids as ``tokens``.

    A null or empty text is the end id alone. Repeated rows are packed each on
    its own; a null ``doc_id`` stays null. No documents give no pieces.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    tokens = ", tokens array<int>" if with_tokens else ""
    path = fresh_dir(spark, "pieces")
    texts.mapInArrow(_cut(read_tokenizer(tokenizer), end_id, size, with_tokens), _PIECE + tokens).write.parquet(path)
    pieces = spark.read.schema(_PIECE + tokens).parquet(path)
    by_part = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    counts = np.zeros(size + 1, dtype=np.int64)
    for row in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most ``size`` rows
        counts[row.length] = row.n
    slots = spark.sparkContext.broadcast(_slots(plan_sequences(counts)))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = by_part.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = pieces.join(before, ["part", "length"]).withColumn("nth", F.col("nth") + F.col("before"))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", *(["tokens"] if with_tokens else []), "nth"]
    placed = numbered.select(*columns).mapInArrow(_place(slots), _PLACED.replace(", sequence_id", f"{tokens}, sequence_id"))
    return placed.select(*(c.split(" ")[0] for c in _PLACED.split(", ")), *(["tokens"] if with_tokens else []))
