"""Token files with Simple-8b coding: variable numbers of ids in 64-bit words.

The top four bits of a word, its selector, say how many ids the other 60 bits
hold and how wide each is. Ids are coded in blocks of fixed length; the offset
of every block's first word is stored, so that all blocks are decoded at once.
An id of over 60 bits is an escape: its word holds only the selector, and the
id itself is in a list beside the words.

Files are Parquet tables whose rows hold the words of some consecutive
documents as binary values, so that they can be written to and read from any
store that Spark reaches.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from towerreach.llm.tokens import read_tokenizer, shared_encoder
from towerreach.llm.words import parts

#: Selectors 1 to 14: how many ids of how many bits. 15 marks an escape.
LAYOUTS = ((60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60))
_ESCAPE = 15
_COUNTS = np.array([0, *(n for n, _ in LAYOUTS), 1])
BLOCK = 256

_ROW = "part bigint, first bigint, doc_ids array<bigint>, counts array<bigint>, n_ids bigint, words binary, offsets array<int>, escapes binary"


def encode(ids: np.ndarray) -> tuple[bytes, np.ndarray, bytes]:
    """The words, the offset of each block's first word, and the escaped ids."""
    ids = ids.astype(np.uint64)
    blocks = -(-len(ids) // BLOCK)
    # Zeros after each block let its last word be part full; the decoder knows the block's length.
    padded = np.zeros((blocks, BLOCK + 60), dtype=np.uint64)
    padded[:, :BLOCK].flat[: len(ids)] = ids
    flat, width = padded.reshape(-1), BLOCK + 60
    # How many layouts are too narrow for an id, and the most of them in each run of 2**k ids.
    narrow = flat.astype(np.uint32) if not len(flat) or flat.max() < 1 << 32 else flat
    levels = np.zeros(len(flat), dtype=np.uint8)
    for _, bits in LAYOUTS:
        if bits < 8 * narrow.itemsize:
            levels += narrow >= narrow.dtype.type(1 << bits)
    runs = [levels]
    while len(runs) < 6:
        run, half = runs[-1].copy(), 1 << (len(runs) - 1)
        np.maximum(run[:-half], runs[-1][half:], out=run[:-half])
        runs.append(run)
    best = np.full(len(flat), _ESCAPE, dtype=np.uint8)
    for selector in range(len(LAYOUTS), 0, -1):
        count = LAYOUTS[selector - 1][0]
        run = runs[count.bit_length() - 1]
        rest = count - (1 << (count.bit_length() - 1))
        most = np.maximum(run[: len(run) - rest], run[rest:])[: len(flat) - count + 1]
        best[: len(most)][most < selector] = selector
    at, block, starts, owner = np.arange(blocks) * width, np.arange(blocks), [], []
    ends = np.arange(blocks) * width + np.minimum(BLOCK, len(ids) - np.arange(blocks) * BLOCK)
    while len(at):
        starts.append(at)
        owner.append(block)
        at = at + _COUNTS[best[at]]
        more = at < ends[block]
        at, block = at[more], block[more]
    starts, owner = (np.concatenate(x) if x else np.zeros(0, dtype=np.int64) for x in (starts, owner))
    order = np.argsort(starts, kind="stable")
    starts, owner = starts[order], owner[order]
    selectors = best[starts]
    words = selectors.astype(np.uint64) << np.uint64(60)
    for selector, (count, bits) in enumerate(LAYOUTS, 1):
        own = np.flatnonzero(selectors == selector)
        for k in range(count if len(own) else 0):
            words[own] |= flat[starts[own] + k] << np.uint64(k * bits)
    offsets = np.searchsorted(owner, np.arange(blocks)).astype(np.int32)
    return words.astype("<u8").tobytes(), offsets, flat[starts[selectors == _ESCAPE]].astype("<u8").tobytes()


def decode(words: bytes, offsets: np.ndarray, escapes: bytes, n_ids: int) -> np.ndarray:
    """The ids that ``encode`` was given."""
    words = np.frombuffer(words, dtype="<u8")
    selectors = (words >> np.uint64(60)).astype(np.int64)
    before = np.concatenate(([0], np.cumsum(_COUNTS[selectors])))
    sizes = np.diff(np.append(offsets, len(words)))
    block = np.repeat(np.arange(len(offsets)), sizes)
    place = block * BLOCK + before[:-1] - np.repeat(before[offsets], sizes)
    stop = np.minimum((block + 1) * BLOCK, n_ids)
    ids = np.zeros(n_ids, dtype=np.uint64)
    for selector, (count, bits) in enumerate(LAYOUTS, 1):
        own = np.flatnonzero(selectors == selector)
        mask = np.uint64((1 << bits) - 1)
        for k in range(count if len(own) else 0):
            inside = own[place[own] + k < stop[own]]
            ids[place[inside] + k] = words[inside] >> np.uint64(k * bits) & mask
    ids[place[selectors == _ESCAPE]] = np.frombuffer(escapes, dtype="<u8")
    return ids


def _write(tokenizer: str, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, first, part_no = shared_encoder(tokenizer, end_id), 0, TaskContext.get().partitionId()
        for part in parts(batches, 2 << 20):
            ids, bounds = encoder.encode(part["text"])
            words, offsets, escapes = encode(ids)
            values = (part_no, first, part["doc_id"].to_pylist(), np.diff(bounds).tolist(), len(ids), words, offsets.tolist(), escapes)
            kinds = (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.binary(), pa.list_(pa.int32()), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names=[c.split(" ")[0] for c in _ROW.split(", ")])
            first += len(ids)

    return write


def write_token_files(documents: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 0) -> None:
    """Write the ids of ``text``, each text followed by the end id, in ascending order of ``doc_id``.

    Documents are dealt to files by ranges of ``doc_id``; a null comes first,
    and rows with equal ids are ordered by text. A null text is empty. No
    documents give files without rows.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = texts.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(_write(read_tokenizer(tokenizer), end_id), _ROW).write.parquet(path)


def _read(with_tokens: bool):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = decode(row["words"], np.array(row["offsets"], dtype=np.int64), row["escapes"], row["n_ids"])
                bounds = np.concatenate(([0], np.cumsum(row["counts"]))).astype(np.int32)
                raw = memoryview(ids.astype("<u4").tobytes())
                columns = {
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": pa.array(row["before"] + row["first"] + bounds[:-1].astype(np.int64)),
                    "n_tokens": pa.array(row["counts"], pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())], pa.int64()),
                }
                if with_tokens:
                    columns["tokens"] = pa.ListArray.from_arrays(pa.array(bounds), pa.array(ids.astype(np.int64)))
                yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return read


def read_token_files(spark: SparkSession, path: str, with_tokens: bool = True) -> DataFrame:
    """Documents of token files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32`` and ``tokens``.

    Without ``with_tokens``, the ids are checked and summed up but not returned.
    """
    rows = spark.read.schema(_ROW).parquet(path)
    # One row for each task that wrote, of which there are as many as shuffle partitions.
    files = rows.groupBy("part").agg(F.sum("n_ids").alias("n"))
    in_order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("part", F.coalesce(F.sum("n").over(in_order), F.lit(0)).alias("before"))
    found = rows.join(F.broadcast(files), "part")
    columns = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return found.mapInArrow(_read(with_tokens), columns + (", tokens array<bigint>" if with_tokens else ""))
