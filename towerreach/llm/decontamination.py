"""Benchmark decontamination with suffix arrays over the training text.

Every task builds a suffix array over the words of its documents, its shard.
A binary search for each suffix of the benchmark items then finds every run of
words that a document shares with an item, and how far the run goes on. No
document leaves its task, so copies and common passages cost no shuffle.

Words are lower-cased (A-Z) runs of ASCII letters, digits and characters
beyond ASCII. A *window* is ``window`` consecutive words of an item; a shorter
item, unless empty, is one window. A document word inside an occurrence of any
window is *hit*. A document is contaminated if at least ``share`` of its words
are hit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerreach.llm.words import ALPHANUMERIC, hash_words, parts
from towerreach.sources.files import work_root

_FOUND = (
    "hits array<struct<start:bigint,stop:bigint>>, items array<string>, n_words bigint, n_hit bigint, n_items bigint, "
    "items_sha256 string, longest struct<item_id:string,item_word:bigint,word:bigint,n_words:bigint>"
)


def _blocks(benchmark: DataFrame, max_bytes: int) -> Iterator[tuple[list, list]]:
    """The items in blocks of about ``max_bytes`` of text, which tasks can hold."""
    ids, texts, size = [], [], 0
    for item, text in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        ids.append(item)
        texts.append(text)
        size += 4 * len(text or "")
        if size >= max_bytes:
            yield ids, texts
            ids, texts, size = [], [], 0
    yield ids, texts


def _ranks(symbols: np.ndarray, longest: int) -> list[np.ndarray]:
    """``ranks[k][i]`` orders the 2**k symbols from i on, up to the longest match asked for."""
    ranks, width = [np.unique(symbols, return_inverse=True)[1].astype(np.int64) + 1], 1
    while width < longest:
        key = ranks[-1] * (ranks[-1].max() + 1)
        key[:-width] += ranks[-1][width:]
        ranks.append(np.unique(key, return_inverse=True)[1].astype(np.int64) + 1)
        width *= 2
    return ranks


def _common(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols the suffixes at ``a`` and ``b`` share from their starts on."""
    a, b, shared = a.copy(), b.copy(), np.zeros(len(a), dtype=np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        inside = (a < len(ranks[0])) & (b < len(ranks[0]))
        same = np.zeros(len(a), dtype=bool)
        same[inside] = ranks[k][a[inside]] == ranks[k][b[inside]]
        a, b, shared = a + (same << k), b + (same << k), shared + (same << k)
    return shared


class _Items:
    """A block of benchmark items, ready to be searched for in a shard."""

    def __init__(self, ids: list, texts: list, window: int):
        self.ids, self.window = ids, window
        hashes, self.bounds = hash_words(pa.array(texts, pa.string()), ALPHANUMERIC, lower=True)
        self.vocabulary, symbols = np.unique(hashes, return_inverse=True)
        counts = np.diff(self.bounds)
        # Symbols 0 and 1 end a run of the documents and an item; they never match each other.
        self.item = np.repeat(np.arange(len(ids)), counts + 1)
        self.word = np.arange(len(self.item)) - np.repeat(self.bounds[:-1] + np.arange(len(ids)), counts + 1)
        self.symbols = np.ones(len(self.item), dtype=np.int64)
        self.symbols[self.word < counts[self.item]] = symbols + 2
        self.left = counts[self.item] - self.word
        self.lengths = np.minimum(counts, window)
        self.shortest = int(self.lengths[counts > 0].min()) if counts.any() else 0
        self.longest = int(counts.max()) if len(counts) else 0
        self.known = np.zeros(1 << 20, dtype=bool)
        self.known[(self.vocabulary & np.uint64(0xFFFFF)).astype(np.int64)] = True

    def find(self, hashes: np.ndarray, bounds: np.ndarray):
        """Runs of document words equal to a window: (document word, length, item) and longest matches.

        The suffix array leaves out words that no item has and runs of fewer
        words than the shortest window, since no window can start there.
        """
        symbols = np.zeros(len(hashes) + 1, dtype=np.int64)
        maybe = np.flatnonzero(self.known[(hashes & np.uint64(0xFFFFF)).astype(np.int64)])
        at = np.minimum(np.searchsorted(self.vocabulary, hashes[maybe]), len(self.vocabulary) - 1)
        exact = self.vocabulary[at] == hashes[maybe]
        symbols[maybe[exact]] = at[exact] + 2
        usable = symbols > 0
        edges = np.unique(np.concatenate((np.flatnonzero(np.diff(usable, prepend=False)), bounds)))
        begin, size = edges[:-1], np.diff(edges)
        fits = usable[begin] & (size >= self.shortest)
        begin, size = begin[fits], size[fits]
        if not len(begin):
            return None
        ends = np.cumsum(size + 1)
        where = np.arange(ends[-1]) + np.repeat(begin - (ends - size - 1), size + 1)
        shard = symbols[np.minimum(where, len(hashes))]
        shard[ends - 1] = 0
        n = len(self.symbols)
        ranks = _ranks(np.concatenate((self.symbols, shard)), max(self.longest, self.window))
        suffixes = n + np.argsort(ranks[-1][n:], kind="stable")
        found = []
        for length in np.unique(self.lengths[self.lengths > 0]):
            k = int(length).bit_length() - 1
            key = ranks[k] * (len(ranks[k]) + 1)
            key[: len(key) - (length - (1 << k))] += ranks[k][length - (1 << k) :]
            own = self.lengths[self.item] == length
            queries = np.flatnonzero(own & (self.left >= length))
            values, which = np.unique(key[queries], return_inverse=True)
            ordered = key[suffixes]
            low, high = np.searchsorted(ordered, values, "left"), np.searchsorted(ordered, values, "right")
            number = high - low
            rows = np.arange(number.sum()) + np.repeat(low - (np.cumsum(number) - number), number)
            place = suffixes[rows]
            items = np.unique(np.stack((which, self.item[queries])), axis=1)
            found.append((place, np.repeat(np.arange(len(values)), number), int(length), items))
        return ranks, where, n, found

    def longest_matches(self, ranks: list[np.ndarray], places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For suffixes of the shard, the item suffix that goes on equal for longest, and how far."""
        items = np.flatnonzero(self.symbols > 1)
        items = items[np.argsort(ranks[-1][items], kind="stable")]
        at = np.searchsorted(ranks[-1][items], ranks[-1][places])
        before, after = items[np.maximum(at - 1, 0)], items[np.minimum(at, len(items) - 1)]
        far, near = _common(ranks, places, before), _common(ranks, places, after)
        return np.where(far > near, before, after), np.maximum(far, near)


def _scan(items: _Items, last: bool):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The items are sorted with each part of the documents, so that parts grow with them.
        for batch in parts(batches, max(4 << 20, 8 * len(items.symbols))):
            hashes, bounds = hash_words(batch["text"], ALPHANUMERIC, lower=True)
            hits, named = batch["hits"].to_pylist(), batch["items"].to_pylist()
            longest = batch["longest"].to_pylist()
            result = items.find(hashes, bounds) if items.shortest else None
            if result:
                ranks, where, n, found = result
                for place, window, length, owners in found:
                    word = where[place - n]
                    document = np.searchsorted(bounds, word, "right") - 1
                    order = np.argsort(word, kind="stable")
                    begins = np.flatnonzero(np.diff(word[order], prepend=-2) != 1)
                    breaks = np.union1d(begins, np.flatnonzero(np.diff(document[order], prepend=-1)))
                    first, final = order[breaks], order[np.append(breaks[1:], len(order)) - 1] if len(order) else order
                    for d, start, stop in zip(document[first].tolist(), word[first].tolist(), (word[final] + length).tolist()):
                        hits[d] = [*(hits[d] or []), {"start": start - int(bounds[d]), "stop": stop - int(bounds[d])}]
                    # Where items overlap, the longest match may start inside a run.
                    partner, shared = items.longest_matches(ranks, place)
                    best = np.lexsort((word, -shared, document))
                    best = best[np.flatnonzero(np.diff(document[best], prepend=-1))]
                    for d, start, item, size in zip(*(x[best].tolist() for x in (document, word, partner, shared))):
                        if longest[d] is None or size > longest[d]["n_words"]:
                            longest[d] = {"item_id": items.ids[items.item[item]], "item_word": int(items.word[item]), "word": start - int(bounds[d]), "n_words": size}
                    pairs = np.unique(np.stack((document, window)), axis=1)
                    low, high = np.searchsorted(owners[0], pairs[1], "left"), np.searchsorted(owners[0], pairs[1], "right")
                    number = high - low
                    rows = np.arange(number.sum()) + np.repeat(low - (np.cumsum(number) - number), number)
                    both = np.unique(np.stack((np.repeat(pairs[0], number), owners[1][rows])), axis=1)
                    for d, item in both.T.tolist():
                        named[d] = [*(named[d] or []), items.ids[item]]
            n_hit, digests = np.zeros(len(batch), dtype=np.int64), []
            for d, (runs, own) in enumerate(zip(hits, named)):
                end = 0
                for run in sorted(runs or [], key=lambda r: r["start"]):
                    n_hit[d] += max(0, run["stop"] - max(end, run["start"]))
                    end = max(end, run["stop"])
                named[d] = sorted({x for x in own or [] if x is not None})
                digests.append(hashlib.sha256(",".join(named[d]).encode()).hexdigest())
            columns = {
                "row": batch["row"],
                "text": pa.nulls(len(batch), pa.string()) if last else batch["text"],
                "hits": pa.array(hits, batch.schema.field("hits").type),
                "items": pa.array(named, batch.schema.field("items").type),
                "n_words": pa.array(np.diff(bounds).astype(np.int64)),
                "n_hit": pa.array(n_hit),
                "n_items": pa.array([len(x) for x in named], pa.int64()),
                "items_sha256": pa.array(digests, pa.string()),
                "longest": pa.array(longest, batch.schema.field("longest").type),
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return scan


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, columns: list[str] | None = None, window: int = 13, one_in: int = 20, max_block_bytes: int = 64 << 20) -> DataFrame:
    """What each document shares with the benchmark; one row for each row of ``documents``.

    Returns ``row`` (a struct of ``columns``, by default all), ``n_words``,
    ``n_hit``, ``n_items`` and ``items`` (identifiers of the items that have
    occurring windows, sorted as strings), ``items_sha256`` (of those, joined
    by commas), ``hits`` (runs of hit words), ``longest`` (the longest verbatim
    match of at least a window, with its places in item and document) and
    ``contaminated``: some word is hit, and at least one in ``one_in``.

    Tasks hold the benchmark in blocks of ``max_block_bytes``. A larger
    benchmark takes one pass for each block, and what was found so far travels
    with the rows through a checkpoint.

    A null or empty text has no words and is clean. An empty benchmark finds
    nothing. Repeated rows of either table are judged alike; an item without
    identifier hits words but is not listed.
    """
    names = columns or documents.columns
    found = documents.select(F.struct(*(F.col(f"`{c}`") for c in names)).alias("row"), F.col("text").cast("string").alias("text"))
    for part in _FOUND.split(", "):
        name, kind = part.split(" ", 1)
        found = found.withColumn(name, F.lit(None).cast(kind))
    blocks = _blocks(benchmark, max_block_bytes)
    block = next(blocks)
    while block:
        after = next(blocks, None)
        found = found.mapInArrow(_scan(_Items(*block, window), last=after is None), found.schema)
        if after:
            work_root(documents.sparkSession)
            found = found.checkpoint()
        block = after
    contaminated = (F.col("n_hit") > 0) & (one_in * F.col("n_hit") >= F.col("n_words"))
    return found.drop("text").withColumn("contaminated", contaminated)


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents, with all their columns, that are not contaminated by the benchmark."""
    return benchmark_overlap(documents, benchmark, **options).where("not contaminated").select("row.*")
