"""Near-duplicate removal by MinHash with tensored tables, confirmed on full sets.

A document's set holds the hashes of its distinct runs of ``shingle`` words
(A-Z lower-cased, separated by white space); a document with fewer words has
one, all its words. Two documents are linked if the Jaccard similarity of their
sets is at least ``percent`` / 100.

Two small collections of ``groups`` half keys each are made from minhashes.
Every pair of half keys, one of either collection, is the key of a table, so
that groups**2 tables need the minhashes of only 2 * groups half keys.

Documents with equal sets count as one class. In each bucket of a table, the
class that shares most half keys with others is the hub, and every other class
of the bucket is compared with it. A bucket of n classes thus gives n - 1
pairs at most, whatever its size. First each class meets its most central hub;
the other hubs are tried only where that left classes of a bucket apart.

Members of buckets that are still in several groups may be similar to each
other and not to the hub. An exact join finds all such pairs: with shingles in
one order for all sets, rare ones first, two similar sets must share one so
early in both that enough can follow. Only pairs from different groups count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerreach.llm.words import NOT_BLANK, hash_words, mix, parts, windows
from towerreach.operators.membership import maybe_among
from towerreach.sources.files import fresh_dir

_PART = 1 << 15
#: Sets with one shingle that a task compares with others; more are dealt over several tasks.
_SALTED = 1000


def _sets(column: pa.Array, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of all texts, sorted within each text, and the texts' bounds."""
    hashes, bounds = hash_words(column, NOT_BLANK, lower=True)
    found, bounds = windows(hashes, bounds, shingle)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        found[a:b].sort()
    first = np.ones(len(found), dtype=bool)
    first[1:] = found[1:] != found[:-1]
    first[bounds[:-1][np.diff(bounds) > 0]] = True
    return found[first], np.concatenate(([0], np.cumsum(first)))[bounds]


def _half_keys(sets: np.ndarray, bounds: np.ndarray, groups: int, rows: int) -> np.ndarray:
    """2 * groups keys for each non-empty set, each made of ``rows`` minhashes."""
    factors = np.random.default_rng(5).integers(1, 1 << 63, size=(2 * groups, rows), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    filled = np.flatnonzero(np.diff(bounds))
    keys = np.zeros((len(filled), 2 * groups), dtype=np.uint64)
    at = 0
    while at < len(filled):
        stop = max(at + 1, int(np.searchsorted(bounds[filled], bounds[filled[at]] + _PART)))
        part = sets[bounds[filled[at]] : bounds[filled[stop - 1] + 1]]
        starts = bounds[filled[at:stop]] - bounds[filled[at]]
        for group in range(2 * groups):
            key = np.full(stop - at, group + 1, dtype=np.uint64)
            for factor in factors[group]:
                key = mix(key * np.uint64(31) + np.minimum.reduceat(part * factor, starts))
            keys[at:stop, group] = key
        at = stop
    return keys


def _signatures(shingle: int, groups: int, rows: int):
    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            sets, bounds = _sets(batch["text"], shingle)
            keys = _half_keys(sets, bounds, groups, rows)
            totals = [np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(x, dtype=np.uint64))) for x in (sets, mix(sets))]
            sizes = np.diff(bounds)
            places = np.concatenate(([0], np.cumsum((sizes > 0) * 2 * groups))).astype(np.int32)
            columns = {
                "doc_id": batch["doc_id"],
                "n_shingles": pa.array(sizes.astype(np.int64)),
                "sum_a": pa.array((totals[0][bounds[1:]] - totals[0][bounds[:-1]]).view(np.int64)),
                "sum_b": pa.array((totals[1][bounds[1:]] - totals[1][bounds[:-1]]).view(np.int64)),
                "half_keys": pa.ListArray.from_arrays(pa.array(places), pa.array(keys.reshape(-1).view(np.int64))),
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return signatures


def _shingles(shingle: int):
    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            sets, bounds = _sets(batch["text"], shingle)
            values = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(sets.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], values], names=["doc_id", "shingles"])

    return shingles


def _stored(frame: DataFrame, label: str) -> DataFrame:
    path = fresh_dir(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def smallest_reachable(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (a, b) reaches: ``node``, ``smallest``.

    Alternates two steps until all nodes point at the smallest of their
    component: every node's larger neighbours, then its smaller ones, are
    linked to the smallest neighbour instead.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("node"), F.least("a", "m").alias("m"))
        larger = both.join(lowest, F.col("a") == F.col("node")).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "node")
        smaller = larger.join(lowest, F.col("a") == F.col("node")).where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = _stored(smaller.unionByName(lowest.select(F.col("node").alias("a"), F.col("m").alias("b"))).distinct(), "links")
        roots = links.select(F.col("b").alias("a")).distinct()
        if links.join(roots, "a", "left_semi").isEmpty():
            return links.select(F.col("a").alias("node"), F.col("b").alias("smallest"))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - both
    return pairs.join(left, "a").join(right, "b").where(100 * both >= percent * union).select("a", "b")


def _apart(pairs: DataFrame, reached: DataFrame) -> DataFrame:
    """The pairs (a, b) that links do not connect so far."""
    for c in ("a", "b"):
        pairs = pairs.join(reached.select(F.col("node").alias(c), F.col("smallest").alias(f"of_{c}")), c, "left")
    return pairs.where("coalesce(of_a, a) != coalesce(of_b, b)").select("a", "b")


def _contested(tables: DataFrame, reached: DataFrame) -> DataFrame:
    """The members, with their group, of buckets that are in several groups."""
    members = tables.join(reached.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("doc_id", "table", F.coalesce("smallest", "doc_id").alias("group"))
    split = members.groupBy("table").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    return members.join(split, "table", "left_semi").select("doc_id", "group").distinct()


def _early_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """The shingles of each set (``doc_id``, ``group``, ``shingles``) that a similar set may share first.

    ``left`` is the number of the set's shingles from this one on, in the order
    of all sets. A set of equal or greater size that is similar shares one with
    ``leading``.
    """
    each = sets.select("doc_id", F.explode("shingles").alias("shingle"))
    shared = each.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    # Shingles of one set only come first; they count, but need no rows.
    own = each.join(shared, "shingle").groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("ordered"))
    own = own.join(sets.select("doc_id", "group", F.size("shingles").alias("size")), "doc_id")
    # A similar set has at least percent % of the size in common with this one.
    last = F.greatest(F.lit(0), F.size("ordered") - F.ceil(F.col("size") * percent / 100) + 1).cast("int")
    own = own.select("doc_id", "group", "size", F.size("ordered").alias("n_shared"), F.posexplode(F.slice("ordered", F.lit(1), last)).alias("place", "x"))
    left = F.col("n_shared") - F.col("place")
    return own.select("doc_id", "group", "size", "x.shingle", left.alias("left"), ((100 + percent) * left >= 2 * percent * F.col("size")).alias("leading"))


def _similar_apart(sets: DataFrame, percent: int) -> DataFrame:
    """All pairs of sets (``doc_id``, ``group``, ``shingles``) from different groups that may be similar enough.

    Of the sets with a shingle, those in its most frequent group meet only the
    others, so that a large group costs no pairs of its own. Frequent shingles
    are salted: one side is dealt over tasks, the other is copied to them.
    """
    early = _stored(_early_shingles(sets, percent), "early")
    in_group = early.groupBy("shingle", "group").agg(F.count("*").alias("n"), F.count_if("leading").alias("n_leading"))
    hot = in_group.groupBy("shingle").agg(F.max(F.struct("n", "group")).alias("most"), F.sum("n").alias("n"), F.sum("n_leading").alias("n_leading"), F.count("*").alias("groups"))
    hot = hot.where("groups > 1 and n_leading > 0").select("shingle", F.col("most.group").alias("main"), F.ceil(F.col("n") / _SALTED).cast("int").alias("salts"))
    rows = early.join(hot, "shingle").withColumn("in_main", F.col("group") == F.col("main"))
    one = rows.where("leading").select("shingle", F.col("in_main").alias("side"), F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt"), *(F.col(c).alias(f"{c}_a") for c in ("doc_id", "group", "size", "left")))
    sides = F.when(F.col("in_main"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    other = rows.select("shingle", F.explode(sides).alias("side"), F.pmod(F.xxhash64("doc_id"), "salts").cast("int").alias("salt"), *(F.col(c).alias(f"{c}_b") for c in ("doc_id", "group", "size", "left")))
    similar = F.expr(f"group_a != group_b and size_a <= size_b and {100 + percent} * least(left_a, left_b) >= {percent} * (size_a + size_b)")
    keys = ["shingle", "side", "salt"]
    met = one.alias("one").join(other.alias("other"), [F.col(f"one.{k}") == F.col(f"other.{k}") for k in keys] + [similar])
    return met.select(F.greatest("doc_id_a", "doc_id_b").alias("a"), F.least("doc_id_a", "doc_id_b").alias("b")).distinct()


def near_duplicate_groups(documents: DataFrame, shingle: int = 5, percent: int = 80, groups: int = 12, rows: int = 4) -> DataFrame:
    """The group of near duplicates that each document (``doc_id``, ``text``) is in.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` reachable over links, its own included) and ``kept``, true for
    that one document. Half keys have ``rows`` minhashes; the chance that two
    documents at 80 % similarity share no table is below 1 in 250, at 85 %
    below 1 in 3,000, and a group is usually held together by many pairs.

    A null or empty text has no shingles and is linked with nothing, as is a
    null ``doc_id``. Rows that repeat a ``doc_id`` share its component.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signatures = "doc_id bigint, n_shingles bigint, sum_a bigint, sum_b bigint, half_keys array<bigint>"
    signed = _stored(texts.mapInArrow(_signatures(shingle, groups, rows), signatures), "signatures")
    same_set = ["n_shingles", "sum_a", "sum_b"]
    filled = signed.where("n_shingles > 0 and doc_id is not null")
    classes = _stored(filled.groupBy(*same_set).agg(F.min("doc_id").alias("first")), "classes")

    keys = signed.join(classes.select(*same_set, F.col("first").alias("doc_id")), [*same_set, "doc_id"], "left_semi")
    keys = keys.select("doc_id", F.posexplode("half_keys").alias("place", "half"))
    shared = keys.groupBy("half").agg(F.count("*").alias("n")).where("n > 1")
    halves = keys.join(shared, "half").groupBy("doc_id").agg(
        F.sum("n").alias("score"),
        F.collect_set(F.when(F.col("place") < groups, F.col("half"))).alias("left"),
        F.collect_set(F.when(F.col("place") >= groups, F.col("half"))).alias("right"),
    )
    table = F.flatten(F.transform("left", lambda a: F.transform("right", lambda b: F.xxhash64(a, b))))
    halves = _stored(halves.where("size(left) > 0 and size(right) > 0"), "halves")
    tables = halves.select("doc_id", "score", F.explode(table).alias("table"))
    hubs = tables.groupBy("table").agg(F.count("*").alias("n"), F.max(F.struct("score", (-F.col("doc_id")).alias("minus_id"))).alias("hub"))
    hubs = hubs.where("n > 1").select("table", F.col("hub.score").alias("hub_score"), (-F.col("hub.minus_id")).alias("b"))
    pairs = tables.select(F.col("doc_id").alias("a"), "table").join(hubs, "table").where("a != b")
    pairs = _stored(pairs.groupBy("a", "b").agg(F.max("hub_score").alias("hub_score")), "pairs")

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = maybe_among(texts, wanted, "doc_id").mapInArrow(_shingles(shingle), "doc_id bigint, shingles array<bigint>")
    sets = _stored(sets.join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "sets")
    central = pairs.groupBy("a").agg(F.max(F.struct("hub_score", "b")).alias("top")).select("a", F.col("top.b").alias("b"))
    links = _stored(_confirmed(central, sets, percent), "links")
    apart = _apart(pairs.select("a", "b"), smallest_reachable(links)).join(central, ["a", "b"], "left_anti")
    links = _stored(links.unionByName(_confirmed(apart, sets, percent)), "links")
    contested = _contested(tables.select("doc_id", "table"), smallest_reachable(links))
    rest = _stored(_similar_apart(sets.join(contested, "doc_id"), percent), "rest")
    reached = smallest_reachable(_stored(links.unionByName(_confirmed(rest, sets, percent)), "links"))

    classes = classes.join(reached, F.col("first") == F.col("node"), "left").select(*same_set, F.coalesce("smallest", "first").alias("component"))
    found = signed.drop("half_keys").join(classes, same_set, "left")
    found = found.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def remove_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """The documents, with all their columns, that are the first of their group of near duplicates."""
    dropped = near_duplicate_groups(documents, **options).where("not kept").select("doc_id").distinct()
    return documents.join(dropped, "doc_id", "left_anti").select(*(documents[f"`{c}`"] for c in documents.columns))
