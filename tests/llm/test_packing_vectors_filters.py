"""Dense packing, vector codes and the filter audit against plain-Python versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from towerreach.llm import dense_packing, filter_audit, tokens, vector_codes

DOCUMENT = "doc_id long, text string, source string"


def _planned(plan):
    total = Counter()
    for times, found in plan:
        for length, copies in found.items():
            total[length] += times * copies
    return total


@pytest.mark.parametrize("low, high, number", [(1, 2048, 3000), (500, 800, 5000), (1500, 2048, 400), (1, 5, 10**9), (2048, 2048, 7), (700, 700, 1)])
def test_plan_holds_every_piece_in_few_sequences(low, high, number):
    lengths = range(low, high + 1)
    counts = np.zeros(2049, dtype=np.int64)
    for length in lengths:
        counts[length] = -(-number // len(lengths))
    plan = dense_packing.plan_sequences(counts)
    assert _planned(plan) == {n: counts[n] for n in lengths}
    assert all(times > 0 and sum(n * c for n, c in found.items()) <= 2048 for times, found in plan)
    # No packing can use fewer: neither by the sum of lengths nor by pieces of over half a sequence.
    least = max(math.ceil(counts @ np.arange(2049) / 2048), counts[1025:].sum(), math.ceil(counts[683:].sum() / 2) if low > 682 else 0)
    used = sum(times for times, _ in plan)
    assert used <= 1.05 * least + 1 and len(plan) < 40_000


def test_knapsack_equals_trying_all_pairs():
    values = np.array([-np.inf, 1.0, 2.5, -np.inf, 5.5, 0.1])
    best, _ = dense_packing.knapsack(values)
    assert best.tolist() == [0, 1, 2.5, 3.5, 5.5, 6.5]


def test_dense_packing_places_every_id_once(spark, sf001):
    table = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    odd = [(-1, None), (-2, ""), (-3, "word " * 9000), (-4, "same"), (-4, "same"), (None, "no id")]  # made up
    documents = table.union(spark.createDataFrame(odd, "doc_id long, text string")).withColumn("length", F.lit("mine")).repartition(3)
    rows = dense_packing.pack_densely(documents).collect()
    tokenizer = Tokenizer.from_str(tokens.read_tokenizer())
    expected = Counter()
    for doc in documents.collect():
        ids = [*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 0]
        head = len(ids) % 2048
        cuts = [0, *range(head or 2048, len(ids) + 1, 2048)]
        expected.update((doc.doc_id, k, a, tuple(ids[a:b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:])))
    assert Counter((r.doc_id, r.piece, r.start, tuple(r.tokens)) for r in rows) == expected
    assert all(r.length == len(r.tokens) and r.ids_crc32 == zlib.crc32(np.array(r.tokens, dtype="<u4").tobytes()) for r in rows)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [at for at, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))] and sum(places[-1]) <= 2048
    assert len(sequences) <= sum(r.length for r in rows) / 2048 + 3
    slim = dense_packing.pack_densely(documents, with_tokens=False)
    assert "tokens" not in slim.columns and slim.count() == len(rows)
    assert dense_packing.pack_densely(documents.limit(0)).count() == 0


def _codes(rows, parts, entries, rounds):
    kept = sorted((r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[0])
    vectors = [[[math.floor(256 * x) for x in v[p * len(v) // parts : (p + 1) * len(v) // parts]] for p in range(parts)] for _, v, _ in kept]
    books = [[v[p] for v in vectors[:entries]] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    assign = lambda: [[min((far(v[p], e), k) for k, e in enumerate(books[p])) for p in range(parts)] for v in vectors]
    for _ in range(rounds):
        found = assign()
        for p in range(parts):
            members = defaultdict(list)
            for v, own in zip(vectors, found):
                members[own[p][1]].append(v[p])
            for k, group in members.items():
                books[p][k] = [sum(x) // len(group) for x in zip(*group)]
    found, by_label = assign(), Counter()
    for (_, _, label), own in zip(kept, found):
        by_label[label] += sum(d for d, _ in own)
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return {r[0]: ("".join(f"{k:02x}" for _, k in own), sum(d for d, _ in own), by_label[r[2]], digest) for r, own in zip(kept, found)}


@pytest.mark.parametrize("parts, entries, rounds", [(4, 64, 2), (2, 16, 6), (8, 3, 1)])
def test_vector_codes_equal_full_search(spark, parts, entries, rounds):
    dice = random.Random(parts)
    rows = [(n, [dice.gauss(n % 5, 1) * 0.1 for _ in range(16)], n % 3 or None) for n in range(300)]
    # Made up: ties, equal vectors, large values and vectors that are left out.
    rows += [(1000 + n, [0.0] * 16, 1) for n in range(20)] + [(2000, [100000.0, -100000.0] * 8, 2), (2001, None, 1), (2002, [float("nan")] * 16, 1), (2003, [None, *[0.0] * 15], 1), (2004, [float("-inf")] * 16, None), (2005, [], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("code", F.lit("mine")).repartition(3)
    stored = [tuple(r) for r in table.select("vec_id", "embedding", "label").collect()]
    found = vector_codes.compress_vectors(table, parts, entries, rounds).collect()
    assert {r.vec_id: tuple(r)[1:] for r in found} == _codes(stored, parts, entries, rounds)


def test_vector_codes_of_few_or_no_vectors(spark):
    kind = "vec_id long, embedding array<float>, label int"
    assert vector_codes.compress_vectors(spark.createDataFrame([], kind)).collect() == []
    rows = [(5, [0.5] * 16, None), (5, [0.5] * 16, None), (6, [1.0] * 16, 1), (7, [1.0] * 3, 1)]
    found = vector_codes.compress_vectors(spark.createDataFrame(rows, kind)).collect()
    assert sorted((r.vec_id, r.code, r.error) for r in found) == [(5, "00" * 16, 0)] * 2 + [(6, "02" * 16, 0)]
    with pytest.raises(ValueError):
        vector_codes.compress_vectors(spark.createDataFrame(rows, kind), parts=5)


def _audit(documents, labels):
    first = {}
    for i, text, _ in documents:
        first[text or ""] = min(math.inf if i is None else i, first.get(text or "", math.inf))
    rows = []
    for i, text, part in documents:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": re.search("[#$%&*|]", text) is not None,
            "E": first[text] < (math.inf if i is None else i),
        }
        rows.append((part or "", fails, labels.get(i, (None, None))))
    result, shapley = defaultdict(lambda: [0] * 6), Counter()
    for order in map("".join, permutations("ABCDE")):
        for part, fails, (quality, toxic) in rows:
            gone = False
            for step, letter in enumerate(order, 1):
                counts = result[part, order, step]
                here = fails[letter] and not gone
                gone = gone or here
                for k, flag in enumerate((not gone, here, fails[letter] and not here, sum(fails.values()) == fails[letter] == 1, here and quality == 1, here and toxic == 1)):
                    counts[k] += flag
                shapley[part, letter] += here
    return {key: (*counts, shapley[key[0], key[1][key[2] - 1]]) for key, counts in result.items()}


def test_filter_audit_equals_running_all_orders(spark, sf001):
    table = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "source")
    prose = " ".join(f"word{n}" for n in range(60))
    # Made up: copies, empty texts, characters of several bytes and ids that repeat or are missing.
    odd = [(-9, None, None), (-8, "", ""), (-7, prose, "a"), (-6, prose, None), (-6, prose, "a"), (-7, prose, "b"), (None, prose, "a"), (None, "É" * 40 + "AB", "a"), (-5, "é " * 3000 + "$", "a"), (-4, "X y " * 50, "b")]
    documents = table.union(spark.createDataFrame(odd, DOCUMENT)).withColumn("mask", F.lit("mine")).repartition(3)
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality", "toxic")
    labels = labels.union(spark.createDataFrame([(-6, 1, None), (-7, None, 1)], "doc_id long, quality int, toxic int"))
    found = filter_audit.audit_filters(documents, labels).collect()
    expected = _audit([(r.doc_id, r.text, r.source) for r in documents.collect()], {r.doc_id: (r.quality, r.toxic) for r in labels.collect()})
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == expected and len(found) == len(expected)
    assert filter_audit.audit_filters(documents.limit(0), labels).collect() == []
