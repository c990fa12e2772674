"""URL verdicts and secrets against trying every rule on every row, and what the pipeline keeps."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from towerreach.llm import secrets, tokens, url_filter
from towerreach.sources.files import fresh_dir


def _judged(url, rules):
    """Host, path, rule and verdict, by comparing a URL with all rules."""
    _, there, rest = (url or "").partition("://")
    host, path = re.match(r"([^/?#]*)([^?#]*)", rest if there else "", re.DOTALL).groups()
    host = re.sub("[A-Z]+", lambda m: m[0].lower(), host)
    fits = []
    for verdict, rule in rules:
        name, slash, start = rule.partition("/")
        if ("." + host).endswith("." + name) and path.startswith(slash + start):
            fits.append((name.count("."), len(start), verdict == "block", rule, verdict))
    return (host, path, *(max(fits)[3:] if fits else (None, "allow")))


def test_url_verdicts_equal_trying_all_rules(spark, sf001):
    dice = random.Random(1)
    host = lambda most: ".".join(dice.choice(["a", "b", "com", "ab"]) for _ in range(dice.randint(1, most)))
    path = lambda: "".join("/" + dice.choice(["", "x", "xy", "y", "en"]) for _ in range(dice.randint(1, 3)))
    rules = [(dice.choice(["allow", "block"]), host(3) + path()) for _ in range(150)]
    rules += [("block", rule) for verdict, rule in rules[:20] if verdict == "allow"]
    # Made up, as are the rules.
    urls = [None, "", "a.com/x", "://", "http://", "http://COM", "http://a.com?x/y", "http://É.Com/x\ny#z", "x://a://b/x", "http://a.com./x", "http://a.com/" + "x/" * 20_000]
    urls += [f"http://{host(4)}{path()}{dice.choice(['', '?q', '#f'])}" for _ in range(2000)]
    table = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").union(spark.read.parquet(f"{sf001}/pages.parquet").select("page_id", "url"))
    table = table.withColumns({"host": F.lit("mine"), "verdict": F.lit(1)})
    for own in (rules, [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/")]):
        found = sorted(tuple(r) for r in url_filter.judge_urls(table, own).fillna("none", ["rule"]).collect())
        expected = sorted((r.page_id, *(x if x is not None else "none" for x in _judged(r.url, own))) for r in table.collect())
        assert found == expected
    assert url_filter.judge_urls(table.limit(0), rules).collect() == []


def test_index_loses_no_secret(spark, sf001):
    dice = random.Random(2)
    # Made-up credentials and pieces of them.
    pieces = ["password", "PASSWD", "api_key", "ApiKey", "tok", "en", "=", ": ", '"', "AKIA", "ABCDEFGH23456789", "0123456789abcdef", "ghp_", "x" * 36, "xoxb-", "AIza", "-_" * 18, "eyJ", "abcdefgh12.", "eyJabcdefgh12.eyJabcdefgh12.abcdefgh12", ".", " ", "é", "\n", "-----BEGIN ", "RSA ", "PRIVATE KEY-----", "-----END "]
    texts = ["".join(dice.choices(pieces, k=dice.randint(0, 14))) for _ in range(4000)]
    texts += [r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").collect()]
    kinds = set()
    for text, found in zip(texts, secrets.SecretScanner(secrets.RULES)(texts)):
        expected = [(r.kind, *m.span(), 1.0) for r in secrets.RULES for p in [re.compile(r.pattern, re.ASCII)] for m in p.finditer(text) if len(m[p.groups]) >= r.least]
        assert found == expected, text
        kinds.update(kind for kind, *_ in found)
    assert kinds == {r.kind for r in secrets.RULES}


def test_pipeline_keeps_clean_documents_once(spark, sf001):
    dice = random.Random(3)
    prose = lambda n: " ".join("".join(dice.choices("abcdefghijklmnoprstu", k=dice.randint(3, 9))) for _ in range(n))
    # Made up: clean texts, copies of some, a near copy, benchmark text, a short text and a credential.
    texts = {n: prose(120) for n in range(30)}
    texts |= {100 + n: texts[n] for n in range(5)} | {110: texts[6] + " more"}
    question = prose(40)
    texts |= {200: prose(100) + " " + question, 201: "too short", 202: None, 203: prose(100) + " password = hunter2hunter2 " + prose(20)}
    schema = spark.read.parquet(f"{sf001}/documents.parquet").schema
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("source", F.lit("example.org"))
    table = rows.select(*(F.col(f.name).cast(f.dataType) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema))
    folder = fresh_dir(spark, "made-up")
    table.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    found: dict[int, list] = {}
    for r in corpus_pipeline.run(spark, folder).collect():
        found.setdefault(r.doc_id, []).append((r.start, r.tokens))
    tokenizer = Tokenizer.from_str(tokens.read_tokenizer())
    kept = {i: tokenizer.decode([t for _, part in sorted(pieces) for t in part][:-1], skip_special_tokens=False) for i, pieces in found.items()}
    assert kept.keys() == {*range(30), 203}
    assert all(kept[n] == texts[n] for n in range(30))
    assert "hunter2" not in kept[203] and kept[203].startswith(texts[203][:300])
