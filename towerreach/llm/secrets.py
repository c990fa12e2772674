"""Secret scans with a trigram index.

From the pattern of each rule follows a Boolean query over trigrams that any
match must contain. Every batch of documents gets an inverted index of the
trigrams that some rule asks for; the query picks the documents that may match,
and only those are searched with the pattern. A rule without mandatory
trigrams searches all documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import product
from re import _constants as ops
from re import _parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from towerreach.llm.spans import mask, scan_texts
from towerreach.llm.words import LOWER, parts


class Rule(NamedTuple):
    kind: str
    pattern: str
    least: int
    """The fewest characters of the last group, or of the match if there is none."""


#: From the first line of a private key to its last line, whatever quotes or line breaks are in between. If
#: the last line is missing: the header fields and base64 that follow, of which only the last line may be short.
#: What one part has taken it never gives back, so that no text takes more than linear time.
_PRIVATE_KEY = (
    r"-----BEGIN\x20[A-Z\x20]{0,20}PRIVATE\x20KEY(?:\x20BLOCK)?-----"
    r"(?:(?:(?!-----)[\s\S])*+-----END\x20[A-Z\x20]{0,20}PRIVATE\x20KEY(?:\x20BLOCK)?-----"
    r"|(?:(?:\s|\\[nr])++[A-Z][A-Za-z-]*+:\x20(?:(?![A-Za-z0-9+/=]{40})[^\n\\])*+)*+(?:[^A-Za-z0-9+/=]{0,40}[A-Za-z0-9+/=]{20,}+)++(?:[^A-Za-z0-9+/=]{0,40}[A-Za-z0-9+/=]++(?=[\"'\\]|[,;\x20\t\r]*+(?:\n|\Z)))?)?"
)

RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}", 24),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}", 40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}", 15),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}", 39),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 30),
    Rule("private_key", _PRIVATE_KEY, 27),
)
BASE_KINDS = ("assign", "access", "hex")

#: More alternative strings than this are not followed; the query then asks for less.
_MOST = 64


def _all(parts: list) -> tuple | str | None:
    parts = [p for p in parts if p is not None]
    return None if not parts else parts[0] if len(parts) == 1 else ("and", *parts)


def _strings(found: set[str]) -> tuple | str | None:
    """Any of the strings must occur, so all trigrams of one of them."""
    if any(len(s) < 3 for s in found):
        return None
    either = [_all(sorted({s[i : i + 3] for i in range(len(s) - 2)})) for s in sorted(found)]
    return either[0] if len(either) == 1 else ("or", *either)


def _derive(tokens) -> tuple[set[str] | None, tuple | str | None]:
    """The strings that a pattern can match, if few, and the query that every match fulfils."""
    run, queries, exact = {""}, [], True
    for op, value in tokens:
        strings, query = None, None
        if op is ops.LITERAL:
            strings = {chr(value)}
        elif op is ops.IN and all(o is ops.LITERAL for o, _ in value):
            strings = {chr(v) for _, v in value}
        elif op is ops.SUBPATTERN:
            strings, query = _derive(value[-1])
        elif op is ops.BRANCH:
            branches = [_derive(b) for b in value[1]]
            if all(s is not None for s, _ in branches):
                strings = set().union(*(s for s, _ in branches))
            else:
                own = [_strings(s) if s is not None else q for s, q in branches]
                query = None if None in own else ("or", *own)
        elif op in (ops.MAX_REPEAT, ops.MIN_REPEAT, ops.POSSESSIVE_REPEAT):
            low, high, inner = value
            strings, query = _derive(inner)
            if (low, high) == (0, 1) and strings is not None:
                strings = strings | {""}
            elif low == 0:
                strings, query = None, None
            elif (low, high) != (1, 1):
                strings, query = None, _strings(strings) if strings is not None else query
        elif op in (ops.AT, ops.ASSERT, ops.ASSERT_NOT):
            strings = {""}
        joined = {(a + b) for a, b in product(run, strings)} if strings is not None and len(run) * len(strings) <= _MOST else None
        if joined is None:
            queries += [_strings(run), query if strings is None else _strings(strings)]
            run, exact = {""}, False
        else:
            run = joined
    if exact:
        return run, None
    return None, _all([*queries, _strings(run)])


def trigram_query(pattern: str) -> tuple | str | None:
    """The query over lower-case trigrams that any match of ``pattern`` fulfils; None if there is none.

    A query is a trigram or a tuple of "and" or "or" and queries.
    """
    strings, query = _derive(_parser.parse(pattern))
    query = _strings(strings) if strings is not None else query

    def lower(q):
        return q.lower() if isinstance(q, str) else (q[0], *map(lower, q[1:]))

    return None if query is None else lower(query)


def _trigrams(query) -> set[str]:
    return set() if query is None else {query} if isinstance(query, str) else set().union(*map(_trigrams, query[1:]))


class TrigramIndex:
    """Which texts of a batch contain which of some ASCII trigrams, in either case."""

    def __init__(self, trigrams: set[str]):
        self.number = {t: n for n, t in enumerate(sorted(trigrams))}
        self.of_code = np.full(1 << 24, -1, dtype=np.int16)
        self.of_code[[int.from_bytes(t.encode(), "big") for t in self.number]] = range(len(self.number))

    def build(self, texts: list[str]) -> None:
        raw = [t.encode("utf-8", "surrogatepass") for t in texts]
        # Two zero bytes keep trigrams from spanning texts.
        data = np.frombuffer(b"\0\0".join(raw).translate(LOWER), dtype=np.uint8)
        ends = np.cumsum([len(r) + 2 for r in raw])
        self.postings = np.zeros((len(self.number), len(texts)), dtype=bool)
        for at in range(0, len(data), 1 << 18):
            part = data[at : at + (1 << 18) + 2].astype(np.uint32)
            numbers = self.of_code[part[:-2] << 16 | part[1:-1] << 8 | part[2:]]
            hits = np.flatnonzero(numbers >= 0)
            self.postings[numbers[hits], np.searchsorted(ends, hits + at, "right")] = True

    def search(self, query) -> np.ndarray:
        """A flag for each text: whether it fulfils the query."""
        if isinstance(query, str):
            return self.postings[self.number[query]]
        merge = np.logical_and if query[0] == "and" else np.logical_or
        return merge.reduce([self.search(q) for q in query[1:]])


class SecretScanner:
    """Finds the secrets of a batch of texts; built once in each task."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = [(r, re.compile(r.pattern, re.ASCII), trigram_query(r.pattern)) for r in rules]
        self.index = TrigramIndex(set().union(*(_trigrams(q) for _, _, q in self.rules)))

    def __call__(self, texts: list[str]) -> list[list[tuple]]:
        found: list[list[tuple]] = [[] for _ in texts]
        self.index.build(texts)
        for rule, pattern, query in self.rules:
            for n in range(len(texts)) if query is None else np.flatnonzero(self.index.search(query)).tolist():
                for match in pattern.finditer(texts[n]):
                    if len(match[pattern.groups]) >= rule.least:
                        found[n].append((rule.kind, *match.span(), 1.0))
        return found


def _scan(rules: tuple[Rule, ...]):
    scanner = None

    def scan(texts: list[str]) -> list[list[tuple]]:
        nonlocal scanner
        scanner = scanner or SecretScanner(rules)
        return scanner(texts)

    return scan


def scan_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES, keep: list[str] | None = None) -> DataFrame:
    """``row`` (a struct of the columns ``keep``, by default all) and ``spans`` for each document.

    A null or empty text has no spans. Rows do not affect each other, so
    repeated rows and rows without ``doc_id`` give their own results.
    """
    return scan_texts(documents, _scan(rules), keep or documents.columns)


def mask_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents with each secret in ``text`` replaced by its kind in brackets.

    ``n_chars``, if there is such a column, is the new length of a changed text.
    """
    scan = _scan(rules)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            texts = batch["text"].to_pylist()
            found = scan([t or "" for t in texts])
            changed = {n: mask(texts[n], spans) for n, spans in enumerate(found) if spans}
            columns = dict(zip(batch.schema.names, batch.columns))
            columns["text"] = pa.array([changed.get(n, t) for n, t in enumerate(texts)], batch.schema.field("text").type)
            if "n_chars" in columns:
                lengths = [len(changed[n]) if n in changed else x for n, x in enumerate(columns["n_chars"].to_pylist())]
                columns["n_chars"] = pa.array(lengths, batch.schema.field("n_chars").type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return documents.mapInArrow(run, documents.schema)
