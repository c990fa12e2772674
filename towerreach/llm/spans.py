"""Spans that scans find in texts, and their summary per document."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerreach.llm.words import parts

SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])
_FOUND = "spans array<struct<kind:string,start:bigint,end:bigint,score:double>>"


def scan_texts(documents: DataFrame, scan: Callable[[list[str]], list[list[tuple]]], keep: list[str]) -> DataFrame:
    """``row`` (a struct of the columns ``keep``), ``text`` and ``spans`` for each document.

    ``scan`` gets the texts of a batch and returns the spans of each: kind,
    first and last code point (exclusive) and score.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            found = scan([t or "" for t in batch["text"].to_pylist()])
            spans = pa.array([[dict(zip(("kind", "start", "end", "score"), s)) for s in own] for own in found], pa.list_(SPAN))
            yield pa.RecordBatch.from_arrays([batch["row"], spans], names=["row", "spans"])

    rows = documents.select(F.struct(*(F.col(f"`{c}`") for c in keep)).alias("row"), F.col("text").cast("string").alias("text"))
    schema = rows.select("row", F.lit(None).cast(_FOUND.split(" ", 1)[1]).alias("spans")).schema
    return rows.mapInArrow(run, schema)


def span_summary(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts of each of ``kinds`` as ``n_KIND``, a digest of their spans, and all spans as text.

    Spans are written kind:start:end in order of start, then of kind as listed
    (others after those), joined by commas.
    """
    rank = F.create_map(*(x for n, kind in enumerate(kinds) for x in (F.lit(kind), F.lit(n))))
    ordered = F.array_sort(F.transform("spans", lambda s: F.struct(s.start.alias("start"), F.coalesce(F.element_at(rank, s.kind), F.lit(len(kinds))).alias("rank"), s.kind.alias("kind"), s.end.alias("end"))))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    found = found.select("row.*", ordered.alias("spans"))
    listed = F.filter("spans", lambda s: s.rank < len(kinds))
    number = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")
    counts = [number(kind).alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, F.sha2(written(listed), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def mask(text: str, spans: list[tuple]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans count as one."""
    out, at = [], 0
    for kind, start, end, *_ in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join(out) + text[at:]
