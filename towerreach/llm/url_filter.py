"""URL filters: allow and block rules in a trie over reversed host labels and path segments.

A rule is a host and a path, such as ``example.com/en/``. It fits its host and
all subdomains if the URL's path starts with the rule's path. Of the rules that
fit a URL the longest decides: the one with most host labels, then the one with
the longest path.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Key of the path segments below a host label. No label is None.
_PATHS = None


class RuleTrie:
    """Nested dictionaries: host labels from the last to the first, then path segments.

    The last segment of a rule's path may be cut anywhere, so the ends of
    rules are kept in the node above it, longest first.
    """

    def __init__(self, rules: list[tuple[str, str]]):
        self.root: dict = {}
        for verdict, rule in rules:
            host, slash, path = rule.partition("/")
            node = self.root
            for label in reversed(host.translate(str.maketrans(_UPPER, _LOWER)).split(".")):
                node = node.setdefault(label, {})
            *segments, last = (slash + path).split("/")
            node = node.setdefault(_PATHS, {})
            for segment in segments:
                node = node.setdefault(segment, {})
            ends = node.setdefault(_PATHS, [])
            ends.append((last, rule, verdict))
            # Blocking wins between equal rules.
            ends.sort(key=lambda e: (-len(e[0]), e[2] != "block"))

    def match(self, host: str, path: str) -> tuple[str | None, str | None]:
        """The longest rule that fits, and its verdict."""
        node, found, segments = self.root, None, path.split("/")
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            found = self._match_path(node.get(_PATHS), segments) or found
        return found or (None, None)

    @staticmethod
    def _match_path(node: dict | None, segments: list[str]) -> tuple[str, str] | None:
        found = None
        for segment in segments:
            if node is None:
                break
            found = next(((rule, verdict) for last, rule, verdict in node.get(_PATHS, ()) if segment.startswith(last)), found)
            node = node.get(segment)
        return found


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, in lower case, and the path of a URL; both empty for text without ``://``."""
    found = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(found(1), _UPPER, _LOWER), found(2)


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], otherwise: str = "allow", max_rule_chars: int = 1 << 26) -> DataFrame:
    """The verdict on each page (``page_id``, ``url``) by rules of the form ("allow" or "block", "host/path").

    Returns ``page_id``, ``host``, ``path``, ``rule`` (the rule that decided,
    else null) and ``verdict`` (the rule's, else ``otherwise``). The trie is
    sent to every executor, so the text of all rules may not exceed
    ``max_rule_chars``; split a larger list by top-level domain and judge the
    pages of each with its own part.

    Between equal rules, blocking wins. A null URL has no host and no path.
    Repeated pages are judged alike, and no pages give no rows.
    """
    if (size := sum(len(rule) for _, rule in rules)) > max_rule_chars:
        raise ValueError(f"{size} characters of rules are too many to send to every executor; the limit is {max_rule_chars}")
    trie = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [trie.value.match(h, p) for h, p in zip(batch["host"].to_pylist(), batch["path"].to_pylist())]
            columns = [batch["page_id"], batch["host"], batch["path"], pa.array([r for r, _ in found], pa.string()), pa.array([v or otherwise for _, v in found], pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["page_id", "host", "path", "rule", "verdict"])

    host, path = host_and_path(F.col("url").cast("string"))
    parts = pages.select(F.col("page_id").cast("long").alias("page_id"), host.alias("host"), path.alias("path"))
    return parts.mapInArrow(judge, "page_id bigint, host string, path string, rule string, verdict string")
