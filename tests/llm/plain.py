"""Plain-Python versions of the corpus operators, to compare results with."""

from __future__ import annotations

import hashlib
import re
from itertools import combinations

LOWER = {c: c + 32 for c in range(65, 91)}


def blank_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def overlap(text: str | None, items: list[tuple[int | None, str | None]], window: int = 13) -> tuple:
    """n_words, n_hit, the items' digest and contaminated."""
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    words, hit, named = split(text), set(), set()
    places: dict[tuple, list[int]] = {}
    wanted: dict[tuple, set] = {}
    for item, item_text in items:
        own = split(item_text)
        size = min(window, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            wanted.setdefault(tuple(own[i : i + size]), set()).add(item)
    for size in {len(w) for w in wanted}:
        for i in range(len(words) - size + 1):
            if (run := tuple(words[i : i + size])) in wanted:
                places.setdefault(run, []).append(i)
    for run, starts in places.items():
        named |= wanted[run]
        for i in starts:
            hit.update(range(i, i + len(run)))
    named = sorted(str(i) for i in named if i is not None)
    return len(words), len(hit), len(named), hashlib.sha256(",".join(named).encode()).hexdigest(), bool(hit) and 20 * len(hit) >= len(words)


def components(texts: dict[int, str | None], size: int, percent: int) -> dict[int, int]:
    """The smallest identifier that each document reaches, by comparing all pairs."""
    sets = {}
    for i, text in texts.items():
        words = blank_words((text or "").translate(LOWER))
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    root = {i: i for i in texts}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(sorted(i for i in texts if sets[i]), 2):
        small, large = sorted((len(sets[a]), len(sets[b])))
        if 100 * small >= percent * large:
            both = len(sets[a] & sets[b])
            if 100 * both >= percent * (small + large - both):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: find(i) for i in texts}


def statistics(text: str | None) -> tuple:
    words, seen, same = blank_words(text), set(), 0
    for line in (text or "").split("\n"):
        same += bool(blank_words(line)) and line in seen
        seen.add(line)
    windows: dict[tuple, list[int]] = {}
    for i in range(len(words) - 2):
        windows.setdefault(tuple(words[i : i + 3]), []).append(i)
    repeated = {k for starts in windows.values() if len(starts) > 1 for i in starts for k in (i, i + 1, i + 2)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), same, len(repeated)


def spans(text: str | None, patterns: dict, valid) -> str:
    found = [(m.start(), n, f"{kind}:{m.start()}:{m.end()}") for n, (kind, pattern) in enumerate(patterns.items()) for m in re.finditer(pattern, text or "") if valid(kind, m)]
    return ",".join(s for *_, s in sorted(found))
