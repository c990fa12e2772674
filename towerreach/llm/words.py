"""Vectorised splitting and hashing of the words of an Arrow batch of texts.

Texts are handled as UTF-8 bytes: one array for the whole batch and the byte
at which each text starts. A null text is an empty text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_STEP = 1 << 17
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def _powers(base: int) -> np.ndarray:
    factors = np.full(_STEP, base, dtype=np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


_POWERS, _INVERSE = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20240315).integers(1, _MASK, size=256, dtype=np.uint64)

#: Bytes of words that white space (space, tab to carriage return) separates.
NOT_BLANK = np.array([b != 0x20 and not 9 <= b <= 13 for b in range(256)])
#: Bytes of words made of ASCII letters, digits and all characters beyond ASCII.
ALPHANUMERIC = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
#: Maps A-Z to a-z and leaves every other byte.
LOWER = bytes(range(256)).lower()


def text_bytes(column: pa.Array, table: bytes | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, mapped by ``table``, and the offsets of the texts."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    raw = memoryview(raw)[offsets[0] : offsets[-1]] if raw is not None and len(column) else b""
    data = bytes(raw).translate(table) if table else raw
    return np.frombuffer(data, dtype=np.uint8), offsets - offsets[0]


def parts(batches: Iterator[pa.RecordBatch], max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut into parts with at most ``max_bytes`` in ``text``, or one row, to bound what a task holds."""
    for batch in batches:
        ends, at = text_bytes(batch["text"])[1], 0
        while at < len(batch):
            stop = max(at + 1, int(np.searchsorted(ends, ends[at] + max_bytes, "right")) - 1)
            yield batch.slice(at, stop - at)
            at = stop


def word_starts(in_word: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where words start; ``in_word`` marks their bytes. No word spans two texts."""
    begins = in_word.copy()
    begins[1:] &= ~in_word[:-1]
    firsts = bounds[:-1][bounds[:-1] < len(in_word)]
    begins[firsts] = in_word[firsts]
    return np.flatnonzero(begins)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = h ^ (h >> np.uint64(31))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(32)
    return h


def hash_pieces(data: np.ndarray, starts: np.ndarray, counted: np.ndarray | None = None) -> np.ndarray:
    """A 64-bit hash of each piece, which reaches from its start to the next one's.

    Bytes that ``counted`` (a table of 256 flags) excludes do not matter, so a
    word hashes alike whatever separators follow it. The hash is a polynomial
    of the bytes, summed in steps that fit the processor's cache.
    """
    values = _BYTE_VALUES if counted is None else np.where(counted, _BYTE_VALUES, np.uint64(0))
    out = np.zeros(len(starts), dtype=np.uint64)
    for at in range(0, len(data) if len(starts) else 0, _STEP):
        part = values[data[at : at + _STEP]]
        part *= _POWERS[: len(part)]
        low, high = np.searchsorted(starts, (at, at + len(part)))
        inside = starts[low:high] - at
        head = int(inside[0]) if len(inside) else len(part)
        if low and head:  # the rest of a piece that began in an earlier step
            shift = pow(_BASE, at - int(starts[low - 1]), 1 << 64)
            rest = int(part[:head].sum(dtype=np.uint64)) * shift & _MASK
            out[low - 1] = np.uint64((int(out[low - 1]) + rest) & _MASK)
        if len(inside):
            out[low:high] = np.add.reduceat(part, inside) * _INVERSE[inside]
    return mix(out)


def hash_words(column: pa.Array, letters: np.ndarray, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words start among them."""
    data, bounds = text_bytes(column, LOWER if lower else None)
    starts = word_starts(letters[data], bounds)
    return hash_pieces(data, starts, letters), np.searchsorted(starts, bounds)


def windows(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside one text, and each text's bounds among them.

    A text with fewer words, but not none, has one window: all its words.
    """
    counts = np.diff(bounds)
    joined = np.zeros(len(hashes), dtype=np.uint64)
    for k in range(size):
        joined[: max(0, len(hashes) - k)] += hashes[k:] * np.uint64(2 * k * 0x632BE5AB + 1)
    number = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate(([0], np.cumsum(number)))
    at = np.arange(out_bounds[-1]) + np.repeat(bounds[:-1] - out_bounds[:-1], number)
    out = joined[at]
    for text in np.flatnonzero((counts > 0) & (counts < size)):
        own = hashes[bounds[text] : bounds[text + 1]]
        factors = np.arange(len(own), dtype=np.uint64) * np.uint64(0x51ED270B) + np.uint64(1 + 2 * len(own))
        out[out_bounds[text]] = (own * factors).sum(dtype=np.uint64)
    return mix(out), out_bounds
