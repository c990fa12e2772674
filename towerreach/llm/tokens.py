"""Token ids of whole Arrow batches of texts, by a tokenizer file of the ``tokenizers`` library.

Byte-level BPE encodes a text piece by piece, and most pieces are words seen
before. Texts are cut only where the tokenizer's own split pattern always
cuts: before white space that follows something else, and between an ASCII
letter or digit and punctuation. Each distinct piece then goes through the
library once and its ids are reused.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

from towerreach.llm.words import NOT_BLANK, hash_pieces, text_bytes

_LETTER = np.array([b < 0x80 and chr(b).isalnum() for b in range(256)])
_PUNCTUATION = np.array([32 < b < 127 and not chr(b).isalnum() and b != 0x27 for b in range(256)])
#: Last bytes of the white-space characters beyond ASCII, in UTF-8.
_WIDE_BLANKS = np.array([int.from_bytes(chr(c).encode()[-3:], "big") for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)])

_SLOTS = 1 << 21
_MOST_IDS = 1 << 23


def read_tokenizer(path: str | None = None) -> str:
    """The text of a tokenizer file, to be sent to tasks.

    By default it is the byte-level BPE in the folder TOKENIZER_DIR.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def _piece_starts(data: np.ndarray, bounds: np.ndarray, special: list[bytes]) -> np.ndarray:
    cut = np.zeros(len(data), dtype=bool)
    blank = ~NOT_BLANK[data]
    cut[1:] = (blank[1:] & ~blank[:-1]) | (_PUNCTUATION[data[1:]] & _LETTER[data[:-1]])
    wide = np.flatnonzero(cut[1:] & (data[:-1] >= 0x80)) + 1
    wide = wide[wide >= 2]
    two = data[wide - 2].astype(np.int64) << 8 | data[wide - 1]
    three = data[np.maximum(wide - 3, 0)].astype(np.int64) << 16 | two
    cut[wide[np.isin(two, _WIDE_BLANKS) | np.isin(three, _WIDE_BLANKS)]] = False
    raw = data.tobytes()
    for token in special:
        at = raw.find(token)
        while at >= 0:
            cut[at + 1 : at + len(token)] = False
            at = raw.find(token, at + len(token))
    cut[bounds[:-1][np.diff(bounds) > 0]] = True
    return np.flatnonzero(cut)


def _put(table: np.ndarray, at: int, values: np.ndarray) -> np.ndarray:
    """The table with values from ``at`` on; a larger one if they do not fit."""
    if at + len(values) > len(table):
        table = np.concatenate((table[:at], np.empty(len(table) + len(values), dtype=table.dtype)))
    table[at : at + len(values)] = values
    return table


class Encoder:
    """Encodes batches; keeps the ids of pieces in a table of fixed size.

    Pieces are looked up by a 64-bit hash. A slot holds the latest piece that
    fell into it, and a piece that lost its slot is simply encoded again.
    """

    def __init__(self, tokenizer: str, end_id: int = 0):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer, self.end_id = Tokenizer.from_str(tokenizer), end_id
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Made once and filled in place: tables copied at every addition leave gaps in a worker's memory.
        self.hashes, self.entries = np.zeros(_SLOTS, dtype=np.uint64), np.zeros(_SLOTS, dtype=np.int32)
        self.first, self.length = np.empty(_MOST_IDS // 4, dtype=np.int64), np.empty(_MOST_IDS // 4, dtype=np.int32)
        self.ids = np.empty(_MOST_IDS + _MOST_IDS // 8, dtype=np.uint32)
        self._clear()

    def _clear(self) -> None:
        self.hashes.fill(0)
        self.entries.fill(0)
        # Entry 0 is the end id.
        self.known, self.used = 1, 1
        self.first[0], self.length[0], self.ids[0] = 0, 1, self.end_id

    def _add(self, pieces: list[str]) -> None:
        for at in range(0, len(pieces), 8192):
            found = [e.ids for e in self.tokenizer.encode_batch_fast(pieces[at : at + 8192], add_special_tokens=False)]
            lengths = np.fromiter(map(len, found), dtype=np.int32, count=len(found))
            ends = self.used + np.cumsum(lengths, dtype=np.int64)
            self.first = _put(self.first, self.known, ends - lengths)
            self.length = _put(self.length, self.known, lengths)
            self.ids = _put(self.ids, self.used, np.fromiter(chain.from_iterable(found), dtype=np.uint32))
            self.known, self.used = self.known + len(found), int(ends[-1])

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by the end id, and where each text's ids start."""
        if self.used > _MOST_IDS:
            self._clear()
        data, bounds = text_bytes(column)
        starts = _piece_starts(data, bounds, self.special)
        hashes = hash_pieces(data, starts)
        slots = (hashes & np.uint64(_SLOTS - 1)).astype(np.int64)
        entries = self.entries[slots]
        missing = np.flatnonzero((self.hashes[slots] != hashes) | (entries == 0))
        if len(missing):
            _, at, which = np.unique(hashes[missing], return_index=True, return_inverse=True)
            new, raw = missing[at], data.tobytes()
            stops = np.append(starts[1:], len(data))
            known = self.known
            self._add([raw[a:b].decode() for a, b in zip(starts[new].tolist(), stops[new].tolist())])
            entries[missing] = known + which
            self.hashes[slots[new]], self.entries[slots[new]] = hashes[new], known + np.arange(len(new))
        entries = np.insert(entries, np.searchsorted(starts, bounds[1:]), 0)
        lengths = self.length[entries]
        ends = np.cumsum(lengths, dtype=np.int64)
        ids = self.ids[np.repeat(self.first[entries] - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)]
        closing = np.searchsorted(starts, bounds[1:]) + np.arange(len(column))
        return ids, np.concatenate(([0], ends[closing]))


@lru_cache(maxsize=1)
def shared_encoder(tokenizer: str, end_id: int = 0) -> Encoder:
    """The encoder of this process, so that a task knows the words of earlier tasks."""
    return Encoder(tokenizer, end_id)
