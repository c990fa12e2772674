"""Surrogate tower keys.

A tower is identified by eight fields. The default key is the lower-case hex
MD5 of those fields joined by ':' with NULL written as empty text; at 128 bits
collisions are negligible, unlike a 32-bit hash, where about n^2 / 2^33 pairs
of distinct towers share a key and a change to one deletes the other.

The ``hash32`` mode reproduces the legacy key, for comparing with snapshots
built by older loads: Spark's ``hash`` (Murmur3, seed 42) over the eight
fields, with ``cell`` and ``created`` narrowed to 32-bit integers first, as
the legacy 32-bit reader stored them.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from towerreach.schemas import KEY_FIELDS


def tower_identifier_md5() -> Column:
    """md5('radio:mcc:net:area:cell:unit:changeable:created'), NULL as ''."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in KEY_FIELDS]
    return F.md5(F.concat_ws(":", *parts))


def _narrow_to_int(name: str) -> Column:
    """A 64-bit column as a 32-bit integer, NULL when it does not fit."""
    c = F.col(name)
    return F.when(c.between(-(2**31), 2**31 - 1), c.cast("int"))


def tower_identifier_hash32() -> Column:
    """The legacy 32-bit Murmur3 key; NULL fields are skipped by ``hash``."""
    cols = []
    for name in KEY_FIELDS:
        cols.append(_narrow_to_int(name) if name in ("cell", "created") else F.col(name))
    return F.hash(*cols)


def tower_identifier(key_mode: str = "md5") -> Column:
    """The tower key column for ``key_mode`` 'md5' (default) or 'hash32'."""
    if key_mode == "md5":
        return tower_identifier_md5()
    if key_mode == "hash32":
        return tower_identifier_hash32()
    raise ValueError(f"unknown key mode {key_mode!r}")
