"""A plain-Python Murmur3 x86 32-bit, as Spark's ``hash`` applies it.

Used only to check the legacy 32-bit tower key by brute force: integers hash
as 4-byte values, strings as UTF-8 bytes in 4-byte little-endian blocks with
each leftover byte (sign-extended) mixed in on its own, NULLs are skipped, and
each value is hashed with the previous result as seed, starting from 42.
"""

M = 0xFFFFFFFF


def _rotl(x, r):
    return ((x << r) | (x >> (32 - r))) & M


def _mix_k1(k1):
    k1 = (k1 * 0xCC9E2D51) & M
    k1 = _rotl(k1, 15)
    return (k1 * 0x1B873593) & M


def _mix_h1(h1, k1):
    h1 ^= k1
    h1 = _rotl(h1, 13)
    return (h1 * 5 + 0xE6546B64) & M


def _fmix(h1, length):
    h1 ^= length
    h1 ^= h1 >> 16
    h1 = (h1 * 0x85EBCA6B) & M
    h1 ^= h1 >> 13
    h1 = (h1 * 0xC2B2AE35) & M
    h1 ^= h1 >> 16
    return h1


def hash_int(value, seed):
    h1 = _mix_h1(seed & M, _mix_k1(value & M))
    return _fmix(h1, 4)


def hash_bytes(data: bytes, seed):
    h1 = seed & M
    aligned = len(data) - len(data) % 4
    for i in range(0, aligned, 4):
        h1 = _mix_h1(h1, _mix_k1(int.from_bytes(data[i : i + 4], "little")))
    for i in range(aligned, len(data)):
        b = data[i] - 256 if data[i] > 127 else data[i]
        h1 = _mix_h1(h1, _mix_k1(b & M))
    return _fmix(h1, len(data))


def spark_hash(values):
    """Chained hash of ints (32-bit) and strings, NULLs skipped, seed 42."""
    h = 42
    for v in values:
        if v is None:
            continue
        if isinstance(v, str):
            h = hash_bytes(v.encode("utf-8"), h)
        else:
            h = hash_int(v, h)
    return h - (1 << 32) if h >= (1 << 31) else h
