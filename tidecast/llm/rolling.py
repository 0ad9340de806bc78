"""Hashes of many byte spans of one text at once, from running sums of its bytes.

The hash of a span is a polynomial in an odd base modulo 2**64, so the same bytes hash alike wherever
they stand. The result is mixed, since the low bits of the polynomial alone are weak.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _table(base: int, size: int) -> np.ndarray:
    return _powers(base, max(1 << 17, 1 << size.bit_length()))


def running_sums(data: bytes) -> np.ndarray:
    """Sums over all prefixes, from which ``span_hashes`` takes any span."""
    raw = np.frombuffer(data, dtype=np.uint8).astype(np.uint64) + np.uint64(1)
    out = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(raw * _table(_BASE, len(raw))[:len(raw)], out=out[1:])
    return out


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans [start, end)."""
    inverse = _table(pow(_BASE, -1, 1 << 64), len(sums))
    h = (sums[ends] - sums[starts]) * inverse[starts]
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))
