"""Finding and hashing the tokens of many texts at once with NumPy.

A token is a longest run of bytes of one kind.  ``words`` splits at white space
only; ``runs`` also splits letters, digits and each punctuation character from
one another.  Bytes outside ASCII count as letters.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 2**64)


def _kinds(fine: bool) -> np.ndarray:
    kinds = np.ones(256, np.uint8)
    kinds[[0x20, *range(0x09, 0x0E)]] = 0
    if fine:
        for b in range(0x21, 0x7F):
            kinds[b] = 1 if chr(b).isalpha() else 2 if chr(b).isdigit() else b
    return kinds


WORDS, RUNS = _kinds(False), _kinds(True)


@lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.random.default_rng(0).integers(1, 2**64, 256, np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def hash_tokens(texts: list[str], kinds: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all tokens, and where each text's begin among them (n + 1 values)."""
    raw = [t.encode() for t in texts]
    data = b"\n".join([*raw, b""])
    data = np.frombuffer(data.lower() if lower else data, np.uint8)
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    kind = kinds[data]
    edges = np.concatenate([[0], np.flatnonzero(kind[1:] != kind[:-1]) + 1, [len(data)]])
    held = kind[edges[:-1]] > 0
    starts, ends = edges[:-1][held], edges[1:][held]
    room = 1 << max(19, int(len(data)).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_letters()[data] * _powers(BASE, room)[:len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _powers(INVERSE, room)[starts])
    ends_of_texts = np.cumsum([len(r) + 1 for r in raw])
    return hashes, np.concatenate([[0], np.searchsorted(starts, ends_of_texts)])
