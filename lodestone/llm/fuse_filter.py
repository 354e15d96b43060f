"""Static binary fuse filters over 64-bit keys, built and probed with NumPy.

A filter keeps one byte per slot.  A key's fingerprint equals the exclusive or
of its three slots, which lie in three consecutive segments; every key that the
filter was built from is found, and another passes by chance once in 256 times.
"""

from __future__ import annotations

import math

import numpy as np

MAX_SEEDS = 100


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    h = keys + np.uint64(int(seed) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    return h ^ (h >> np.uint64(33))


def _slots(keys: np.ndarray, seed: int, segment: int, starts: int) -> tuple[np.ndarray, np.ndarray]:
    """The three slots of each key (3 x n) and its fingerprint."""
    h = _mix(keys, seed)
    first = ((h >> np.uint64(32)) * np.uint64(starts) >> np.uint64(32)).astype(np.int64)
    mask = segment - 1
    second = (first + segment) ^ ((h >> np.uint64(14)).astype(np.int64) & mask)
    third = (first + 2 * segment) ^ (h.astype(np.int64) & mask)
    return np.stack([first, second, third]), (h ^ (h >> np.uint64(32))).astype(np.uint8)


def _layout(n: int) -> tuple[int, int]:
    """Segment length (a power of two) and number of first slots for n keys."""
    if n < 2:
        return 4, 4
    segment = min(2 ** math.floor(math.log(n) / math.log(3.33) + 2.25), 2**18)
    slots = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))
    return segment, max(1, math.ceil(slots / segment) - 2) * segment


def build(keys: np.ndarray) -> tuple[int, int, int, bytes]:
    """A filter of the keys: seed, segment length, number of first slots, slots."""
    keys = np.unique(keys.astype(np.uint64))
    segment, starts = _layout(len(keys))
    for seed in range(MAX_SEEDS):
        slots, prints = _slots(keys, seed, segment, starts)
        size = starts + 2 * segment
        load = np.bincount(slots.ravel(), minlength=size)
        owner = np.zeros(size, np.int64)  # the sum of the keys left in a slot: its key where one is left
        for row in slots:
            np.add.at(owner, row, np.arange(len(keys)))
        peeled, lone = [], np.flatnonzero(load == 1)
        while len(lone):
            key, first = np.unique(owner[lone], return_index=True)
            peeled.append((key, lone[first]))
            freed = slots[:, key]
            np.subtract.at(load, freed.ravel(), 1)
            np.subtract.at(owner, freed.ravel(), np.tile(key, 3))
            freed = np.unique(freed)
            lone = freed[load[freed] == 1]
        if sum(len(key) for key, _ in peeled) < len(keys):
            continue  # a cycle is left: try another seed
        table = np.zeros(size, np.uint8)
        for key, slot in reversed(peeled):
            table[slot] = 0
            table[slot] = prints[key] ^ np.bitwise_xor.reduce(table[slots[:, key]], axis=0)
        return seed, segment, starts, table.tobytes()
    raise RuntimeError(f"no fuse filter found for {len(keys)} keys")


def probe(keys: np.ndarray, seed: int, segment: int, starts: int, table: bytes) -> np.ndarray:
    """Whether each key may be among those the filter was built from."""
    slots, prints = _slots(keys.astype(np.uint64), seed, int(segment), int(starts))
    return np.bitwise_xor.reduce(np.frombuffer(table, np.uint8)[slots], axis=0) == prints
