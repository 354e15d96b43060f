"""Tries of number sequences in two arrays, walked for many positions at once."""

from __future__ import annotations

import numpy as np


def _grown(values: np.ndarray, size: int) -> np.ndarray:
    return np.concatenate([values, np.full(max(size, len(values)), -1, values.dtype)])


class DoubleArray:
    """A trie of sequences of equal length; each number takes one step for each of its bytes.

    A node is a slot.  Its child by byte b lies in slot ``base[node] + b``, where
    ``check`` names the node as its parent.  ``value`` has the row of the sequence
    that ends in a slot.
    """

    def __init__(self, sequences: np.ndarray) -> None:
        bits = max(1, int(sequences.max(initial=0)).bit_length())
        self.shifts = range((bits - 1) // 8 * 8, -1, -8)
        self.length = sequences.shape[1]
        steps = np.stack([sequences[:, i] >> shift & 255 for i in range(self.length) for shift in self.shifts], 1)
        order = np.lexsort(steps.T[::-1])
        steps = steps[order]
        # slots below 256 stay free, so that no child of one node can have a base below 0
        self.check, self.base, self.next_free = np.full(1024, -1, np.int32), np.zeros(1024, np.int32), 256
        node = np.zeros(len(steps), np.int64)
        for byte in steps.T:
            first = np.flatnonzero(np.r_[True, (node[1:] != node[:-1]) | (byte[1:] != byte[:-1])][:len(node)])
            slots = self._place(node[first], byte[first])
            node = np.repeat(slots, np.diff(np.r_[first, len(node)]))
        # a child lies at most 255 slots after its parent's base, which is no later than the last slot in use
        end = int(np.flatnonzero(self.check >= 0).max(initial=0)) + 256
        self.check, self.base = self.check[:end].copy(), self.base[:end].copy()
        self.value = np.full(end, -1, np.int32)
        self.value[node] = order

    def _room(self, size: int) -> None:
        if size > len(self.check):
            self.check, self.base = _grown(self.check, size), _grown(self.base, size)

    def _place(self, parents: np.ndarray, byte: np.ndarray) -> np.ndarray:
        """Slots for the children of one level, whose ``parents`` come in groups."""
        starts = np.flatnonzero(np.r_[True, parents[1:] != parents[:-1]][:len(parents)])
        sizes = np.diff(np.r_[starts, len(parents)])
        slots = np.zeros(len(parents), np.int64)
        for i in np.argsort(-sizes, kind="stable")[:int((sizes > 1).sum())]:
            group = slice(starts[i], starts[i] + sizes[i])
            slots[group] = self._fit(byte[group])
            self.check[slots[group]] = parents[starts[i]]
        alone = starts[sizes == 1]
        self._room(self.next_free + len(alone) + int((self.check >= 0).sum()) + 512)
        slots[alone] = self.next_free + np.flatnonzero(self.check[self.next_free:] < 0)[:len(alone)]
        self.check[slots[alone]] = parents[alone]
        self.base[parents] = slots - byte
        return slots

    def _fit(self, byte: np.ndarray) -> np.ndarray:
        """Free slots at the distances that a node's bytes ask for."""
        while True:
            self._room(self.next_free + 4096)
            free = self.next_free + np.flatnonzero(self.check[self.next_free:self.next_free + 2048] < 0)
            slots = free[:, None] + (byte - byte[0])
            fits = np.flatnonzero((self.check[slots] < 0).all(axis=1))
            if len(fits):
                return slots[fits[0]]
            self.next_free += 1024

    def find(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions at which a sequence of the trie starts, and that sequence's row."""
        at = np.arange(max(0, len(numbers) - self.length + 1))
        node = np.zeros(len(at), np.int64)
        for i in range(self.length):
            for shift in self.shifts:
                child = self.base[node] + (numbers[at + i] >> shift & 255)
                held = self.check[child] == node
                at, node = at[held], child[held]
        return at, self.value[node]
