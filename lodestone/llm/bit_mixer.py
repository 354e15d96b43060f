"""How likely a new word is spelled as it is, by logistic mixing of bit predictors.

A word is spelled byte by byte, with a space at its end, each byte in eight bits.
The last one to five bytes of the word are the contexts; each predicts a bit from how
often it was 0 and 1 after them in the words learned so far.  The predictions are
added up in the logistic domain, with weights from a set that is picked by how
many contexts say something.  Learning is online: words are predicted first,
then the weights are refined by the error, then the bits are counted.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd

from lodestone.llm.tokens import mix

SLOTS = 2**22
CONTEXTS = 5
PRIOR, RATE = 0.05, 0.03
FEWEST, MOST, GROWTH = 20, 2000, 1.05  # words predicted between two refinements
AT_ONCE = 100_000  # words whose bytes are held together


def spell(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word begins among the bytes of all words; which of the distinct bytes
    each of these is; and the distinct bytes, each with its longest context above it."""
    data = np.frombuffer(b" ".join([*words, b""]), np.uint8)
    length = np.array([len(w) + 1 for w in words], int)
    begins = np.cumsum(length) - length
    at = np.arange(len(data)) - np.repeat(begins, length)
    past = np.zeros(len(data), np.uint64)
    for back in range(1, CONTEXTS + 1):
        past *= np.uint64(257)
        past[back:] += (data[:-back] + np.uint64(1)) * (at[back:] >= back)
    same, distinct = pd.factorize((past << np.uint64(8)) | data)
    return begins, same, distinct


def split(distinct: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes, and hashes of the contexts before them, from short to long."""
    longest = distinct >> np.uint64(8)
    contexts = np.array([longest // np.uint64(257**(CONTEXTS - n)) for n in range(1, CONTEXTS + 1)])
    return distinct.astype(np.uint8), mix(
        contexts * np.uint64(0x9E3779B97F4A7C15) + np.arange(1, CONTEXTS + 1, dtype=np.uint64)[:, None])


def bits(data: np.ndarray, contexts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each of the eight bits: its value and the slots of its contexts."""
    for bit in range(8):
        node = (np.uint64(1 << bit) | (data >> np.uint8(8 - bit) if bit else np.zeros_like(data)).astype(np.uint64))
        slots = ((contexts ^ (node * np.uint64(0xC2B2AE3D27D4EB4F))) * np.uint64(0x9FB21C651E98DF25)) >> np.uint64(42)
        yield (data >> np.uint8(7 - bit)) & 1, slots.astype(np.int64)


def stretch(counts: Sequence[np.ndarray]) -> np.ndarray:
    """What counts of zeros and ones say of the next bit, in the logistic domain; 0 if nothing."""
    return np.log((counts[1] + np.float32(PRIOR)) / (counts[0] + np.float32(PRIOR)))


def mix_bits(inputs: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The weight set, by how many contexts say something, and the mixed prediction."""
    picked = np.count_nonzero(inputs, axis=0)
    return picked, np.clip((weights.T.take(picked, axis=1) * inputs).sum(0), -20, 20)


class Spelling:
    """A finished model: what each slot says, and mixing weights."""

    def __init__(self, stretched: np.ndarray, weights: np.ndarray) -> None:
        self.stretched, self.weights = stretched, weights.astype(np.float32)

    def log10_probability(self, words: list[bytes]) -> np.ndarray:
        """Of each word, its end included.  What a byte costs depends on the longest context
        only, so a byte that follows the same ones in many words is predicted once."""
        if not words:
            return np.empty(0)
        begins, same, distinct = spell(words)
        data, contexts = split(distinct)
        cost = np.zeros(len(data), np.float32)
        for value, slots in bits(data, contexts):
            guess = mix_bits(self.stretched.take(slots), self.weights)[1]
            cost += np.log1p(np.exp(np.where(value == 1, -guess, guess)))
        return -np.add.reduceat(cost[same].astype(float), begins) / np.log(10)


class SpelledWords:
    """Predicts each word once, as long as no more than ``most`` are held; then it keeps the latest."""

    def __init__(self, spelling: Spelling, most: int) -> None:
        self.spelling, self.most = spelling, most
        self.hashes, self.scores = np.zeros(1, np.uint64), np.zeros(1)

    def log10_probability(self, words: list[bytes], hashes: np.ndarray) -> np.ndarray:
        order = np.argsort(hashes)
        place = np.searchsorted(self.hashes, hashes[order], side="right")
        new = self.hashes[place - 1] != hashes[order]
        scores = self.scores[place - 1]
        scores[new] = np.concatenate([self.spelling.log10_probability([words[i] for i in some])
                                      for some in np.array_split(order[new], new.sum() // AT_ONCE + 1)])
        if len(self.hashes) + new.sum() > self.most:
            self.hashes, self.scores = np.append(np.uint64(0), hashes[order]), np.append(0, scores)
        else:
            self.hashes = np.insert(self.hashes, place[new], hashes[order[new]])
            self.scores = np.insert(self.scores, place[new], scores[new])
        result = np.empty(len(order))
        result[order] = scores
        return result


class Speller:
    """Counts of zeros and ones after each context, and mixing weights, while they are learned."""

    def __init__(self) -> None:
        self.counts = np.zeros((2, SLOTS), np.float32)
        self.weights = np.full((CONTEXTS + 1, CONTEXTS), 0.4)
        self.slope, self.square, self.steps = np.zeros_like(self.weights), np.zeros_like(self.weights), 0

    def finish(self) -> Spelling:
        return Spelling(stretch(self.counts), self.weights)

    def learn(self, words: list[bytes]) -> None:
        """Predict these words, refine the weights by the errors, and count the words."""
        size, done = min(MOST, FEWEST * GROWTH ** min(self.steps, 200)), 0
        while done < len(words):
            _, same, distinct = spell(words[done:done + int(size)])
            times = np.bincount(same).astype(np.float32)
            of_slots = np.tile(times, CONTEXTS)
            done, (data, contexts) = done + int(size), split(distinct)
            slope, held = np.zeros_like(self.weights), np.full(CONTEXTS + 1, 1e-9)
            for value, slots in bits(data, contexts):
                inputs = stretch([counts.take(slots) for counts in self.counts])
                picked, guess = mix_bits(inputs, self.weights.astype(np.float32))
                error = (value - 1 / (1 + np.exp(-guess))) * times
                held += np.bincount(picked, times, minlength=CONTEXTS + 1)
                for i in range(CONTEXTS):
                    slope[:, i] += np.bincount(picked, error * inputs[i], minlength=CONTEXTS + 1)
                np.add.at(self.counts.reshape(-1), (slots + value.astype(np.int64) * SLOTS).ravel(), of_slots)
            self.steps += 1
            self.slope += 0.1 * (slope / held[:, None] - self.slope)
            self.square += 0.05 * ((slope / held[:, None])**2 - self.square)
            self.weights += RATE * self.slope / (np.sqrt(self.square) + 1e-4)
            size = min(MOST, size * GROWTH)
