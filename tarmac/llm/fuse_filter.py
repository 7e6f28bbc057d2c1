"""Static binary-fuse filters: about nine bits per key, no false negatives, 0.4 % false positives.

Every key has one slot in each of three neighbouring segments of a byte array. The array is
filled so that the three bytes of a key XOR to the key's own fingerprint. Filling works
backwards through a peeling order: a key that is alone in some slot is set aside, which frees
further slots, until none is left.
"""

from __future__ import annotations

import math

import numpy as np

from tarmac.llm.words import mix

ATTEMPTS = 100


def _layout(n: int) -> tuple[int, int]:
    """Segment length and number of segments for ``n`` keys (sizes from the filter's published analysis)."""
    length = 1 << max(2, int(math.log(max(n, 2)) / math.log(3.33) + 2.25))
    spare = max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(max(n, 2)))
    return length, max(3, math.ceil(n * spare / length) + 2)


def _slots(keys: np.ndarray, seed: int, length: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Three slots for each key, and its fingerprint."""
    h = mix(keys + np.uint64(seed) * np.uint64(0x9E3779B97F4A7C15))
    first = (h >> np.uint64(32)) % np.uint64(segments - 2)
    more = mix(h ^ np.uint64(0xA5A5A5A5A5A5A5A5))
    within = [(more >> np.uint64(20 * i)) % np.uint64(length) for i in range(3)]
    slots = np.stack([(first + np.uint64(i)) * np.uint64(length) + within[i] for i in range(3)])
    return slots.astype(np.int64), (h & np.uint64(255)).astype(np.uint8)


def build(keys: np.ndarray) -> bytes:
    """A filter that holds the 64-bit ``keys``; repeated keys count once."""
    keys = np.unique(keys)
    length, segments = _layout(len(keys))
    for seed in range(ATTEMPTS):
        slots, prints = _slots(keys, seed, length, segments)
        order = _peel(slots, length * segments)
        if order is not None:
            table = np.zeros(length * segments, np.uint8)
            for which, slot in reversed(order):
                a, b, c = slots[:, which]
                table[slot] = 0
                table[slot] = prints[which] ^ table[a] ^ table[b] ^ table[c]
            return np.array([seed, length, segments], "<i8").tobytes() + table.tobytes()
    raise RuntimeError(f"no filter found for {len(keys)} keys")


def _peel(slots: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Rounds of (keys, the slot that each had alone), or None if some keys never stand alone."""
    n = slots.shape[1]
    count = np.bincount(slots.ravel(), minlength=size)
    names = np.zeros(size, np.int64)
    for row in slots:
        np.bitwise_xor.at(names, row, np.arange(n))
    order, done = [], 0
    alone = np.flatnonzero(count == 1)
    while len(alone):
        which, at = np.unique(names[alone], return_index=True)
        order.append((which, alone[at]))
        done += len(which)
        touched = slots[:, which]
        for row in touched:
            np.subtract.at(count, row, 1)
            np.bitwise_xor.at(names, row, which)
        touched = np.unique(touched)
        alone = touched[count[touched] == 1]
    return order if done == n else None


def contains(filter_bytes: bytes, keys: np.ndarray) -> np.ndarray:
    """For each key whether the filter may hold it; True for every key it was built from."""
    seed, length, segments = np.frombuffer(filter_bytes, "<i8", 3)
    table = np.frombuffer(filter_bytes, np.uint8, offset=24)
    slots, prints = _slots(keys, int(seed), int(length), int(segments))
    return (table[slots[0]] ^ table[slots[1]] ^ table[slots[2]]) == prints
