"""Words of whole text columns as 64-bit hashes, worked out on the texts' UTF-8 bytes with numpy.

A word is a run of characters other than space and the control characters U+0009 to
U+000D. All functions take texts in Arrow form and handle many texts per call; a batch is
cut into slices of bounded size first, so memory follows the longest text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 512 << 10
LONG_WORD = 256


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts hold about ``limit`` bytes; a longer text has a run of its own."""
    start, held = 0, 0
    for i, size in enumerate(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()):
        if held and held + size > limit:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    if start < batch.num_rows:
        yield batch.slice(start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row offsets (one more than rows) and the UTF-8 bytes they point into; a null text has no bytes."""
    return value_bytes(texts.cast(pa.large_string()).fill_null(""))


def value_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row offsets and the bytes they point into, of a large string or large binary column without nulls."""
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset : values.offset + len(values) + 1]
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return offsets - offsets[0], data


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case; other letters stay as they are."""
    return data + ((data - np.uint8(65)) < 26).astype(np.uint8) * np.uint8(32)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that any of their bits can serve as a random key."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_spans(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and for each row the number of words before it (one more than rows)."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = (data != 32) & ((data - np.uint8(9)) >= 5)
    first, last = inside.copy(), inside[:-1].copy()
    first[1:] &= ~inside[:-1]
    last &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, eight bytes at a time; equal bytes give equal hashes anywhere."""
    size = ends - starts
    hashes = mix(size.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    left = np.flatnonzero((size > 0) & (size <= LONG_WORD))
    at = 0
    while len(left):
        rest = size[left] - at
        keep = np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - np.minimum(rest, 8).astype(np.uint64) * np.uint64(8))
        hashes[left] = mix(hashes[left] ^ (eights[starts[left] + at] & keep)) + np.uint64(at)
        at += 8
        left = left[rest > 8]
    for i in np.flatnonzero(size > LONG_WORD):
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]])
    return hashes


def chain(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` consecutive values from each position on (shorter by ``length - 1``)."""
    n = max(len(hashes) - length + 1, 0)
    out = np.zeros(n, np.uint64)
    for i in range(length):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + n])
    return out
