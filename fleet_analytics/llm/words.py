"""Hashed words and word n-grams of whole batches of texts, as numpy arrays.

A word is a run of letters and digits, lower-cased; bytes outside ASCII count as
letters.  All texts of an Arrow batch are hashed together, without a Python
object per word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 4 << 20  # text handled at a time
SEGMENT = 1 << 19  # bytes hashed at a time; longer words are hashed one by one

_BYTES = np.arange(256)
IS_WORD = (_BYTES >= 128) | ((_BYTES >= 48) & (_BYTES < 58)) | ((_BYTES >= 97) & (_BYTES < 123))
BYTE_VALUES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)
BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def powers(base: np.uint64, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_batches(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """The batches cut so that each holds about ``BATCH_BYTES`` of text, one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes) // BATCH_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and where each text's words start (one more than texts)."""
    lowered = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    _, offsets, data = lowered.buffers()
    at = np.frombuffer(offsets, np.int64)[lowered.offset : lowered.offset + len(lowered) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    at = at - at[0]
    inside = IS_WORD[raw]
    fresh = np.zeros(len(raw) + 1, bool)
    fresh[at] = True
    fresh[1:] |= np.append(~inside[:-1], True) if len(raw) else False
    starts = np.flatnonzero(inside & fresh[:-1])
    last = np.append(~inside[1:], True) | _row_ends(at, len(raw)) if len(raw) else inside
    ends = np.flatnonzero(inside & last) + 1
    hashes = np.empty(len(starts), np.uint64)
    up, down = (powers(base, min(SEGMENT, len(raw) + 1)) for base in (BASE, INVERSE))
    i = 0
    while i < len(starts):
        j = int(np.searchsorted(ends, starts[i] + SEGMENT, "left"))
        if j <= i:
            word = raw[starts[i] : ends[i]].tobytes()
            hashes[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
            i += 1
            continue
        a, b = starts[i], ends[j - 1]
        sums = np.zeros(b - a + 1, np.uint64)
        np.cumsum(BYTE_VALUES[raw[a:b]] * up[: b - a], out=sums[1:])
        s, e = starts[i:j] - a, ends[i:j] - a
        hashes[i:j] = mix((sums[e] - sums[s]) * down[s])
        i = j
    return hashes, np.searchsorted(starts, at)


def _row_ends(at: np.ndarray, size: int) -> np.ndarray:
    ends = np.zeros(size + 1, bool)
    ends[at] = True
    return ends[1:]


def ngrams(words: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within a text, and where each text's runs start.

    A text of fewer words has none.
    """
    counts = np.maximum(np.diff(rows) - n + 1, 0)
    bounds = np.append(0, np.cumsum(counts))
    first = np.arange(bounds[-1]) + np.repeat(rows[:-1] - bounds[:-1], counts)
    total = np.zeros(len(first), np.uint64)
    for j in range(n):
        total = total * BASE + words[first + j]
    return mix(total), bounds
