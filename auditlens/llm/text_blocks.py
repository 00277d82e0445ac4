"""Whole texts as flat byte arrays, so that numpy works on many documents at once.

Arrow keeps the texts of a batch in one buffer. The helpers here cut a batch
into slices of bounded size (a longer text gets a slice of its own), find the
words of all texts in one pass and hash words, word windows and byte n-grams
without a Python loop over rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_powers = {m: np.ones(1, np.uint64) for m in (_MULTIPLIER, _INVERSE)}


def text_slices(batches: Iterable[pa.RecordBatch], text: str = "text",
                max_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield (rows, bytes, offsets); text i of the slice is ``bytes[offsets[i]:offsets[i + 1]]``.

    A null text has no bytes, like an empty one.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < len(ends):
            before = int(ends[at - 1]) if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            rows = batch.slice(at, to - at)
            column = pc.fill_null(rows.column(text), "").cast(pa.large_string())
            offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
            values = column.buffers()[2]
            data = np.frombuffer(values, np.uint8)[offsets[0]:offsets[-1]] if values is not None else np.zeros(0, np.uint8)
            yield rows, data, offsets - offsets[0]
            at = to


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit hashes (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64; kept between calls up to the slice size."""
    known = _powers[base]
    while len(known) < n:
        step = np.uint64(pow(base, len(known), 1 << 64))
        known = np.concatenate([known, known * step])
    if len(known) <= 4 * SLICE_BYTES:
        _powers[base] = known
    return known[:n]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words of all texts, and each text's first word (one entry more than texts).

    A word is a run of bytes that are no ASCII white space.
    """
    inside = ~WHITE[data]
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    before[cuts] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[-1:] = False
    after[:-1] = inside[1:]
    after[cuts - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, the same wherever the span lies."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_MULTIPLIER, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(data) + 1)[starts])


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``size`` words and each text's first window.

    A text with fewer words has one window of all its words; one without words has none.
    """
    counts = np.diff(first)
    total = np.zeros(len(words), np.uint64)
    left = np.repeat(first[1:], counts) - np.arange(len(words))
    for k in range(size):
        shifted = np.zeros(len(words), np.uint64)
        shifted[:max(0, len(words) - k)] = words[k:]
        shifted[left <= k] = 0
        total += mix(shifted + np.uint64(2 * k + 1)) * np.uint64(2 * k + 1)
    keep = left >= np.minimum(np.repeat(counts, counts), size)
    kept = np.concatenate([[0], np.cumsum(keep)])
    return mix(total[keep]), kept[first]
