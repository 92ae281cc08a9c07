"""Documents as flat numpy arrays: bytes, words, and hashes of any stretch of them.

``prefix_hashes`` takes a flat array of units (bytes or word hashes); ``stretch_hashes`` then gives
the hash of any stretch of it in constant time. ``hashes_at`` does both, a slice at a time. Equal
stretches have equal hashes wherever they stand, in every slice and on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE = 1 << 18  # units handled at once; bounds a task's memory
WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 2**64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers or more; only those for two slices are kept, whatever a task meets."""
    if base in _powers and len(_powers[base]) >= n:
        return _powers[base]
    steps = np.full(max(n, 2 * SLICE + 2), base, np.uint64)
    steps[0] = 1
    powers = np.cumprod(steps)
    if len(powers) == 2 * SLICE + 2:
        _powers[base] = powers
    return powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = x ^ (x >> np.uint64(31))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(32)
    return x


def prefix_hashes(units: np.ndarray) -> np.ndarray:
    """Running hashes of ``units`` (bytes or 64-bit hashes), one longer than it."""
    values = _BYTE_VALUES[units] if units.dtype == np.uint8 else units
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers_of(_FACTOR, len(values))[: len(values)], out=out[1:])
    return out


def stretch_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each stretch ``[start, end)``."""
    return mix((prefix[end] - prefix[start]) * _powers_of(_INVERSE, len(prefix))[start])


def hashes_at(units: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each stretch ``[start, end)`` of ``units``, with working memory for a slice, not for all of them."""
    if len(units) <= 2 * SLICE:
        return stretch_hashes(prefix_hashes(units), start, end)
    out = np.zeros(len(start), np.uint64)
    place = start // SLICE
    order = np.argsort(place, kind="stable")
    for some in np.split(order, np.flatnonzero(np.diff(place[order])) + 1):
        if len(some):
            low, high = start[some].min(), end[some].max()
            out[some] = stretch_hashes(prefix_hashes(units[low:high]), start[some] - low, end[some] - low)
    return out


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and each text's length; null counts as empty."""
    texts = pc.fill_null(texts, "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(0, np.int64)
    _, offsets, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(offsets, kind)[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
    flat = np.frombuffer(data, np.uint8)[offsets[0]: offsets[-1]] if data else np.zeros(0, np.uint8)
    return flat, np.diff(offsets)


def word_bounds(flat: np.ndarray, lengths: np.ndarray, separates: np.ndarray
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word in the flat bytes, and the number of words of each text.

    ``separates`` says for each byte value whether it separates words.
    """
    inside = ~separates[flat]
    ends = np.cumsum(lengths)
    edge = np.zeros(len(flat) + 1, bool)  # a text begins here
    edge[ends] = True
    edge[0] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:] | edge[1:-1]
    start = np.flatnonzero(begins)
    return start, np.flatnonzero(closes) + 1, np.diff(np.searchsorted(start, np.r_[0, ends]))


def word_hashes(texts: pa.Array, separates: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of all texts, and the number of words of each text."""
    flat, lengths = text_bytes(texts)
    start, end, counts = word_bounds(flat, lengths, separates)
    return hashes_at(flat, start, end), counts


def portions(batch: pa.RecordBatch, column: int, size: int = SLICE) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about ``size`` bytes of text, one row at least.

    Memory that Arrow keeps of earlier batches goes back to the system, as workers live on after their tasks.
    """
    pa.default_memory_pool().release_unused()
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    first, held = 0, 0
    for row, n in enumerate(lengths.tolist()):
        if held and held + n > size:
            yield batch.slice(first, row - first)
            first, held = row, 0
        held += n
    if batch.num_rows > first:
        yield batch.slice(first)


def slices(lengths: np.ndarray, overlap: int, size: int = SLICE) -> Iterator[list[tuple[int, int, int]]]:
    """Group documents into lists of (document, start, end) of about ``size`` units.

    Documents longer than ``size`` are cut; consecutive pieces share ``overlap`` units, so that
    each stretch of ``overlap + 1`` units lies whole in exactly one piece as its start.
    """
    group: list[tuple[int, int, int]] = []
    held = 0
    for doc, n in enumerate(lengths.tolist()):
        start = 0
        while n - start > overlap:
            end = min(n, start + size)
            if held and held + end - start > size:
                yield group
                group, held = [], 0
            group.append((doc, start, end))
            held += end - start
            if end == n:
                break
            start = end - overlap
    if group:
        yield group


def sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive values."""
    done = 1
    while done * 2 <= width:
        x = np.minimum(x[:-done], x[done:])
        done *= 2
    return np.minimum(x[: len(x) - (width - done)], x[width - done:]) if done < width else x
