"""Vectorised word and shingle hashing over Arrow string arrays.

A word's hash is a polynomial over its bytes modulo 2**64, taken from prefix
sums over the whole buffer, so no Python loop touches single words.  All
arrays here belong to one slice of a batch; `slices` bounds their size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BLANK = np.zeros(256, dtype=bool)
BLANK[[32, *range(9, 14)]] = True
#: Everything but digits, letters and bytes of non-ASCII characters, after lower-casing.
NOT_ALPHANUMERIC = np.zeros(256, dtype=bool)
NOT_ALPHANUMERIC[[*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]] = True

#: ASCII letters and digits, and ASCII punctuation but for the apostrophe, which may belong to a word.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
PUNCTUATION = ~ALPHANUMERIC
PUNCTUATION[[*range(0x21), 0x27, *range(0x7F, 256)]] = False

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        # A slice's last text may go a little beyond its bytes.
        table = _powers[base] = np.full(max(size, SLICE_BYTES * 5 // 4), base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
    return table


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about SLICE_BYTES of text, one row at least."""
    if batch.num_rows == 0:
        return
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        yield batch.slice(start, end - start)


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes in one array, and where each text begins; null texts are empty."""
    data = pa.concat_arrays([pc.fill_null(texts, "").cast(pa.large_string())])
    offsets = np.frombuffer(data.buffers()[1], dtype=np.int64, count=len(data) + 1 + data.offset)[data.offset:]
    if offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(data) + 1, np.int64)
    return np.frombuffer(data.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def _hash_ranges(raw: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    # One array holds the terms and then their sums, since each byte of text takes eight here.
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    terms = sums[1:]
    np.take(_CODES, raw, out=terms, mode="clip")
    terms *= _power_table(_BASE, len(raw))[: len(raw)]
    np.cumsum(terms, out=terms)
    return mix((sums[end] - sums[start]) * _power_table(_INVERSE, len(raw))[start])


def hash_words(texts: pa.Array, separators: np.ndarray = BLANK) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for text i its words' range first[i]:first[i+1].

    A-Z are lower-cased; a word is a run of bytes that are no separators.
    Null texts have no words.
    """
    raw, offsets = _bytes(texts)
    if not len(raw):
        return np.zeros(0, np.uint64), offsets
    raw = LOWER[raw]
    inside = ~separators[raw]
    # A text's first byte starts a word even right after the previous text's last word.
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = offsets[:-1] < offsets[1:]
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    starts[heads], ends[tails] = inside[heads], inside[tails]
    start = np.flatnonzero(starts)
    return _hash_ranges(raw, start, np.flatnonzero(ends) + 1), np.searchsorted(start, offsets)


def hash_units(texts: pa.Array, lower: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts before each run of ASCII white space, and between ASCII letters or digits and punctuation.

    The units join to the whole text.  Returns their hashes, each text's range
    of units, the bytes of all texts, and where the units begin and the last one ends.
    """
    raw, offsets = _bytes(texts)
    if lower:
        raw = LOWER[raw]
    blank = BLANK[raw]
    starts = blank.copy()
    starts[1:] &= ~blank[:-1]
    word, mark = ALPHANUMERIC[raw], PUNCTUATION[raw]
    starts[1:] |= (word[1:] & mark[:-1]) | (mark[1:] & word[:-1])
    starts[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    edges = np.append(np.flatnonzero(starts), len(raw))
    hashes = _hash_ranges(raw, edges[:-1], edges[1:]) if len(raw) else np.zeros(0, np.uint64)
    return hashes, np.searchsorted(edges[:-1], offsets), raw, edges


def hash_shingles(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and each text's range of them.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    counts = np.diff(first)
    per_text = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    ranges = np.concatenate([[0], np.cumsum(per_text)])
    start = np.repeat(first[:-1] - ranges[:-1], per_text) + np.arange(ranges[-1])
    length = np.repeat(np.minimum(counts, width), per_text)
    total = np.zeros(len(start), dtype=np.uint64)
    for i in range(width):
        here = i < length
        total[here] = total[here] * np.uint64(_BASE) + words[start[here] + i]
    return mix(total + length.astype(np.uint64)), ranges
