"""Word and shingle hashes of whole Arrow text columns, computed without a Python loop per word.

A word is a run of bytes other than space and the controls 0x09 to 0x0D; the
letters A-Z count as a-z.  Every word gets a 64-bit polynomial hash, taken as a
difference of running sums, so the cost follows the bytes and not the words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
SLICE_BYTES = 1 << 19

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    folded = np.arange(256)
    folded[65:91] += 32
    return mix((folded.astype(np.uint64) + np.uint64(1)) * MULTIPLIER)


_VALUE = _byte_values()
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        for k, base in enumerate((MULTIPLIER, INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The column's bytes and row offsets, in slices of whole rows of about ``limit`` bytes.

    Null rows count as empty text.  One row longer than the limit is a slice of its own.
    """
    if not len(texts):
        return
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, len(texts))
        yield data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each row the index of its first word (with an end)."""
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~_SEPARATOR[data]
    begins = np.zeros(n + 1, bool)
    begins[offsets] = True
    start = inside.copy()
    start[1:] &= ~inside[:-1] | begins[1:n]
    stop = inside.copy()
    stop[:-1] &= ~inside[1:] | begins[1:n]
    first, last = np.flatnonzero(start), np.flatnonzero(stop)
    power, inverse = _power_tables(n)
    running = np.zeros(n + 1, np.uint64)
    np.cumsum(_VALUE[data] * power, out=running[1:])
    hashes = mix((running[last + 1] - running[first]) * inverse[first])
    return hashes, np.searchsorted(first, offsets)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of runs of ``size`` words per row, sorted within each row, and row bounds.

    A row with fewer words has its whole word sequence as its only run; a row without words has none.
    """
    rows = len(bounds) - 1
    n_words = np.diff(bounds)
    count = np.where(n_words >= size, n_words - size + 1, np.minimum(n_words, 1))
    row = np.repeat(np.arange(rows), count)
    place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + bounds[row]
    length = np.minimum(n_words, size)[row]
    out = mix(length.astype(np.uint64))
    for k in range(size):
        use = length > k
        at = np.minimum(place + k, max(len(words) - 1, 0))
        out = np.where(use, mix(out * MULTIPLIER + words[at]), out) if len(words) else out
    order = np.lexsort((out, row))
    out = out[order]
    fresh = np.ones(len(out), bool)
    fresh[1:] = (out[1:] != out[:-1]) | (row[1:] != row[:-1])
    kept = row[fresh]
    return out[fresh], np.searchsorted(kept, np.arange(rows + 1))
