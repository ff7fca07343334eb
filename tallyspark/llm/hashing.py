"""Word and shingle hashes of whole texts, computed a batch at a time in numpy.

Words are runs of bytes other than space and the control characters 9 to 13; A-Z count as
a-z. A text's shingles are its five-word runs; a text of one to four words has its whole
word sequence as its only shingle, and a text without words has none. Every hash is a
fixed function of the words, so all tasks, runs and machines agree on it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
SLICE_BYTES = 4 << 20
CHUNK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_BYTE_VALUE = mixed((_LOWER + np.uint64(1)) * _BASE)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[int, np.ndarray] = {}


def _power_table(base: np.uint64, size: int) -> np.ndarray:
    """Powers 0..size-1 of ``base`` modulo 2**64; grown as longer runs come up."""
    table = _powers.get(int(base))
    if table is None or len(table) < size:
        table = np.full(max(size, CHUNK_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if size <= 4 * CHUNK_BYTES:
            _powers[int(base)] = table
    return table


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and UTF-8 bytes of a text column; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return np.zeros(1, dtype=np.int64), np.zeros(0, dtype=np.uint8)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None:
        return offsets - offsets[0], np.zeros(0, dtype=np.uint8)
    return offsets - offsets[0], np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]]


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Split a batch into runs of rows of about ``most`` text bytes, so that numpy's working
    arrays stay small; a longer text gets a slice of its own."""
    if batch.num_rows == 0:
        return
    offsets, _ = text_buffers(batch.column(column))
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[start] + most, side="right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


def hashed_words(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and each text's first word's index (with the end)."""
    if len(data) == 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    space = _IS_SPACE[data]
    new_text = np.zeros(len(data) + 1, dtype=bool)
    new_text[offsets] = True
    starts = np.flatnonzero(~space & (np.concatenate(([True], space[:-1])) | new_text[:-1]))
    ends = np.flatnonzero(~space & (np.concatenate((space[1:], [True])) | new_text[1:])) + 1
    hashes = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        low = starts[first]
        last = max(int(np.searchsorted(ends, low + CHUNK_BYTES, side="right")), first + 1)
        high = ends[last - 1]
        power = _power_table(_BASE, high - low + 1)
        inverse = _power_table(_BASE_INVERSE, high - low + 1)
        total = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUE[data[low:high]] * power[:high - low], out=total[1:])
        a, b = starts[first:last] - low, ends[first:last] - low
        hashes[first:last] = (total[b] - total[a]) * inverse[a]
        first = last
    return mixed(hashes), np.searchsorted(starts, offsets)


def hashed_shingles(words: np.ndarray, bounds: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of all texts in order, repeats included, and each text's bounds."""
    counts = np.diff(bounds)
    end = np.repeat(bounds[1:], counts) - np.arange(len(words))  # words left in the text
    total = words * _BASE
    power = _BASE
    for k in range(1, size):
        power = np.uint64(int(power) * int(_BASE) % (1 << 64))
        total[:-k] += np.where(end[:-k] > k, words[k:] * power, np.uint64(0))
    keep = end >= size
    short = (counts > 0) & (counts < size)
    keep[bounds[:-1][short]] = True
    shingle_counts = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    return mixed(total[keep]), np.concatenate(([0], np.cumsum(shingle_counts)))


def text_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of a text column and each text's bounds in them."""
    return hashed_shingles(*hashed_words(*text_buffers(texts)))
