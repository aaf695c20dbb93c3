"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of bytes other than the six ASCII white-space characters, with
A-Z lower-cased.  Hashes are polynomials over the bytes modulo 2**64, so the
hash of any byte range comes from two prefix sums, without a Python loop.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 18

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, at least ``n`` of them."""
    size = max(2 * BLOCK, 1 << (n - 1).bit_length())
    if size not in _powers:
        both = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size + 1, base & _MASK, np.uint64)
            steps[0] = 1
            both.append(np.cumprod(steps, dtype=np.uint64))
        if size > 2 * BLOCK:
            return both[0], both[1]
        _powers[size] = (both[0], both[1])
    return _powers[size]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h = h * np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def utf8(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The texts of an Arrow column as UTF-8 bytes, null as empty."""
    return [b"" if t is None else t for t in column.cast(pa.binary()).to_pylist()]


def slices(batches: Iterator[pa.RecordBatch], text_column: int | str, limit: int = 6 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that none holds more than ``limit`` bytes of text, or one row."""
    for b in batches:
        size = pc.fill_null(pc.binary_length(b.column(text_column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(size) // limit
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1), len(size)]
        for start, stop in zip(edges, edges[1:]):
            yield b.slice(start, stop - start)


def is_space(data: np.ndarray) -> np.ndarray:
    """True for the bytes of ASCII white space."""
    return (data == 32) | (data - np.uint8(9) < 5)


def _cut(data: np.ndarray, at: int) -> int:
    """End of the block that starts at ``at``: about ``BLOCK`` bytes, never inside a word."""
    end = at + BLOCK
    while end < len(data):
        found = np.flatnonzero(is_space(data[end : end + 4096]))
        if len(found):
            return end + int(found[0])
        end += 4096
    return len(data)


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word in a byte array."""
    edge = np.flatnonzero(np.diff((~is_space(data)).view(np.int8), prepend=0, append=0))
    return edge[0::2], edge[1::2]


def per_word(texts: list[bytes], value: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit value for every word of every text in order, and the number of words of each text.

    ``value`` gets lower-cased bytes and where words start and end in them; it
    is called for some hundred kilobytes at a time.
    """
    data = np.frombuffer(b"\n".join([*texts, b""]).lower(), np.uint8)
    firsts, values, at = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0
    while at < len(data):
        end = _cut(data, at)
        start, stop = word_spans(data[at:end])
        values.append(value(data[at:end], start, stop))
        firsts.append(start + at)
        at = end
    offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return np.concatenate(values), np.diff(np.searchsorted(np.concatenate(firsts), offsets))


def _hash(block: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    power, inverse = _power_table(max(1, len(block)))
    sums = np.zeros(len(block) + 1, np.uint64)
    np.cumsum((block + np.uint64(1)) * power[: len(block)], out=sums[1:])
    return mix((sums[stop] - sums[start]) * inverse[start])


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in order, and the number of words of each text."""
    return per_word(texts, _hash)


def shingles(words: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within a text, where each starts, and their number for each text.

    A text with fewer words, but at least one, has one shingle of all its words.
    """
    padded = np.concatenate([words, np.zeros(width - 1, np.uint64)])
    total = np.repeat(counts, counts)
    left = total - (np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts))
    joined = np.zeros(len(words), np.uint64)
    for i in range(width):
        joined = joined * np.uint64(_BASE) + np.where(left > i, padded[i : i + len(words)], np.uint64(0))
    starts = np.flatnonzero((left >= width) | (left == total))
    return mix(joined[starts]), starts, np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
