"""Word and shingle hashes of whole Arrow text columns, computed with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z. Hashes have 64 bits.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15 | 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODE = mix(np.arange(1, 257))
_CODE[65:91] = _CODE[97:123]
_INK = np.ones(256, bool)
_INK[[9, 10, 11, 12, 13, 32]] = False
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(way: str, count: int) -> np.ndarray:
    """The first ``count`` powers of the hash base, or of its inverse modulo 2**64."""
    if len(_powers[way]) < count:
        base = _BASE if way == "up" else pow(_BASE, -1, 1 << 64)
        steps = np.full(max(count, 2 * SLICE_BYTES), base, np.uint64)
        steps[0] = 1
        _powers[way] = np.multiply.accumulate(steps)
    return _powers[way][:count]


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Start offsets (one more than texts) and bytes of a text column; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, starts, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(len(texts) + 1, np.int64), np.zeros(0, np.uint8)
    starts = np.frombuffer(starts, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return starts - starts[0], np.frombuffer(data, np.uint8)[starts[0] : starts[-1]]


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``most`` text bytes, so that memory stays small."""
    starts, _ = utf8(batch.column(column))
    row = 0
    while row < batch.num_rows:
        end = max(row + 1, int(np.searchsorted(starts, starts[row] + most, side="right")) - 1)
        yield batch.slice(row, end - row)
        row = end


def release_memory() -> None:
    """Give freed memory back to the system.

    A Python worker lives on for a while after its task, beside those of later
    stages, and would keep what its largest batch took.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


class Words(NamedTuple):
    """Word hashes of many texts; text i has words[bounds[i]:bounds[i + 1]]."""

    words: np.ndarray
    bounds: np.ndarray


def hash_words(texts: pa.Array) -> Words:
    """Hash every word: a polynomial over its bytes, taken from running sums, then mixed."""
    starts, data = utf8(texts)
    if not len(data):
        return Words(np.zeros(0, np.uint64), np.zeros(len(starts), np.int64))
    ink = _INK[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[starts] = True
    cut[1:] |= ~ink
    cut[-1] = True
    first = np.flatnonzero(ink & cut[:-1])
    after = cut[1:].copy()
    after[:-1] |= ~ink[1:]
    last = np.flatnonzero(ink & after) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODE[data] * _power("up", len(data)), out=sums[1:])
    words = (sums[last] - sums[first]) * _power("down", len(data))[first]
    return Words(mix(words + (last - first).astype(np.uint64)), np.searchsorted(first, starts))


def hash_shingles(texts: pa.Array, width: int = 5) -> Words:
    """Hash every run of ``width`` words; a text with fewer words has one run of them all."""
    words, bounds = hash_words(texts)
    counts = np.diff(bounds)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out = np.zeros(len(runs) + 1, np.int64)
    np.cumsum(runs, out=out[1:])
    owner = np.repeat(np.arange(len(runs)), runs)
    at = bounds[owner] + np.arange(out[-1]) - out[owner]
    size = np.minimum(counts, width)[owner]
    total = size.astype(np.uint64)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    for k in range(width):
        total = mix(total * np.uint64(_BASE) + np.where(k < size, padded[at + k], np.uint64(0)))
    return Words(total, out)
