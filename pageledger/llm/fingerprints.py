"""Document fingerprints by consistent weighted sampling.

A text is a bag of weighted terms: its words, weighted by their counts. For
each of ``SAMPLES`` independent draws, every term gets an arrival value from
two gamma variables and a uniform one that depend on the term and the draw
alone, and the earliest term and its quantised weight are kept. Two texts keep
the same pair with a probability equal to their generalised Jaccard similarity
(sum of smaller counts over sum of larger counts), so the share of equal
samples estimates it. Of each sample, one byte is stored.

Terms are folded to ``TERMS`` hash values, whose random variables are tabled.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType, StringType

from pageledger.llm.arrow_text import hash_words, slices

SLICE_BYTES = 1 << 18

SAMPLES = 64
TERMS = 1 << 16


@cache
def _variables() -> tuple[np.ndarray, ...]:
    """For each term and draw: r, the shift b, the arrival value at weight 1, a byte, and the key at weight 1."""
    random = np.random.default_rng(20240131)
    shape = (TERMS, SAMPLES)
    r = random.standard_gamma(2.0, shape, np.float32) + np.float32(1e-6)
    ln_c = np.log(random.standard_gamma(2.0, shape, np.float32) + np.float32(1e-12))
    b = random.random(shape, np.float32)
    byte = random.integers(0, 256, shape, np.int32)
    at_one = _keys(np.zeros(1, np.float32), r, ln_c - r * (1 - b), byte)
    return r, b, ln_c - r * (1 - b), byte, at_one


def _keys(step: np.ndarray, r: np.ndarray, first: np.ndarray, byte: np.ndarray) -> np.ndarray:
    """Integers that order as the arrival values do, with a byte of term and weight step at the end.

    ``first`` is the arrival value of step 0.
    """
    arrival = (first - r * step).view(np.int32)
    arrival ^= (arrival >> 31) & 0x7FFFFFFF
    arrival &= ~0xFF
    arrival |= (byte + 37 * step.astype(np.int32)) & 0xFF
    return arrival


def fingerprint_texts(texts: pa.Array) -> list[str]:
    """Hexadecimal fingerprint of each text; empty if the text is null or has no word."""
    r, b, first, byte, at_one = _variables()
    words, bounds = hash_words(texts)
    owner = np.repeat(np.arange(len(texts), dtype=np.int64), np.diff(bounds))
    pairs, counts = np.unique(owner * TERMS + (words % np.uint64(TERMS)).astype(np.int64), return_counts=True)
    owner, terms = pairs // TERMS, pairs % TERMS
    out = [""] * len(texts)
    if not len(pairs):
        return out
    keys = at_one[terms]
    repeated = np.flatnonzero(counts > 1)
    for part in np.array_split(repeated, 1 + len(repeated) // 2_000):
        own = terms[part]
        scale = r[own]
        step = np.floor(np.log(counts[part]).astype(np.float32)[:, None] / scale + b[own])
        keys[part] = _keys(step, scale, first[own], byte[own])
    heads = np.flatnonzero(np.diff(owner, prepend=-1))
    samples = (np.minimum.reduceat(keys, heads, axis=0) & 0xFF).astype(np.uint8)
    for row, sample in zip(owner[heads], samples, strict=True):
        out[row] = sample.tobytes().hex()
    return out


def likeness(left: str, right: str) -> float:
    """Estimated generalised Jaccard similarity of two fingerprints, 0 to 1.

    Chance agreement of the stored bytes is taken off. Two texts without words
    are alike (1); one without words is unlike any other (0).
    """
    if left == right:
        return 1.0
    if not left or not right:
        return 0.0
    same = np.frombuffer(bytes.fromhex(left), np.uint8) == np.frombuffer(bytes.fromhex(right), np.uint8)
    return max(0.0, float((same.mean() - 1 / 256) / (1 - 1 / 256)))


@arrow_udf(StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """Column function: the fingerprint of each text."""
    batch = pa.RecordBatch.from_arrays([texts], ["text"])
    return pa.array([f for rows in slices(batch, "text", SLICE_BYTES) for f in fingerprint_texts(rows.column(0))], pa.string())


@arrow_udf(DoubleType())
def fingerprint_likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    """Column function: estimated similarity of two fingerprint columns; null counts as a text without words."""
    pairs = zip(left.to_pylist(), right.to_pylist(), strict=True)
    return pa.array([likeness(a or "", b or "") for a, b in pairs], pa.float64())
