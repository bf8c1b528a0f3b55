"""Whitening of embeddings by block Golub-Kahan-Lanczos bidiagonalisation.

With the centred vectors as rows of a matrix X, the method builds orthonormal
bases U of the rows and V of the dimensions, between which X is (block)
bidiagonal, by turns of products X v and X' u. The singular values of the small
bidiagonal matrix give the deviations, its singular vectors the components.

Each step takes ``BLOCK`` directions at once, so the table is read once per
block, and an eigenvalue that occurs up to ``BLOCK`` times is found as often.
U has as many rows as the table and is never stored: each of its columns is X p
for a short vector p, and one pass yields X v, its overlaps with the earlier U
(for full reorthogonalisation) and X' X v. Partial sums are added up by Spark;
what reaches the driver has the size of the bases of the dimensions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegralType

BLOCK = 8
SLICE_ENTRIES = 1 << 19
# A basis direction that is shorter than this, measured by the longest, is rounding noise.
NOISE = 1e-7
CONVERGED = 1e-14


class Whitening(NamedTuple):
    """Mean, total variance, and per component (a column) its unit vector and variance."""

    count: int
    sums: list[int | float]
    total_variance: float
    components: np.ndarray
    variances: np.ndarray


def is_finite_vector(vector: Column) -> Column:
    """Whether a vector and all its entries are there and finite; false for null."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def _matrices(vectors: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The vectors as matrices of bounded size; entries that a short vector lacks are zeros."""
    rows = max(1, SLICE_ENTRIES // max(1, width))
    for start in range(0, len(vectors), rows):
        part = vectors.slice(start, rows)
        sizes = np.diff(part.offsets.to_numpy())
        flat = part.flatten().to_numpy(zero_copy_only=False)
        if (sizes == width).all():
            yield flat.reshape(len(part), width)
        else:
            full = np.zeros((len(part), width), flat.dtype)
            full[np.arange(width) < sizes[:, None]] = flat
            yield full


def _summed(vectors: DataFrame, width: int, measure: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of ``measure`` over all slices of a one-column table, added up by Spark; exact if ``kind`` is long."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for rows in _matrices(batch.column(0), width):
                total = measure(rows) if total is None else total + measure(rows)
        if total is not None:
            yield pa.record_batch({"at": pa.array(np.arange(len(total)), pa.int32()), "part": pa.array(total)})

    part = F.col("part").cast("decimal(38,0)") if kind == "long" else F.col("part")
    parts = vectors.mapInArrow(partial, f"at int, part {kind}").groupBy("at").agg(F.sum(part).alias("part"))
    return np.array([row["part"] for row in sorted(parts.collect())])


def _kept(values: np.ndarray, longest: float) -> np.ndarray:
    return values > NOISE * longest


def fit_whitening(vectors: DataFrame, column: str, components: int = BLOCK, seed: int = 0) -> Whitening:
    """The ``components`` strongest components (``BLOCK`` at most) of a column of vectors.

    ``column`` holds arrays of doubles or longs; null vectors must be filtered
    out before (see :func:`is_finite_vector`). A vector shorter than the longest
    counts as filled up with zeros. Directions without variance are no
    components: equal vectors, or a single one, have none, and so has an empty
    table. The table is read about once per ``BLOCK`` dimensions, less if the
    components converge before.
    """
    kind = "long" if isinstance(vectors.schema[column].dataType.elementType, IntegralType) else "double"
    vectors = vectors.select(F.col(column).cast(f"array<{kind}>").alias(column))
    count, width = vectors.agg(F.count("*"), F.max(F.size(column))).first()
    if not count or not width:
        return Whitening(count, [], 0.0, np.zeros((0, 0)), np.zeros(0))
    sums = [int(total) if kind == "long" else total for total in _summed(vectors, width, lambda rows: rows.sum(axis=0), kind)]
    mean = np.array([total / count for total in sums])

    def products(directions: np.ndarray, earlier: np.ndarray) -> tuple[np.ndarray, ...]:
        """With W = X directions: X'W, W'W, the overlaps of W with U = X earlier, and the sum of all squares."""
        b, k = directions.shape[1], earlier.shape[1]

        def measure(rows: np.ndarray) -> np.ndarray:
            x = rows - mean
            w = x @ directions
            return np.concatenate([(x.T @ w).ravel(), (w.T @ w).ravel(), ((x @ earlier).T @ w).ravel(), [np.vdot(x, x)]])

        flat = _summed(vectors, width, measure)
        cuts = np.cumsum([width * b, b * b, k * b])
        back, gram, overlaps, squares = np.split(flat, cuts)
        return back.reshape(width, b), gram.reshape(b, b), overlaps.reshape(k, b), squares[0]

    block = min(BLOCK, width)
    fresh = np.linalg.qr(np.random.default_rng(seed).standard_normal((width, block)))[0]
    basis = np.zeros((width, 0))  # V
    rows_by = np.zeros((width, 0))  # P, with U = X P
    images = np.zeros((width, 0))  # X'U
    bidiagonal = np.zeros((0, 0))  # U'X V
    coupling = np.zeros((0, block))  # U'X fresh, from the step before
    squares = longest = 0.0
    while fresh.shape[1]:
        # X fresh without its part in the last columns of U, which the step before has measured.
        last = rows_by[:, rows_by.shape[1] - coupling.shape[0] :]
        directions = fresh - last @ coupling
        back, gram, overlaps, squares = products(directions, rows_by)
        directions, back = directions - rows_by @ overlaps, back - images @ overlaps
        lengths, turn = np.linalg.eigh(gram - overlaps.T @ overlaps)
        lengths = np.sqrt(np.maximum(lengths, 0))
        longest = max(longest, lengths.max())
        keep = _kept(lengths, longest)
        lengths, turn = lengths[keep], turn[:, keep]

        before = bidiagonal.shape
        grown = np.zeros((before[0] + len(lengths), before[1] + fresh.shape[1]))
        grown[: before[0], : before[1]] = bidiagonal
        grown[before[0] - coupling.shape[0] : before[0], before[1] :] = coupling
        grown[before[0] :, before[1] :] = lengths[:, None] * turn.T
        bidiagonal = grown
        basis = np.hstack([basis, fresh])
        rows_by = np.hstack([rows_by, directions @ turn / lengths])
        new_images = back @ turn / lengths
        images = np.hstack([images, new_images])

        # What X'U adds to V; orthogonalised twice, since once leaves rounding errors.
        rest = new_images - basis @ (basis.T @ new_images)
        rest -= basis @ (basis.T @ rest)
        if not rest.shape[1] or basis.shape[1] >= width:
            break
        fresh, sizes, _ = np.linalg.svd(rest, full_matrices=False)
        fresh = fresh[:, _kept(sizes, longest)]
        fresh = np.linalg.qr(fresh - basis @ (basis.T @ fresh))[0]
        coupling = new_images.T @ fresh
        left, found, _ = np.linalg.svd(bidiagonal, full_matrices=False)
        tail = left[-len(lengths) :, :components]
        if len(found) >= components and np.linalg.norm(coupling.T @ tail, axis=0).max() <= CONVERGED * found[0]:
            break
    _, deviations, right = np.linalg.svd(bidiagonal, full_matrices=False)
    strong = _kept(deviations[:components], longest) if longest else np.zeros(0, bool)
    top = right[: len(strong)][strong].T
    return Whitening(count, sums, squares / count, basis @ top, deviations[: len(strong)][strong] ** 2 / count)


def scores(fitted: Whitening) -> Callable[[Column], Column]:
    """A function of a column of vectors that gives their whitened scores, one double per component."""
    mean = np.array([total / fitted.count for total in fitted.sums])
    turn = fitted.components / np.sqrt(fitted.variances)

    @F.arrow_udf(ArrayType(DoubleType()))
    def whitened(vectors: pa.Array) -> pa.Array:
        parts = [(rows - mean) @ turn for rows in _matrices(vectors, len(mean))]
        flat = np.concatenate(parts).ravel() if parts else np.zeros(0)
        bounds = np.arange(len(vectors) + 1, dtype=np.int32) * turn.shape[1]
        return pa.ListArray.from_arrays(pa.array(bounds), pa.array(flat))

    return whitened


def identity_error(vectors: DataFrame, column: str, fitted: Whitening) -> float:
    """Largest absolute entry of the whitened scores' covariance minus the identity, over all vectors."""
    mean = np.array([total / fitted.count for total in fitted.sums]) if fitted.count else np.zeros(0)
    k = fitted.components.shape[1]
    if not k:
        return 0.0
    turn = fitted.components / np.sqrt(fitted.variances)

    def measure(rows: np.ndarray) -> np.ndarray:
        z = (rows - mean) @ turn
        return np.concatenate([(z.T @ z).ravel(), z.sum(axis=0)])

    flat = _summed(vectors.select(column), len(mean), measure) / fitted.count
    second, first = flat[: k * k].reshape(k, k), flat[k * k :]
    return float(np.abs(second - np.outer(first, first) - np.eye(k)).max())
