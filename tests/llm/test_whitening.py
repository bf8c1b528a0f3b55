"""Whitening against a plain eigendecomposition, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pageledger.llm.jobs import whitened_embeddings
from pageledger.llm.whitening import fit_whitening, identity_error, is_finite_vector, scores


def fitted_rows(spark, x):
    df = spark.createDataFrame([(k, [float(v) for v in row]) for k, row in enumerate(x)], "id long, v array<double>")
    return df, fit_whitening(df, "v")


def check(spark, x):
    df, got = fitted_rows(spark, x)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    values, vectors = values[::-1][: len(got.variances)], vectors[:, ::-1][:, : len(got.variances)]
    assert np.allclose(got.variances, values, rtol=1e-10)
    assert np.isclose(got.total_variance, np.trace(np.cov(x.T, bias=True)))
    assert identity_error(df, "v", got) < 1e-7
    return df, got, vectors


def test_equals_eigenvectors(spark):
    rng = np.random.default_rng(1)
    x = rng.standard_normal((400, 30)) * np.linspace(3, 1, 30) + 50
    df, got, vectors = check(spark, x)
    assert len(got.variances) == 8
    assert np.allclose(np.abs(np.sum(got.components * vectors, axis=0)), 1, atol=1e-12)
    z = np.array([row[0] for row in df.orderBy("id").select(scores(got)(F.col("v"))).collect()])
    want = (x - x.mean(axis=0)) @ vectors / np.sqrt(got.variances)
    assert np.allclose(np.abs(z), np.abs(want), atol=1e-8)


def test_wide_vectors_converge_before_all_dimensions(spark):
    rng = np.random.default_rng(2)
    strong = rng.standard_normal((300, 10)) * np.arange(30, 20, -1) @ np.linalg.qr(rng.standard_normal((120, 10)))[0].T
    check(spark, strong + 0.01 * rng.standard_normal((300, 120)))


def test_repeated_eigenvalues_and_few_rows(spark):
    corners = np.vstack([np.eye(12), -np.eye(12)]) * 3
    _, got, _ = check(spark, corners)
    assert len(got.variances) == 8
    rng = np.random.default_rng(3)
    _, got, _ = check(spark, rng.standard_normal((4, 20)))
    assert len(got.variances) == 3


@pytest.mark.parametrize("x", [np.ones((5, 3)), np.ones((1, 3)), np.zeros((0, 3)), np.zeros((2, 0))])
def test_no_variance_has_no_components(spark, x):
    df, got = fitted_rows(spark, x)
    assert got.components.shape[1] == 0 and identity_error(df, "v", got) == 0


def test_query_skips_broken_vectors(spark, tmp_path):
    rng = np.random.default_rng(4)
    good = [(k, [float(v) for v in row], "kept") for k, row in enumerate(rng.normal(size=(50, 9)).astype(np.float32))]
    good += [good[0]]
    broken = [(90, None, None), (91, [None] * 9, ""), (92, [float("nan")] * 9, ""), (93, [float("inf")] + [0.0] * 8, "")]
    spark.createDataFrame(good + broken, "vec_id long, embedding array<float>, at string").write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = whitened_embeddings(spark, str(tmp_path)).toPandas()
    x = np.floor(1024 * np.array([v for _, v, _ in good])).astype(int) + 100_000
    assert len(rows) == 51 * 8 and set(rows.vec_id) == set(range(50)) and set(rows.n) == {51}
    want = {k: int(d) for k, d in zip([k for k, *_ in good], ((51 * x - x.sum(axis=0)) ** 2).sum(axis=1), strict=True)}
    assert {(row.vec_id, row.deviation) for row in rows.itertuples()} == set(want.items())
    assert rows.identity_error.max() < 1e-9
    values = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    assert np.allclose(rows.groupby("component").explained.first(), (values / values.sum())[:8])


def test_query_on_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert whitened_embeddings(spark, str(tmp_path)).count() == 0


def test_finite_vectors(spark):
    df = spark.createDataFrame([(None,), ([],), ([1.0],), ([1.0, None],)], "v array<double>")
    assert [row[0] for row in df.select(is_finite_vector(F.col("v"))).collect()] == [False, True, True, False]
