"""Whitening against NumPy's own eigenvectors and exact integer sums, on
vectors made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlake.llm import jobs, whitening
from feedlake.llm.eigen import leading_pairs

SCHEMA = "vec_id long, embedding array<float>, whitened string, n int"


def vectors(count: int, size: int) -> list[list[float]]:
    random = np.random.default_rng(5)
    mixed = random.standard_normal((count, size)) @ random.standard_normal((size, size)) + 3
    return mixed.astype(np.float32).tolist()


@pytest.mark.parametrize("values", [[9.0, 4, 1, 0.5, 0.1], [2.0, 2, 2, 1, 1, 0], [1.0] * 6, [3.0], [5.0, 5 - 1e-9, 1], [0.0, 0.0]])
def test_leading_pairs(values):
    basis = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values),) * 2))[0]
    matrix = basis @ np.diag(values) @ basis.T
    found, directions = leading_pairs(matrix, 4)
    k = min(4, len(values))
    assert np.allclose(found, sorted(values, reverse=True)[:k], atol=1e-12)
    assert np.allclose(directions @ directions.T, np.eye(k), atol=1e-12)
    assert np.allclose(matrix @ directions.T, directions.T * found, atol=1e-11)


def test_pairs_of_diagonal_and_wide_matrices():
    for matrix in (np.diag([1.0, 7, 3]), np.cov(np.random.default_rng(2).standard_normal((90, 300)), rowvar=False)):
        found, directions = leading_pairs(matrix, 20)
        assert np.allclose(found, np.linalg.eigvalsh(matrix)[::-1][:20], atol=1e-12)
        assert np.allclose(matrix @ directions.T, directions.T * found, atol=1e-11)


def test_whitened_vectors(spark, tmp_path):
    good = vectors(300, 20)
    rows = good + good[:40] + [good[7]] * 100
    odd = [None, [], good[0][:-1] + [None], good[0][:-1] + [math.nan], good[0][:-1] + [math.inf], [1.0, 2.0]]
    spark.createDataFrame([(i, v, "x", 1) for i, v in enumerate(rows + odd)], SCHEMA).repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = jobs.whitened_embeddings(spark, str(tmp_path)).toPandas()
    assert len(found) == len(rows) * 16 and set(found["vec_id"]) == set(range(len(rows)))

    placed = [[math.floor(64 * c) + 1_000_000 for c in v] for v in rows]
    distinct = np.array(sorted(set(map(tuple, placed))))
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - distinct.mean(axis=0)
    covariance = centred.T @ centred / n
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1][:16], directions[:, ::-1][:, :16]
    white = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    expected = (np.array(placed) - distinct.mean(axis=0)) @ directions / np.sqrt(values)
    signs = np.sign((white * expected).sum(axis=0))
    assert np.allclose(white, expected * signs, atol=1e-8)
    first = found[found["component"] == 1].sort_values("vec_id")
    assert first["deviation"].tolist() == [sum((n * x - int(s)) ** 2 for x, s in zip(v, sums)) for v in placed]
    assert set(found["n"]) == {n} and found["identity_error"].max() < 1e-9
    shares = found.groupby("component")["explained"].first().to_numpy()
    assert np.allclose(shares, values / np.trace(covariance))


def test_far_and_flat_vectors(spark):
    rows = spark.createDataFrame([([1e15, 1.0, 2.0],), ([-1e15, 1.0, 2.0],), ([5.0, 1.0, 2.0],)], "v array<double>")
    model = whitening.fit(rows, "v")
    assert (model.n, len(model.variances)) == (3, 1)
    places = [[math.floor(64 * c) + 1_000_000 for c in r.v] for r in rows.collect()]
    sums = [sum(column) for column in zip(*places)]
    found = [int(r.d) for r in rows.select(model.transform(F.col("v"))["deviation"].alias("d")).collect()]
    assert found == [sum((3 * x - s) ** 2 for x, s in zip(p, sums)) for p in places]


def test_no_vectors_and_equal_vectors(spark, tmp_path):
    none = spark.createDataFrame([(1, None, "x", 1)], SCHEMA)
    assert whitening.fit(none, "embedding") is None and whitening.fit(none.limit(0), "embedding") is None
    none.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert jobs.whitened_embeddings(spark, str(tmp_path)).count() == 0
    same = spark.createDataFrame([(1, [1.0, 2.0], "x", 1)] * 3, SCHEMA)
    model = whitening.fit(same, "embedding")
    assert model.n == 1 and len(model.variances) == 0
    assert [tuple(r.w) for r in same.select(model.transform(F.col("embedding")).alias("w")).collect()] == [(0, [])] * 3
