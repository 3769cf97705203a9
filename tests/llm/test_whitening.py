"""Whitened embeddings against the full covariance on small tables, odd rows included."""

import numpy as np
import pytest

from tablewright.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string"


def expected(rows, count):
    """Scores by numpy's eigenvectors, signs aside."""
    grid = np.floor(1024 * np.array(rows, np.float32).astype(float)) + 100_000
    centred = grid - grid.mean(axis=0)
    covariance = centred.T @ centred / len(grid)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:count], vectors[:, ::-1][:, :count]
    return centred @ vectors / np.sqrt(values), values / np.trace(covariance)


@pytest.mark.parametrize("width,count,many", [(12, 8, 90), (5, 8, 40), (150, 3, 400)])
def test_matches_eigenvectors_of_the_full_covariance(spark, width, count, many):
    random = np.random.default_rng(width)
    rows = (random.standard_normal((many, width)) * np.linspace(0.3, 1, width)).tolist()
    odd = [(1001, None), (1002, []), (1003, [None] * width), (1004, [float("nan")] * width),
           (1005, [float("inf")] * width), (1006, [1e30] * width), (1007, [1.0] * (width + 1))]
    table = spark.createDataFrame([(k, row, "x") for k, row in enumerate(rows)]
                                  + [(*one, None) for one in odd], SCHEMA).repartition(5)
    found = whitening.whiten_vectors(table, count).collect()
    count = min(count, width)
    scores, explained = expected(rows, count)
    assert sorted((r.vec_id, r.component) for r in found) == [
        (row, k) for row in range(many) for k in range(1, count + 1)]
    own = np.zeros((many, count))
    for row in found:
        own[row.vec_id, row.component - 1] = row.whitened
        assert row.explained == pytest.approx(explained[row.component - 1], rel=1e-10)
        assert row.n == many and row.identity_error < 1e-9
    signs = np.sign((own * scores).sum(axis=0))
    assert np.abs(own * signs - scores).max() < 1e-8


def test_deviation_is_exact(spark):
    rows = [[0.1, -2.5], [3.25, 0.7], [0.1, -2.5], [2e6, 0.0]]
    table = spark.createDataFrame([(k, row, "x") for k, row in enumerate(rows)], SCHEMA)
    grid = [[int(np.floor(1024 * float(np.float32(x)))) + 100_000 for x in row] for row in rows]
    sums = [sum(column) for column in zip(*grid, strict=True)]
    for row in whitening.whiten_vectors(table).collect():
        assert int(row.deviation) == sum((4 * x - s) ** 2
                                         for x, s in zip(grid[row.vec_id], sums, strict=True))


def test_nothing_varies(spark):
    def count(rows):
        return whitening.whiten_vectors(spark.createDataFrame(rows, SCHEMA)).count()

    assert count([]) == 0
    assert count([(1, None, "x")]) == 0
    assert count([(1, [1.0, 2.0], "x")]) == 0
    assert count([(1, [1.0, 2.0], "x"), (2, [1.0, 2.0], "x")]) == 0
    assert count([(1, [1.0, 2.0], "x"), (2, [1.0, 3.0], "x"), (2, [1.0, 3.0], "x")]) == 3
