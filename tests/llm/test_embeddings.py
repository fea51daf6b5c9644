"""The operators on embeddings, against versions that compare everything with everything. All vectors
are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundlens.llm import neighbours
from fundlens.llm.ball_codes import fit_codes, nearest_entries
from fundlens.llm.bidiagonal import singular_directions
from fundlens.llm.neighbours import nearest_vectors
from fundlens.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, label int, n long, component string"
ODD = [(900, None), (901, []), (902, [1.0, None, 0.0, 0.0]), (903, [float("nan"), 0.0, 0.0, 0.0]), (904, [float("inf"), 0.0, 0.0, 0.0]),
       (905, [1.0, 2.0]), (906, [3e30, 0.0, 0.0, 0.0])]


def table(spark, vectors, odd=()):
    """A table of the vectors and of rows that can't be used, with columns that clash with results."""
    rows = [(i, [float(c) for c in v], i % 3 or None, 7, "x") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows + [(i, v, 1, 7, "x") for i, v in odd], SCHEMA).repartition(3)


def clustered(rows, length, seed):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(5, length))
    return np.float32(centres[rng.integers(0, 5, rows)] + 0.2 * rng.normal(size=(rows, length)))


@pytest.mark.parametrize("made", [
    np.random.default_rng(1).normal(size=(50, 9)), np.random.default_rng(2).normal(size=(50, 9)) * np.logspace(0, -9, 9),
    np.vstack([np.eye(4)] * 2) - 0.25, np.eye(5), np.zeros((3, 3)), np.ones((4, 1)),
    np.random.default_rng(3).normal(size=(40, 2)) @ np.random.default_rng(4).normal(size=(2, 6))],
    ids=["full", "graded", "equal values", "identity", "zero", "one column", "two directions"])
def test_singular_directions(made):
    squares, directions = singular_directions(np.linalg.qr(made, mode="r"))
    want = np.linalg.svd(made, compute_uv=False) ** 2
    assert len(squares) == np.linalg.matrix_rank(made)
    np.testing.assert_allclose(squares, want[:len(squares)], rtol=1e-12)
    np.testing.assert_allclose(directions.T @ directions, np.eye(len(squares)), atol=1e-12)
    np.testing.assert_allclose(made.T @ made @ directions, directions * squares, atol=1e-12 * max(1, want[0]))


def test_whitening_equals_a_plain_eigendecomposition(spark):
    vectors = clustered(200, 4, 5)
    got = whiten(table(spark, vectors, ODD), 3).toPandas()
    x = np.floor(64 * vectors.astype(float)).astype(np.int64) + 1_000_000
    centred = x - x.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    want = (centred @ directions / np.sqrt(values))[:, ::-1][:, :3]
    found = got.pivot(index="vec_id", columns="component", values="whitened")
    assert list(found.index) == list(range(200)) and list(found.columns) == [1, 2, 3]
    np.testing.assert_allclose(np.abs(found.to_numpy()), np.abs(want), atol=1e-9)
    np.testing.assert_allclose(got.groupby("component").explained.first(), values[::-1][:3] / values.sum(), rtol=1e-9)
    deviations = ((200 * x - x.sum(0)) ** 2).sum(1)
    assert got[got.component == 1].set_index("vec_id").deviation.to_dict() == dict(enumerate(deviations.tolist()))
    assert got.identity_error.max() < 1e-9 and set(got.n) == {200}


@pytest.mark.parametrize("vectors", [[], [[1, 2, 3]], [[1, 2, 3]] * 4], ids=["no rows", "one row", "equal rows"])
def test_nothing_to_whiten(spark, vectors):
    assert whiten(table(spark, vectors)).count() == 0


def test_ring_search_equals_comparing_everything():
    rng = np.random.default_rng(6)
    for spread in (3, 30):  # small numbers give many ties
        parts, entries = rng.integers(-spread, spread, (500, 3)), rng.integers(-spread, spread, (20, 3))
        distances = ((parts[:, None] - entries[None]) ** 2).sum(-1)
        for before in (np.zeros(500, np.int64), rng.integers(0, 20, 500), distances.argmin(1)):
            best, least = nearest_entries(parts, entries, before)
            assert (best == distances.argmin(1)).all() and (least == distances.min(1)).all()


@pytest.mark.parametrize("rows", [300, 5, 0])
def test_codes_equal_plain_k_means(spark, rows):
    vectors = clustered(rows, 4, 7)
    coded, books = fit_codes(table(spark, vectors, ODD if rows else []), parts=2, entries=8)
    x = np.floor(256 * vectors.astype(float)).astype(np.int64).reshape(rows, 2, 2)
    want = x[:8].transpose(1, 0, 2).copy()

    def distances():
        return ((x[:, :, None] - want[None]) ** 2).sum(-1)
    for _ in range(2 if rows else 0):
        codes = distances().argmin(2)
        for p in range(2):
            for entry in np.unique(codes[:, p]):
                own = x[codes[:, p] == entry, p]
                want[p, entry] = own.sum(0) // len(own)
    got = {r.vec_id: (list(r.codes), r.error) for r in coded.collect()}
    assert len(got) == rows
    if rows:
        assert (books == want).all()
        assert got == {i: (d.argmin(1).tolist(), int(d.min(1).sum())) for i, d in enumerate(distances())}


def exact_neighbours(vectors, queries, k):
    products = {q: sorted(((-float((vectors[q] * v).sum()), i) for i, v in enumerate(vectors) if i != q and v.any()))[:k] for q in queries}
    return {(q, n + 1): (i, -s) for q, found in products.items() for n, (s, i) in enumerate(found)}


def test_neighbours_of_few_rows_are_exact(spark):
    vectors = clustered(300, 4, 8).astype(float)
    vectors[50:150] = vectors[50]  # a large group of copies, which tie
    vectors[7] = 0
    got = nearest_vectors(table(spark, vectors, ODD[:-1]), F.col("vec_id") % 10 == 0, 5).collect()
    assert {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in got} == exact_neighbours(vectors, range(0, 300, 10), 5)


@pytest.mark.parametrize("rows", [0, 1, 4])
def test_fewer_vectors_than_asked_for(spark, rows):
    vectors = clustered(rows, 4, 9)
    assert nearest_vectors(table(spark, vectors), F.col("vec_id") >= 0, 5).count() == rows * max(0, rows - 1)


def test_most_neighbours_are_found_in_many_shards(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 100)
    vectors = clustered(3000, 8, 10).astype(float) * np.random.default_rng(11).uniform(0.5, 1.5, (3000, 1))
    vectors[1000:1900] = vectors[1000] + 1e-3 * vectors[1000:1900]  # one bucket with a third of all rows
    got = nearest_vectors(table(spark, vectors), F.col("vec_id") % 20 == 0, 10).collect()
    want = exact_neighbours(np.float32(vectors).astype(float), range(0, 3000, 20), 10)
    true = {(q, i) for (q, _), (i, _) in want.items()}
    assert len(got) == len(want)
    assert len(true & {(r.query_id, r.vec_id) for r in got}) >= 0.9 * len(true)
