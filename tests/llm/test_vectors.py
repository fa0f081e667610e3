"""Links among embeddings compared with all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from marketmart.llm import spherical


def test_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spherical, "_MEETING", 40)  # crowded filters are dealt into parts
    draw = np.random.default_rng(1)
    centres = draw.standard_normal((40, 32))
    vectors = [centres[k % 40] * draw.uniform(0.5, 2) + draw.standard_normal(32) * draw.choice([0.05, 0.25]) for k in range(500)]
    vectors += [centres[0] + draw.standard_normal(32) * 0.01 for _ in range(120)] + [vectors[3], vectors[3]]
    labels = [None if k % 17 == 0 else k % 2 for k in range(len(vectors))]
    odd = [None, [0.0] * 32, [float("nan")] * 32, [None] * 32, []]
    rows = [(k, [float(x) for x in v], y, "x") for k, (v, y) in enumerate(zip(vectors, labels))]
    rows += [(1000 + k, v, 0, "x") for k, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, filter string")
    found = {r["vec_id"]: r for r in spherical.near_duplicates(table).collect()}

    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    known = np.array([y is not None for y in labels])
    same = np.array([-1 if y is None else y for y in labels])
    close = (unit @ unit.T >= 0.93) & (same[:, None] == same[None, :]) & known[:, None] & known[None, :]
    np.fill_diagonal(close, False)
    links = np.array([found[k]["n_links"] for k in range(len(vectors))])
    assert (links <= close.sum(axis=1)).all()
    assert links.sum() >= 0.99 * close.sum()
    assert found[621]["component_id"] <= 3  # a copy of vector 3 with the same label
    assert all(found[1000 + k]["n_links"] == 0 and found[1000 + k]["kept"] for k in range(len(odd)))


def test_many_copies_of_one_vector(spark):
    draw = np.random.default_rng(5)
    first = draw.standard_normal(16)
    near = first + draw.standard_normal(16) * 0.02
    vectors = [near, *[first] * 3000, -first, near]
    rows = [(k, v.tolist(), 1) for k, v in enumerate(vectors)] + [(1, first.tolist(), 1)]  # one row comes twice
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = [tuple(r) for r in spherical.near_duplicates(table).orderBy("vec_id").collect()]
    linked = [(k, 3001, 0, k == 0) for k in [0, 1, *range(1, 3001), 3002]]
    assert found == sorted([*linked, (3001, 0, 3001, True)])


def test_filters_found_are_all_that_exceed():
    code = spherical.ProductCode(10, 16)
    for vector in np.random.default_rng(2).standard_normal((50, 10)):
        vector /= np.linalg.norm(vector)
        every = (code.codes[0] @ vector[:5])[:, None] + (code.codes[1] @ vector[5:])[None, :]
        assert code.passed(vector).tolist() == np.flatnonzero(every.ravel() > code.bound).tolist()


@pytest.mark.parametrize("rows", [1_000, 100_000, 1_000_000])
def test_close_vectors_share_filters_in_tables_of_any_size(rows):
    code = spherical.ProductCode(64, spherical.code_words(rows))
    pairs = zip(*spherical.random_pairs(64, 3000, 0.93, np.random.default_rng(3)))
    assert np.mean([len(np.intersect1d(code.passed(a), code.passed(b))) > 0 for a, b in pairs]) > 0.995


def test_every_vector_passes_a_filter():
    code = spherical.ProductCode(64, 16)
    code.bound = 0.9  # too high for any vector
    assert all(len(code.passed(v / np.linalg.norm(v))) == 1 for v in np.random.default_rng(4).standard_normal((50, 64)))


@pytest.mark.parametrize("rows", [0, 1])
def test_tiny_tables(spark, rows):
    table = spark.createDataFrame([(7, [1.0, 2.0], 1)], "vec_id long, embedding array<double>, label int").limit(rows)
    assert [tuple(r) for r in spherical.near_duplicates(table).collect()] == [(7, 0, 7, True)] * rows
