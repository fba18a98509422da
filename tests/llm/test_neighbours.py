"""Tests for approximate nearest neighbour search."""

import numpy as np
import pytest

from panelcast.llm import cross_polytope, queries
from panelcast.llm.neighbours import build_vector_index, search, tune_probes
from panelcast.llm.tables import read_table

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(vectors, query_ids, k=5):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    for query_id in query_ids:
        query = np.array(vectors[query_id])
        similarities = (matrix * query).sum(axis=1) / np.linalg.norm(matrix, axis=1)
        ranked_indices = [
            i for i in np.lexsort([ids, -similarities]) if ids[i] != query_id
        ]
        for rank, i in enumerate(ranked_indices[:k], 1):
            score = pytest.approx(similarities[i] / np.linalg.norm(query), abs=1e-12)
            yield query_id, rank, ids[i], score


def compute_recall(actual, expected):
    scores = {(query_id, vec_id): score for query_id, _, vec_id, score in actual}
    return np.mean([scores.get((row[0], row[2])) == row[3] for row in expected])


def test_exhaustive_probing_is_exact_with_skewed_cells(spark):
    rng = np.random.default_rng(1)
    vectors = dict(enumerate(rng.normal(size=(300, 12)).tolist()))
    vectors |= dict.fromkeys(range(0, 300, 3), vectors[0])
    vectors_df = spark.createDataFrame(vectors.items(), SCHEMA)
    neighbours_df = search(
        build_vector_index(vectors_df),
        vectors_df.filter("vec_id < 30"),
        5,
        1000,
        cell_size=16,
    )
    assert sorted(map(tuple, neighbours_df.collect())) == list(
        brute_force_neighbours(vectors, range(30))
    )


def test_tuned_probes_achieve_high_recall_on_held_out_queries(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(100, 32))
    vectors = dict(
        enumerate((centres.repeat(30, 0) + 0.5 * rng.normal(size=(3000, 32))).tolist())
    )
    vectors_df = spark.createDataFrame(vectors.items(), SCHEMA)
    index = build_vector_index(vectors_df)
    tuning = tune_probes(index, vectors_df.filter("vec_id % 20 = 1"))
    assert tuning.recall >= 0.97 and tuning.n_probes < index.tables.n_buckets / 10
    actual = search(
        index, vectors_df.filter("vec_id % 20 = 0"), n_probes=tuning.n_probes
    ).collect()
    assert (
        compute_recall(
            actual, list(brute_force_neighbours(vectors, range(0, 3000, 20)))
        )
        >= 0.9
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-1e300, 0.0]),
        (3, [1e-300]),
        (3, [7.0, 7.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    vectors_df = spark.createDataFrame(
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 1.0])], SCHEMA
    )
    vectors_df = vectors_df.selectExpr("*", "'mine' AS buckets", "0 AS score")
    neighbours_df = search(
        build_vector_index(vectors_df),
        vectors_df.filter("vec_id NOT IN (2, 3)"),
        n_probes=1,
    )
    assert sorted(neighbours_df.collect()) == [(1, 1, 3, 1.0), (1, 2, 2, -1.0)]


def test_empty_table_has_no_neighbours(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert search(build_vector_index(empty_df), empty_df).collect() == []


def test_fast_transform_produces_normalized_hadamard_matrix():
    matrix = cross_polytope.hadamard(np.eye(16))
    np.testing.assert_allclose(matrix @ matrix.T, np.eye(16))
    np.testing.assert_allclose(np.abs(matrix), 0.25)


def test_probe_sequence_starts_at_primary_bucket_and_covers_all_buckets():
    hash_tables = cross_polytope.generate_hash_tables(
        n_dimensions=8, n_bits=10, n_tables=2, seed=3
    )
    vectors = np.random.default_rng(3).normal(size=(5, 8))
    probe_order = hash_tables.buckets(vectors, hash_tables.n_buckets)
    assert (np.sort(probe_order) == np.arange(1024)).all()
    for n_probes in 1, 20:
        assert (
            hash_tables.buckets(vectors, n_probes) == probe_order[..., :n_probes]
        ).all()


def test_query_achieves_high_recall(spark, data_dir):
    vectors_df = read_table(spark, data_dir, "embeddings")
    vectors = dict(vectors_df.select("vec_id", "embedding").collect())
    neighbours_df = queries.nearest_neighbours(spark, data_dir)
    assert [dtype for _, dtype in neighbours_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    expected = list(
        brute_force_neighbours(
            vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0]
        )
    )
    assert neighbours_df.count() == len(expected)
    assert compute_recall(neighbours_df.collect(), expected) >= 0.9
