"""Tests for toxicity scoring and its nearest-neighbour index. The toxic words are synthetic."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from panelcast.llm import block_max, queries
from panelcast.llm.calibration import fit_sigmoid, sigmoid
from panelcast.llm.tables import read_table
from panelcast.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, create_docs_df

TOXIC_WORDS = ["blorg", "snarf", "grumpf", "zonk"]
NON_TOXIC_WORDS = [first + second for first in "abcdefghij" for second in "klmnopqrst"]
LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def taught(spark):
    rng = random.Random(1)
    texts = {
        doc_id: " ".join(
            rng.choices(NON_TOXIC_WORDS, k=40)
            + rng.choices(TOXIC_WORDS, k=3 * (doc_id % 5 == 0))
        )
        for doc_id in range(300)
    }
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(200)]
    labels += [(0, 1), (0, 0), (1, None), (None, 1), (9001, 1), (9004, 0), (123456, 1)]
    docs_df = create_docs_df(spark, [*texts.items(), *EDGE_CASE_ROWS])
    return texts, fit_toxicity_model(
        docs_df, spark.createDataFrame(labels, LABEL_SCHEMA), k=3
    )


def test_idf_is_computed_over_all_documents(taught):
    texts, model = taught
    assert set(model.idf) == set(TOXIC_WORDS)
    doc_freq = sum("zonk" in text for text in texts.values())
    n_docs = len(texts) + len(EDGE_CASE_ROWS)
    assert model.idf["zonk"] == pytest.approx(
        1 + math.log((1 + n_docs) / (1 + doc_freq))
    )


def test_evidence_lists_nearest_training_examples(spark, taught):
    texts, model = taught

    def vectorize(text):
        counts = Counter(text.split())
        weights = [
            counts[word] and (1 + math.log(counts[word])) * model.idf[word]
            for word in TOXIC_WORDS
        ]
        return tuple(np.round(np.divide(weights, np.linalg.norm(weights) or 1), 12))

    train_vectors = {vectorize(texts[doc_id]) for doc_id in range(200)}
    for row in score_toxicity(
        create_docs_df(spark, list(texts.items())[200:]), model
    ).collect():
        assert (row.score >= 0.5) == (row.doc_id % 5 == 0)
        cosines = sorted(
            (np.dot(vectorize(row.text), vector) for vector in train_vectors),
            reverse=True,
        )
        assert [neighbour.cosine for neighbour in row.evidence] == pytest.approx(
            [*filter(None, cosines[:3])]
        )
        for neighbour in row.evidence:
            neighbour_vector = vectorize(texts[neighbour.doc_id])
            assert neighbour.cosine == pytest.approx(
                np.dot(vectorize(row.text), neighbour_vector)
            )


def test_edge_case_rows_get_the_same_low_score(spark, taught):
    scored = score_toxicity(
        create_docs_df(spark, EDGE_CASE_ROWS, poll=[1] * len(EDGE_CASE_ROWS)), taught[1]
    ).collect()
    assert to_multiset(row[:3] for row in scored) == to_multiset(
        (*row, 1) for row in EDGE_CASE_ROWS
    )
    assert all(
        0 < row.score == scored[0].score < 0.1 and not row.evidence for row in scored
    )


def test_empty_training_set_gives_zero_scores(spark):
    model = fit_toxicity_model(
        create_docs_df(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert score_toxicity(create_docs_df(spark, [(1, "zonk")]), model).collect() == [
        (1, "zonk", 0.0, [])
    ]
    assert score_toxicity(create_docs_df(spark, []), model).collect() == []


@pytest.mark.parametrize("block_size", [1, 8, 1000])
def test_block_max_search_matches_brute_force(block_size):
    rng = np.random.default_rng(block_size)
    matrix = rng.integers(1, 5, (450, 30)) * (rng.random((450, 30)) < 0.15) / 4
    rows, terms = np.nonzero(matrix[:400])
    index = block_max.build_index(rows, terms, matrix[rows, terms], 30, block_size)
    for query in matrix[400:]:
        dot_products = matrix[:400] @ query
        expected_ids = np.argsort(-dot_products, kind="stable")[
            : min(7, np.count_nonzero(dot_products))
        ]
        actual_ids, scores = index.nearest(np.flatnonzero(query), query[query > 0], 7)
        assert (actual_ids.tolist(), scores.tolist()) == (
            expected_ids.tolist(),
            dot_products[expected_ids].tolist(),
        )


def test_calibration_recovers_known_sigmoid_parameters():
    scores = np.linspace(-2, 2, 41)
    positive_counts = 1e5 * sigmoid(3 * scores - 1)
    assert fit_sigmoid(scores, positive_counts, 1e5 - positive_counts) == pytest.approx(
        (3, -1), abs=1e-3
    )


def test_holdout_recall_and_false_positive_rate_meet_thresholds(spark, data_dir):
    labels_df = read_table(spark, data_dir, "labels")
    rows = queries.toxicity_scores(spark, data_dir).join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in rows if row.held_out
    )
    assert confusion_matrix[1, 1] >= confusion_matrix[1, 0]
    assert confusion_matrix[0, 1] <= 0.03 * confusion_matrix[0, 0]
