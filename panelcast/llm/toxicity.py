"""Toxicity scoring by weighted k-nearest-neighbour voting, with the neighbours returned as evidence.

Abuse is usually a few words in a long text, so similarity over the full vocabulary would mostly
reflect the topic. Texts are therefore TF-IDF vectors over only the terms associated with the toxic
label, selected by Dunning's (1993) log-likelihood ratio. Neighbour search is exact in that space
and uses a block-max inverted index.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    count,
    count_if,
    exp,
    explode,
    log,
    when,
    xxhash64,
)

from panelcast.llm import block_max
from panelcast.llm.batches import (
    to_list_array,
    to_struct_array,
    map_lists,
    sizes_to_offsets,
    sizes_to_parent_indices,
    broadcast_value,
    sizes_of,
)
from panelcast.llm.calibration import fit_sigmoid
from panelcast.llm.rows import pack_columns, unpack_columns
from panelcast.llm.sampling import bounded_sample
from panelcast.llm.tables import materialize_intermediate
from panelcast.llm.text import letter_words
from panelcast.operators.tasks import repartition_series

# Term selection thresholds: lift in toxic texts, and the log-likelihood ratio for p = 0.0001.
_MIN_LIFT, _MIN_LIKELIHOOD_RATIO = 4.0, 15.1
# Vote weight is cosine / (cosine distance + _SOFTENING); _STANDING_VOTE is a "not toxic" prior.
_SOFTENING, _STANDING_VOTE = 0.1, 1.0

_SPARSE_VECTOR_TYPE = "array<struct<term: int, weight: double>>"
_KNN_VOTE_SCHEMA = "share double, evidence array<struct<doc_id: long, cosine: double, toxic_share: double>>"


class ExampleIndex(NamedTuple):
    """Index of deduplicated example vectors, each with its label counts and lowest document id."""

    index: block_max.BlockMaxIndex
    n_toxic: np.ndarray
    n_clean: np.ndarray
    doc_ids: pa.Array


class ToxicityModel(NamedTuple):
    """Fitted k-NN model: IDF per term, the example index and sigmoid calibration parameters."""

    idf: dict[str, float]
    examples: ExampleIndex
    k: int
    slope: float
    intercept: float


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    k: int = 15,
    max_examples: int = 50_000,
    max_chars: int = 128_000_000,
    max_terms: int = 20_000,
) -> ToxicityModel:
    """Fit a k-NN model on a sample of the documents with a ``toxic`` of 0 or 1 in ``labels``.

    The sample is capped at ``max_examples`` untruncated texts and ``max_chars`` characters, and the
    vocabulary at ``max_terms`` terms. Document frequencies are computed over all of ``docs``.
    Scores are calibrated on leave-one-out neighbour votes.

    Null ids and labels are ignored, an id with both labels is treated as toxic, and duplicate texts
    count once per label. If there are no toxic examples, every document scores 0.
    """
    valid_labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    labels_by_id = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("label"))
    sampled_labels = labels_by_id.orderBy(xxhash64("doc_id")).limit(max_examples)
    labelled = pack_columns(docs).join(
        broadcast(materialize_intermediate(sampled_labels, "labels")), "doc_id"
    )
    sample = materialize_intermediate(
        bounded_sample(labelled, max_examples, max_chars), "labelled-texts"
    )
    idf = _compute_idf(
        pack_columns(docs), _select_discriminative_terms(sample, max_terms)
    )

    vectors = materialize_intermediate(
        sample.withColumn("vector", _tf_idf("text", idf))
        .groupBy("vector")
        .agg(
            count_if("label").alias("n_toxic"),
            count_if(~col("label")).alias("n_clean"),
            F.min("doc_id").alias("doc_id"),
        ),
        "example-vectors",
    )
    examples = _build_example_index(vectors.orderBy("vector").toArrow(), len(idf))
    if not examples.n_toxic.any():
        return ToxicityModel(idf, examples, k, 0.0, float("-inf"))
    return ToxicityModel(idf, examples, k, *_calibrate(vectors, examples, k))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, and the supporting ``evidence``.

    The evidence lists the nearest distinct examples by descending similarity, each with its
    ``doc_id``, ``cosine`` and the ``toxic_share`` of its labels; ties are broken by term order. A
    text with no vocabulary terms, such as a null or empty one, has no evidence and gets the score
    calibrated on such texts among the examples.
    """
    get_examples = broadcast_value(docs.sparkSession, model.examples)
    k = model.k
    vector = _tf_idf("text", model.idf)
    votes = map_lists(
        vector, lambda vectors: _knn_vote(vectors, get_examples(), k), _KNN_VOTE_SCHEMA
    )
    score = 1 / (1 + exp(-(model.slope * col("poll.share") + model.intercept)))
    results = {"score": score, "evidence": col("poll.evidence")}
    return unpack_columns(pack_columns(docs).withColumn("poll", votes), docs, results)


def _distinct_terms(text_col: str) -> Column:
    return explode(array_distinct(letter_words(text_col))).alias("term")


def _select_discriminative_terms(sample: DataFrame, max_terms: int) -> DataFrame:
    counts = materialize_intermediate(
        sample.select("label", _distinct_terms("text"))
        .groupBy("term")
        .agg(count_if("label").alias("toxic"), count_if(~col("label")).alias("clean")),
        "term-counts",
    )
    toxic, clean = col("toxic"), col("clean")
    total_toxic, total_clean = (
        total or 1 for total in counts.agg(F.sum(toxic), F.sum(clean)).first()
    )

    def llr_component(observed: Column, total: int) -> Column:
        expected = (toxic + clean) * (total / (total_toxic + total_clean))
        return when(observed > 0, 2 * observed * log(observed / expected)).otherwise(
            0.0
        )

    llr = llr_component(toxic, total_toxic) + llr_component(clean, total_clean)
    meets_min_lift = toxic / total_toxic >= _MIN_LIFT * clean / total_clean
    selected = counts.filter(meets_min_lift & (llr >= _MIN_LIKELIHOOD_RATIO))
    return materialize_intermediate(
        selected.orderBy(-llr, "term").limit(max_terms).select("term"), "terms"
    )


def _compute_idf(docs: DataFrame, terms: DataFrame) -> dict[str, float]:
    doc_terms = docs.select(_distinct_terms("text")).join(
        broadcast(terms), "term", "left_semi"
    )
    idf = 1 + log((1 + docs.count()) / (1 + count("*")))
    return dict(sorted(doc_terms.groupBy("term").agg(idf).collect()))


def _tf_idf(text_col: str, idf: dict[str, float]) -> Column:
    """Return the L2-normalized sparse vector of ``(1 + log count) * idf``, sorted by term id."""
    vocabulary = pa.array(list(idf), pa.string())
    idf_values = np.array(list(idf.values()))

    def vectorize(texts: pa.ListArray) -> pa.ListArray:
        token_ids = pc.index_in(texts.flatten(), vocabulary).fill_null(-1).to_numpy()
        doc_term_keys = (sizes_to_parent_indices(sizes_of(texts)) << 32 | token_ids)[
            token_ids >= 0
        ]
        doc_term_keys, counts = np.unique(doc_term_keys, return_counts=True)
        doc_indices = doc_term_keys >> 32
        terms = doc_term_keys.astype(np.int32)
        weights = (1 + np.log(counts)) * idf_values[terms]
        weights /= np.sqrt(np.bincount(doc_indices, weights**2))[doc_indices]
        entries = to_struct_array(term=terms, weight=weights)
        return to_list_array(np.bincount(doc_indices, minlength=len(texts)), entries)

    return map_lists(letter_words(text_col), vectorize, _SPARSE_VECTOR_TYPE)


def _build_example_index(table: pa.Table, n_terms: int) -> ExampleIndex:
    vectors = table["vector"].combine_chunks()
    terms, weights = (field.to_numpy() for field in vectors.flatten().flatten())
    rows = sizes_to_parent_indices(sizes_of(vectors))
    return ExampleIndex(
        block_max.build_index(rows, terms, weights, n_terms),
        table["n_toxic"].to_numpy(),
        table["n_clean"].to_numpy(),
        table["doc_id"].combine_chunks(),
    )


def _find_neighbours(
    vectors: pa.ListArray, examples: ExampleIndex, k: int
) -> tuple[np.ndarray, ...]:
    """Return the query index, example row and cosine similarity of each neighbour, as arrays."""
    terms, weights = (field.to_numpy() for field in vectors.flatten().flatten())
    neighbours = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for query_index, (start, end) in enumerate(
        pairwise(sizes_to_offsets(sizes_of(vectors)))
    ):
        if start < end:
            rows, cosines = examples.index.nearest(
                terms[start:end], weights[start:end], k
            )
            neighbours.append(
                (np.full(len(rows), query_index), rows, np.minimum(cosines, 1))
            )
    return tuple(map(np.concatenate, zip(*neighbours, strict=True)))


def _vote_weight(cosine: np.ndarray | float) -> np.ndarray | float:
    return cosine / (1 - cosine + _SOFTENING)


def _knn_vote(vectors: pa.ListArray, examples: ExampleIndex, k: int) -> pa.StructArray:
    query_indices, rows, cosines = _find_neighbours(vectors, examples, k)
    toxic_weight, total_weight = _sum_vote_weights(
        query_indices, rows, cosines, examples, len(vectors)
    )
    toxic_shares = examples.n_toxic[rows] / (
        examples.n_toxic[rows] + examples.n_clean[rows]
    )
    evidence = to_struct_array(
        doc_id=examples.doc_ids.take(rows), cosine=cosines, toxic_share=toxic_shares
    )
    evidence_by_text = to_list_array(
        np.bincount(query_indices, minlength=len(vectors)), evidence
    )
    return to_struct_array(share=toxic_weight / total_weight, evidence=evidence_by_text)


def _sum_vote_weights(
    query_indices: np.ndarray,
    rows: np.ndarray,
    cosines: np.ndarray,
    examples: ExampleIndex,
    n_texts: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's toxic vote weight and its total vote weight, including the prior."""
    toxic_weight, clean_weight = (
        np.bincount(query_indices, _vote_weight(cosines) * counts[rows], n_texts)
        for counts in (examples.n_toxic, examples.n_clean)
    )
    return toxic_weight, toxic_weight + clean_weight + _STANDING_VOTE


def _calibrate(
    vectors: DataFrame, examples: ExampleIndex, k: int
) -> tuple[float, float]:
    get_examples = broadcast_value(vectors.sparkSession, examples)

    def vote_leave_one_out(batch: pa.ListArray) -> pa.StructArray:
        toxic, total = _sum_vote_weights(
            *_find_neighbours(batch, get_examples(), k + 1), get_examples(), len(batch)
        )
        self_weight = _vote_weight(1.0) * (sizes_of(batch) > 0)
        return to_struct_array(
            if_toxic=(toxic - self_weight) / (total - self_weight),
            if_clean=toxic / (total - self_weight),
        )

    shares = map_lists(
        col("vector"), vote_leave_one_out, "if_toxic double, if_clean double"
    )
    scored = repartition_series(vectors, ["vector"]).withColumn("shares", shares)
    table = scored.select("shares.*", "n_toxic", "n_clean").toArrow()
    table = table.sort_by([(name, "ascending") for name in table.column_names])
    if_toxic, if_clean, n_toxic, n_clean = (
        column.to_numpy() for column in table.columns
    )
    zeros = np.zeros(len(table))
    scores = np.append(if_toxic, if_clean)
    return fit_sigmoid(scores, np.append(n_toxic, zeros), np.append(zeros, n_clean))
