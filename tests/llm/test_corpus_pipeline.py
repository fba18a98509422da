"""Tests for the corpus pipeline stages, from raw documents to token ids."""

import hashlib

import pyarrow as pa
import pytest

import corpus_pipeline
from panelcast.sources.storage import materialize
from tests.llm.corpus import to_multiset, cluster_like, create_docs_df

FOOTER = "Subscribe to our weekly newsletter"
BENCHMARK_QUESTION = "Which planet of the solar system has the largest number of moons?"
LONG_TEXT = " ".join(f"word{i}" for i in range(30_000))
ROWS = [
    (1, f"Rivers run to the sea\n{FOOTER}"),
    (2, f"rivers run to the SEA\n{FOOTER}"),
    (3, f"Bread needs flour and water\n{FOOTER}"),
    (4, f"A quiz asked: {BENCHMARK_QUESTION.upper()}"),
    (4, "Another text under the same id"),
    (5, "A row that comes twice"),
    (5, "A row that comes twice"),
    (6, "12345 !!!"),
    (7, None),
    (8, ""),
    (9, LONG_TEXT),
    (None, "A text without an id"),
]
EXPECTED_ROWS = [(1, "Rivers run to the sea"), ROWS[2], ROWS[4], ROWS[5], *ROWS[-2:]]


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = create_docs_df(spark, [(1, BENCHMARK_QUESTION)]).toDF(
        "item_id", "text"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_chained_stages_produce_expected_output(spark, folder):
    conflicting_columns = dict.fromkeys(
        ["score", "contaminated", "n_lines", "key", "carried"], ["x"] * 12
    )
    docs_df = create_docs_df(
        spark,
        ROWS,
        lang=[None] + ["en"] * 11,
        n_chars=[0] * 11 + [None],
        **conflicting_columns,
    )
    input_dtypes, row_counts = docs_df.dtypes, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, folder), name)
        assert docs_df.dtypes == input_dtypes
        row_counts.append(docs_df.count())
    assert row_counts == [9, 9, 7, 6]
    expected = [(doc_id, text, len(text), *"xxxxx") for doc_id, text in EXPECTED_ROWS]
    assert to_multiset(docs_df.drop("lang")) == to_multiset(expected)

    tokens_df = corpus_pipeline.tokenize(spark, docs_df, folder).select(
        "doc_id", "decoded_sha256"
    )
    digests = [
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in EXPECTED_ROWS
    ]
    assert to_multiset(tokens_df) == to_multiset(digests)


def test_language_filter_without_labels_drops_only_texts_with_no_letters(spark, folder):
    docs_df = create_docs_df(spark, ROWS, lang=pa.nulls(len(ROWS), pa.string()))
    assert corpus_pipeline.keep_known_languages(spark, docs_df, folder).count() == 9


def test_empty_corpus_produces_no_tokens(spark, folder):
    create_docs_df(spark, [], lang=pa.nulls(0, pa.string())).write.parquet(
        f"{folder}/documents.parquet"
    )
    tokens_df = corpus_pipeline.run(spark, folder)
    assert tokens_df.columns == [
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "ids",
    ]
    assert tokens_df.collect() == []


def test_deduplication_writes_fewer_files_than_shuffle_partitions(spark):
    rows = [(doc_id, f"text number {doc_id}") for doc_id in range(300)]
    n_cores = spark.sparkContext.defaultParallelism
    config_key = "spark.sql.shuffle.partitions"
    original_partitions = spark.conf.get(config_key)
    with cluster_like(spark):
        deduplicated_df = corpus_pipeline.drop_near_duplicates(
            spark, create_docs_df(spark, rows), ""
        )
        spark.conf.set(config_key, 8 * n_cores)
        try:
            materialized_df = materialize(deduplicated_df, "kept")
        finally:
            spark.conf.set(config_key, original_partitions)
    assert to_multiset(materialized_df) == to_multiset(rows)
    assert len(materialized_df.inputFiles()) <= n_cores
