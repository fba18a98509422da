"""Tests for benchmark contamination detection and span merging."""

import random
import re

import pytest
from pyspark.sql.functions import col

from panelcast.llm.contamination import find_contamination
from panelcast.llm.spans import merge_spans
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    cluster_like,
    create_docs_df,
    generate_random_words,
)


def items(spark, rows):
    return create_docs_df(spark, rows).toDF("item_id", "text")


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(rows, benchmark):
    ngram_index = {}
    for item_id, text in benchmark:
        words = tokenize(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + 10]), set()).add(item_id)
    for doc_id, text in rows:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for size in {len(ngram) for ngram in ngram_index}:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids - {None}
        yield doc_id, len(words), len(hit_positions), bool(hit_positions), *sorted(
            matched_ids
        )


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 0])
def test_contamination_matches_brute_force(spark, max_broadcast_bytes):
    rng = random.Random(1)
    benchmark = [
        (item_id, " ".join(generate_random_words(rng, rng.randrange(8, 14), 2)))
        for item_id in range(12)
    ]
    benchmark += [
        (20, "Lonely"),
        (21, "two, Words"),
        (21, "w5 w6 w7"),
        (22, "?!"),
        (23, None),
    ]
    benchmark += [
        (24, "two words"),
        (None, "without an id"),
        (25, "école"),
        (26, "not seen here"),
    ]
    rows = [
        (doc_id, ", ".join(generate_random_words(rng, rng.randrange(40), 2)))
        for doc_id in range(80)
    ]
    rows += [
        (100, "lonely"),
        (101, "TWO-words lonely_two"),
        (102, "words two"),
        *EDGE_CASE_ROWS,
    ]
    with cluster_like(spark):
        result_rows = find_contamination(
            create_docs_df(spark, rows, key=["k"] * len(rows), n_hit=[-1] * len(rows)),
            items(spark, benchmark),
            max_broadcast_bytes=max_broadcast_bytes,
        ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_hit, row.contaminated, *row.item_ids)
        for row in result_rows
    ]
    assert to_multiset(actual) == to_multiset(
        brute_force_contamination(rows, benchmark)
    )
    assert {row.key for row in result_rows} == {"k"}


def test_handles_empty_documents_or_benchmark(spark):
    rows = [(1, "some words")]
    assert (
        find_contamination(create_docs_df(spark, []), items(spark, rows)).collect()
        == []
    )
    result_df = find_contamination(create_docs_df(spark, rows), items(spark, []))
    assert result_df.collect() == [(1, "some words", 2, [], 0, [], False)]


def test_merge_spans_preserves_covered_positions(spark):
    rng = random.Random(2)
    span_lists = [
        [
            (start, start + rng.choice([1, 2, 3, 40]))
            for start in rng.choices(range(9 * n), k=n)
        ]
        for n in (0, 1, 2, 127, 128, 129, 700)
    ]
    spans_df = spark.createDataFrame(
        zip(span_lists), "spans array<struct<start: int, end: int>>"
    )
    for spans, merged in spans_df.withColumn(
        "merged", merge_spans(col("spans"))
    ).collect():
        covered = sorted({position for span in spans for position in range(*span)})
        assert [position for span in merged for position in range(*span)] == covered
        assert not {span.end for span in merged} & {span.start for span in merged}
