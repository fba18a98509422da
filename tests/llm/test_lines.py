"""Tests for line-level deduplication and the perfect hash function it uses."""

import random
from collections import defaultdict

import numpy as np
import pytest

from panelcast.llm.lines import build_line_index, drop_shared_lines
from panelcast.llm.perfect_hash import build_perfect_hash
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_docs_df,
    get_physical_plan,
)

BROADCAST = {}
ROUTED = {"max_broadcast_bytes": -1, "probes_per_task": 50}


def brute_force_line_dedup(rows, min_docs):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= 20:
                doc_ids_by_line[normalize(line)].add(doc_id)
    for doc_id, text in rows:
        lines = [
            (line, doc_ids_by_line[normalize(line)])
            for line in (text or "").split("\n")
        ]
        kept_lines = [
            line for line, ids in lines if len(ids) < min_docs or doc_id == max(ids)
        ]
        yield doc_id, text and "\n".join(kept_lines), "mine", len(lines), len(
            lines
        ) - len(kept_lines)


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(1)
    line_pool = [f"Line number {i} of the shared pool" for i in range(300)]
    line_pool += ["é" * 19, "é" * 20, "É" * 20, "", "short"] * 4 + [
        "A line in most documents"
    ] * 80

    def generate_line():
        transform = rng.choice([str, str.upper, " \t{}\r".format, "{}\u00a0".format])
        return transform(rng.choice(line_pool))

    ids = [*range(120), 119, 3, None]
    rows = [
        (doc_id, "\n".join(generate_line() for _ in range(8))) for doc_id in ids
    ] + EDGE_CASE_ROWS
    rows.append((50, "\n".join(["A line in most documents"] * 2000)))
    docs_df = create_docs_df(spark, rows, lines=["mine"] * len(rows))
    return rows, docs_df, build_line_index(docs_df, lines_per_shard=10)


@pytest.mark.parametrize("min_docs", [2, 3])
@pytest.mark.parametrize("way", [BROADCAST, ROUTED])
def test_line_dedup_matches_brute_force(corpus, way, min_docs):
    rows, docs_df, index = corpus
    assert to_multiset(
        drop_shared_lines(docs_df, index, min_docs, **way)
    ) == to_multiset(brute_force_line_dedup(rows, min_docs))


def test_small_index_avoids_shuffling_documents(corpus):
    _, docs_df, index = corpus
    assert index.n_shards > 8
    assert "Exchange" not in get_physical_plan(drop_shared_lines(docs_df, index))


@pytest.mark.parametrize("rows", [[], [(1, "The only line of the only document")]])
def test_tables_without_shared_lines_are_unchanged(spark, rows):
    docs_df = create_docs_df(spark, rows)
    index = build_line_index(docs_df)
    for lookup_options in BROADCAST, ROUTED:
        assert to_multiset(
            drop_shared_lines(docs_df, index, **lookup_options).select("doc_id", "text")
        ) == to_multiset(rows)


@pytest.mark.parametrize("count", [0, 1, 2, 1000, 100_000])
def test_hash_function_is_minimal_perfect_and_compact(count):
    high = np.random.default_rng(count).integers(0, 5, count, np.uint64)
    low = np.arange(count, dtype=np.uint64)
    perfect_hash = build_perfect_hash(high, low)
    assert sorted(perfect_hash.slots(high, low)) == list(range(count))
    assert sum(array.nbytes for array in perfect_hash) <= 200 + 0.75 * count
