"""Tests for byte-pair encoding, using tiktoken as the reference."""

import hashlib
import os
import random
from itertools import batched
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from panelcast.llm import bpe, queries
from panelcast.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_docs_df,
    get_physical_plan,
)


@pytest.fixture(scope="module")
def ranks():
    return bpe.load_ranks(Path(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE))


@pytest.fixture(scope="module")
def encoding(ranks):
    return tiktoken.Encoding(
        "plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=300, deadline=None, database=None)
@given(word=st.text("abehnrst漢é", min_size=1, max_size=60))
def test_encode_word_merges_in_rank_order(ranks, encoding, word):
    assert bpe.encode_word(word.encode(), ranks) == encoding.encode_ordinary(word)


@pytest.mark.parametrize("words_per_block", [40, 1_000_000])
def test_encoding_matches_tiktoken_and_round_trips(
    spark, ranks, encoding, words_per_block
):
    rng = random.Random(1)
    fragments = [*" \n\t\r\x1c\x85\xa0\u2003\ufeff'1²é漢😀!", "  ", "'s", "'LL", "the"]
    fragments.append("<|endoftext|>")
    rows = [
        *enumerate("".join(rng.choices(fragments, k=30)) for _ in range(100)),
        *EDGE_CASE_ROWS,
    ]
    docs_df = create_docs_df(spark, rows, ids=[0] * len(rows))
    encoded_df = bpe.encode(docs_df, ranks, words_per_block=words_per_block)
    decoded_df = encoded_df.withColumn("bytes", bpe.decode(spark, col("ids"), ranks))
    actual = [
        (doc_id, tuple(ids), bytes(content))
        for doc_id, ids, content in decoded_df.collect()
    ]
    assert to_multiset(actual) == to_multiset(
        (doc_id, tuple(encoding.encode_ordinary(text or "")), (text or "").encode())
        for doc_id, text in rows
    )
    assert "ReusedExchange" in get_physical_plan(
        decoded_df
    ) and "ENSURE_REQUIREMENTS" not in get_physical_plan(decoded_df)


def test_splitting_matches_tiktoken_across_unicode_versions(spark, ranks, encoding):
    """An apostrophe attaches to a preceding symbol but starts a new word after a letter or number."""
    code_points = [*range(0xD800), *range(0xE000, 0x34000)]
    texts = [
        "".join(f"{chr(code_point)}'s" for code_point in batch)
        for batch in batched(code_points, 2000)
    ]
    actual = dict(
        bpe.encode(create_docs_df(spark, list(enumerate(texts))), ranks).collect()
    )
    mismatches = [
        i for i, text in enumerate(texts) if actual[i] != encoding.encode_ordinary(text)
    ]
    assert mismatches == []


def test_empty_table_and_null_text_produce_no_tokens(spark, ranks):
    assert bpe.encode(create_docs_df(spark, []), ranks).collect() == []
    assert [
        row.ids
        for row in bpe.encode(create_docs_df(spark, [(1, None)]), ranks).collect()
    ] == [[]]


def test_unknown_ids_decode_to_null(spark, ranks):
    id_lists = [[ranks[b"a"], ranks[b"b"]], [], None, [10**6], [-1], [None]]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in id_lists], "ids array<int>"
    ).coalesce(1)
    decoded = ids_df.select(bpe.decode(spark, col("ids"), ranks)).collect()
    assert [row[0] for row in decoded] == [b"ab", b"", None, None, None, None]


def test_rejects_vocabulary_with_missing_bytes(spark):
    with pytest.raises(ValueError, match="every byte"):
        bpe.encode(create_docs_df(spark, []), {b"a": 0})


def test_query_hashes_token_ids_and_decoded_bytes(spark, data_dir, encoding):
    expected = []
    for row in read_table(spark, data_dir, "documents").collect():
        ids = encoding.encode_ordinary(row.text)
        contents = " ".join(map(str, ids)), row.text
        digests = [hashlib.sha256(content.encode()).hexdigest() for content in contents]
        expected.append((row.doc_id, len(ids), *digests))
    assert to_multiset(queries.bpe_round_trip(spark, data_dir)) == to_multiset(expected)


def test_small_batches_are_combined_into_blocks(monkeypatch):
    monkeypatch.setattr(
        bpe.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0)
    )
    batches = (
        pa.record_batch({"doc_id": [n], "words": [["a", f" w{n}"]]}) for n in range(5)
    )
    partitioned = pa.Table.from_batches(
        bpe._partition_words(batches, 2, words_per_block=6)
    )
    assert partitioned["doc_ids"].drop_null().to_pylist() == [[0, 1, 2], [3, 4]]
