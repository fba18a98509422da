"""Tests that every corpus query returns a result for each row of dirty input data."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from panelcast.llm import queries
from panelcast.llm.tables import REQUIRED_COLUMNS, read_table
from panelcast.session import run_concurrently
from panelcast.sources.tables import table_path
from tests.llm.corpus import to_multiset

PER_DOCUMENT_QUERIES = [
    queries.pii_spans,
    queries.simhash_dedup,
    queries.toxicity_scores,
    queries.language_id,
    queries.bpe_round_trip,
    queries.substring_dedup,
    queries.line_dedup,
    queries.decontamination,
    queries.license_scan,
]
# Names that operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """answers buckets candidates carried count dropped features fingerprint hashes held_out
    hit_spans holder ids item_ids key lines n_words poll rank repeats scan score spans verdict
    window words""".split()


@pytest.fixture(scope="module")
def flawed_dir(tiny_dir, tmp_path_factory):
    """Copy the tiny tables, adding duplicate rows and keys, nulls in every column, and conflicting columns."""
    output_dir = str(tmp_path_factory.mktemp("flawed"))
    for name, (key, _) in REQUIRED_COLUMNS.items():
        table = pq.read_table(table_path(tiny_dir, name))
        rows = table.to_pylist()
        rows += [{**rows[1], column: None} for column in table.column_names]
        rows += [*rows[:5], {**rows[6], key: rows[7][key]}, {}]
        table = pa.Table.from_pylist(rows, table.schema)
        for column in CONFLICTING_COLUMN_NAMES:
            table = table.append_column(column, pa.repeat("x", len(table)))
        pq.write_table(table, table_path(output_dir, name))
    return output_dir


@pytest.fixture(scope="module")
def results(spark, flawed_dir):
    collected = run_concurrently(
        spark, lambda query: query(spark, flawed_dir).collect(), PER_DOCUMENT_QUERIES
    )
    return dict(zip(PER_DOCUMENT_QUERIES, collected, strict=True))


@pytest.mark.parametrize(
    "query", PER_DOCUMENT_QUERIES, ids=lambda query: query.__name__
)
def test_returns_one_result_per_input_row(spark, flawed_dir, results, query):
    ids_df = read_table(spark, flawed_dir, "documents").select("doc_id")
    assert to_multiset(row[:1] for row in results[query]) == to_multiset(ids_df)
    assert not any("x" in row[:] for row in results[query])


def test_returns_five_distinct_neighbours_per_query_vector(spark, flawed_dir):
    neighbours_df = queries.nearest_neighbours(spark, flawed_dir)
    query_ids_df = (
        read_table(spark, flawed_dir, "embeddings")
        .select("vec_id")
        .filter("vec_id % 50 = 0")
    )
    assert (
        neighbours_df.count()
        == len(to_multiset(neighbours_df.select("query_id", "vec_id")))
        == 5 * len(to_multiset(query_ids_df))
    )


def test_rejects_table_with_missing_required_columns(spark, tmp_path):
    pq.write_table(pa.table({"doc_id": [1]}), table_path(str(tmp_path), "documents"))
    with pytest.raises(ValueError, match="lacks the columns text"):
        read_table(spark, str(tmp_path), "documents")
