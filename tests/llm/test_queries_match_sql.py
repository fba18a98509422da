"""Tests that corpus queries return the same rows as their DuckDB reference SQL."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from panelcast.llm import queries, queries_sql
from panelcast.sources.tables import table_path
from tests.comparison import assert_same_rows

SQL_BY_QUERY = {
    queries.substring_dedup: queries_sql.WORDS_WITHOUT_REPEATS,
    queries.line_dedup: queries_sql.TEXTS_WITHOUT_SHARED_LINES,
    queries.decontamination: queries_sql.BENCHMARK_OVERLAP,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    with duckdb.connect() as connection:
        for name in "documents", "benchmark":
            connection.register(name, pq.read_table(table_path(data_dir, name)))
        expected = pa.table(connection.sql(SQL_BY_QUERY[query]))
    assert_same_rows(query(spark, data_dir), expected)
