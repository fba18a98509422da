"""Helpers for comparing Spark results with DuckDB reference results."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelcast.sources.tables import SCHEMAS, table_path


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(statement))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and tiny floating-point differences."""
    actual_table = _sort_rows(actual)
    expected_table = _sort_rows(expected)
    assert actual_table.column_names == expected_table.column_names
    assert actual_table.schema.types == expected_table.schema.types
    assert actual_table.num_rows == expected_table.num_rows
    for name, left, right in zip(
        actual_table.column_names,
        actual_table.columns,
        expected_table.columns,
        strict=True,
    ):
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(
                right.is_null()
            ), f"{name} is null in other rows"
            np.testing.assert_allclose(
                left.to_numpy(), right.to_numpy(), 1e-9, 1e-9, err_msg=name
            )
        else:
            assert left.equals(right), f"{name} differs"


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
