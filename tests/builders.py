"""Helpers for building small test DataFrames and collecting results."""

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from panelcast.sources.tables import SCHEMAS
from panelcast.spec import INFLATION

Values = Sequence[float | None] | np.ndarray


def month(offset: int) -> dt.date:
    """Return the first day of the month ``offset`` months after January 2020."""
    years, months = divmod(offset, 12)
    return dt.date(2020 + years, months + 1, 1)


def table(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(list(rows), SCHEMAS[name]).coalesce(2)


def make_rates(
    spark: SparkSession, inflation: Mapping[int, Values], **regressors: Values
) -> DataFrame:
    """Build an ``area_rates`` table starting in January 2020, with regressors shared by all areas."""

    def build_row(area: int, i: int, target: float | None) -> tuple:
        regressor_values = [
            regressors[x][i] if x in regressors else None for x in INFLATION.regressors
        ]
        return (
            area,
            month(i),
            *[None if v is None else float(v) for v in (target, *regressor_values)],
        )

    rows = [
        build_row(area, i, y)
        for area, values in inflation.items()
        for i, y in enumerate(values)
    ]
    return table(spark, "area_rates", rows)


def collect_column(df: DataFrame, column: str, order_by: str = "month_start") -> list:
    """Collect one column as a list, sorted by the ``order_by`` column."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[order_by])]


def collect_row_set(df: DataFrame, *columns: str) -> set[tuple]:
    """Collect rows as a set of tuples, optionally selecting only the given columns."""
    return {tuple(row) for row in (df.select(*columns) if columns else df).collect()}
