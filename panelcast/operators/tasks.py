"""Helpers that apply a NumPy function to each collected series, with many series per Arrow batch."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

import panelcast
from panelcast.operators.skew import get_parallelism

Batches = Iterator[pa.RecordBatch]

# A fitted model can be far larger than its series, so keep output batches small.
_SERIES_PER_BATCH = 128


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` with this package pickled by value, so executors need not install it."""
    cloudpickle.register_pickle_by_value(panelcast)
    return df.mapInArrow(transform, schema)


def repartition_series(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition series across all cores before a CPU-intensive step.

    AQE sizes partitions by bytes and would coalesce thousands of small series into a single task,
    even though each takes many milliseconds to fit.
    """
    # Hash the keys, or Spark would skip the shuffle because the rows are already partitioned by them.
    return series.repartition(get_parallelism(series.sparkSession), xxhash64(*keys))


def map_series(
    series: DataFrame,
    func: Callable[..., Mapping[str, object]],
    arguments: Mapping[str, Column],
    returns: str,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add the columns declared in ``returns`` by calling ``func(**arguments)`` on each row.

    Numeric arrays are passed as NumPy arrays with NaN for null, and structs as dicts. Results use
    the same representation. Columns in ``drop`` are neither sent to Python nor returned.
    """

    def apply_per_row(**columns: Sequence) -> list[Mapping[str, object]]:
        return [func(**row) for row in _columns_to_rows(columns)]

    return map_series_batched(series, apply_per_row, arguments, returns, drop)


def map_series_batched(
    series: DataFrame,
    func: Callable[..., Iterable[Mapping[str, object]]],
    arguments: Mapping[str, Column],
    returns: str,
    drop: Sequence[str] = (),
    batch_size: int = _SERIES_PER_BATCH,
) -> DataFrame:
    """Like :func:`map_series`, for a function that takes and returns up to ``batch_size`` rows."""
    passthrough_schema = series.drop(*drop).schema
    result_schema = StructType.fromDDL(returns)
    schema = StructType([*passthrough_schema, *result_schema])
    result_type = to_arrow_type(result_schema)
    output_names = schema.names
    argument_names = list(arguments)

    def transform(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, batch.num_rows, batch_size):
                chunk = batch.slice(start, batch_size)
                kwargs = {
                    name: _column_to_values(chunk[f"_{name}"])
                    for name in argument_names
                }
                # Overflow already shows in the affected series' result; keep it from flooding the logs.
                with np.errstate(all="ignore"):
                    results = pa.array(
                        list(func(**kwargs)), result_type, from_pandas=True
                    )
                columns = [*chunk.columns[: -len(kwargs)], *results.flatten()]
                yield pa.RecordBatch.from_arrays(columns, output_names)

    argument_cols = [column.alias(f"_{name}") for name, column in arguments.items()]
    return map_batches(
        series.select(*passthrough_schema.names, *argument_cols), transform, schema
    )


def _columns_to_rows(columns: Mapping[str, Sequence]) -> list[dict]:
    return [
        dict(zip(columns, row, strict=True))
        for row in zip(*columns.values(), strict=True)
    ]


def _column_to_values(column: pa.Array) -> Sequence:
    if pa.types.is_struct(column.type):
        return _columns_to_rows(
            dict(
                zip(
                    column.type.names,
                    map(_column_to_values, column.flatten()),
                    strict=True,
                )
            )
        )
    if pa.types.is_list(column.type):
        items = _column_to_values(column.flatten())
        end_offsets = np.cumsum(column.value_lengths().fill_null(0).to_numpy()).tolist()
        return [items[start:end] for start, end in pairwise([0, *end_offsets])]
    return column.to_numpy(zero_copy_only=False)
