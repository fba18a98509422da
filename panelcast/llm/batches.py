"""Utilities for processing array columns with NumPy in batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

import panelcast

ITEMS_PER_SLICE = 250_000
_SMALL_BUFFER_CONF = {
    # Text batches reach the 64 MB default, and both the JVM and Python hold several copies of each.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    # On a mounted disk, each vectored I/O thread retains the buffer of an entire column chunk.
    "parquet.hadoop.vectored.io.enabled": "false",
}
_SPARK_HASH_SEED = 42


def ship_package_to_executors() -> None:
    """Pickle this package by value, so it does not need to be installed on executors.

    Code that runs in tasks must import the package's functions by name, not through their modules.
    """
    cloudpickle.register_pickle_by_value(panelcast)


def limit_buffers(spark: SparkSession) -> None:
    """Configure the session to use small buffers for Parquet reads and Arrow transfers to Python.

    Both use off-heap memory that executors and their Python workers retain after a task, so usage
    accumulates over the steps of a job. Settings already made on the session are not overridden.
    """
    for key, value in _SMALL_BUFFER_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def broadcast_value[Value](spark: SparkSession, value: Value) -> Callable[[], Value]:
    """Broadcast a value of bounded size and return a getter that tasks call to access it."""
    ship_package_to_executors()
    broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    cache = []

    def get_value() -> Value:
        if not cache:
            cache.append(cloudpickle.loads(broadcast.value))
        return cache[0]

    return get_value


def map_lists(
    lists: Column,
    func: Callable[[pa.ListArray], pa.Array],
    return_type: str,
    items_per_slice: int = ITEMS_PER_SLICE,
) -> Column:
    """Apply ``func`` to an array column as an Arrow UDF, producing one value per array."""
    ship_package_to_executors()

    def apply_in_slices(batch: pa.Array) -> pa.Array:
        results = [
            func(batch[rows])
            for rows in slice_by_size(sizes_of(batch), items_per_slice)
        ]
        # Python workers outlive their task and would otherwise hold unused Arrow memory while idle.
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results)

    return arrow_udf(apply_in_slices, return_type)(lists)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices with a total size of at most ``limit``; a larger row gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sizes_of(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list, or 0 for null."""
    return lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return each list's start offset in the flattened array, followed by the total length."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each element of the flattened array."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def to_list_array(sizes: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Split values into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def to_struct_array(**columns: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length columns into a struct array."""
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def hash_strings(strings: Iterable[str]) -> np.ndarray:
    """Hash each string to an unsigned integer that matches Spark's ``xxhash64`` bit for bit."""
    digest = xxhash.xxh64_intdigest
    return np.array(
        [digest(item.encode(), _SPARK_HASH_SEED) for item in strings], np.uint64
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
