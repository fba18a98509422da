"""Vector arithmetic on array columns.

Sums run in array order, so their results do not depend on how Spark partitioned the rows.
"""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    coalesce,
    get,
    inline,
    lit,
    size,
    sort_array,
    transform,
    try_divide,
    try_element_at,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once rather than at every reference."""
    return transform(array(value), lambda x: body(x))[0]


def record(fields: Mapping[str, Column]) -> Column:
    """Build a struct from a mapping of field names to columns."""
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def explode_rows(rows: Iterable[Mapping[str, Column]]) -> Column:
    """Generate one output row per mapping. Unlike ``unpivot``, this preserves partitioning."""
    return inline(array(*map(record, rows)))


def expand_struct(struct: Column) -> Column:
    """Expand an expensive struct expression into one column per field.

    Spark inlines a projected expression into every filter that uses it. It does not inline
    generators, so the struct is evaluated once per row.
    """
    return inline(array(struct))


def head(values: Column, count: Column | int) -> Column:
    """Return the first ``count`` elements."""
    return F.slice(values, 1, count)


def drop_first(values: Column, count: Column | int) -> Column:
    """Return all but the first ``count`` elements."""
    return F.slice(values, count + 1, size(values))


def last(values: Column) -> Column:
    """Return the last element, or null if the array is empty."""
    return try_element_at(values, lit(-1))


def array_sum(values: Column) -> Column:
    """Return the sum of the elements."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def mean(values: Column) -> Column:
    """Return the mean of the elements, or null if the array is empty."""
    return try_divide(array_sum(values), size(values))


def mean_square(values: Column) -> Column:
    """Return the mean of the squared elements, or null if the array is empty."""
    sum_squares = aggregate(values, lit(0.0), lambda acc, x: acc + x * x)
    return try_divide(sum_squares, size(values))


def dot(left: Column, right: Column) -> Column:
    """Return the dot product of two equal-length arrays."""
    return array_sum(zip_with(left, right, lambda a, b: a * b))


def subtract(left: Column, right: Column) -> Column:
    """Return the element-wise difference of two equal-length arrays."""
    return zip_with(left, right, lambda a, b: a - b)


def centred(values: Column) -> Column:
    """Subtract the mean from each element."""
    return let(mean(values), lambda avg: transform(values, lambda x: x - avg))


def differences(values: Column, lag: int = 1) -> Column:
    """Difference the array at the given ``lag``. The result is ``lag`` elements shorter."""
    return transform(drop_first(values, lag), lambda x, i: x - values[i])


def has_distinct_values(values: Column) -> Column:
    """Check whether the array contains at least two distinct non-null values."""
    return coalesce(array_min(values) < array_max(values), lit(False))


def deduplicate_by_key(records: Column, key: str) -> Column:
    """Keep the last struct for each value of the ``key`` field, in ascending key order."""
    key_positions = transform(
        records, lambda item, i: record({"key": item[key], "place": i})
    )

    def keep_last(sorted_keys: Column) -> Column:
        return F.filter(
            sorted_keys,
            lambda item, i: ~item["key"].eqNullSafe(get(sorted_keys, i + 1)["key"]),
        )

    return transform(
        let(sort_array(key_positions), keep_last), lambda item: records[item["place"]]
    )
