"""Numeric column expressions that use null as the only representation of missing values."""

import math
from collections.abc import Iterable
from functools import reduce
from operator import add, and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide, when


def is_finite(value: Column | str) -> Column:
    """Check whether the value is finite; null input gives null.

    NaN gives false because Spark orders it above infinity.
    """
    return F.abs(value) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    value = col(value) if isinstance(value, str) else value
    return when(is_finite(value), value)


def finite_columns(col_names: Iterable[str]) -> dict[str, Column]:
    """Build a ``withColumns`` mapping that applies :func:`finite_or_null` to each named column."""
    return {name: finite_or_null(name) for name in col_names}


def percent_change(value: Column, base: Column) -> Column:
    """Return the percent change from ``base`` to ``value``; null if either is null or base is 0."""
    return (try_divide(value, base) - 1) * 100


def has_conflicting_values(col_name: str) -> Column:
    """Return an aggregate that checks for multiple distinct values, counting null as a value."""
    has_conflict = (F.min(col_name) < F.max(col_name)) | (count(col_name) < count("*"))
    return (count(col_name) > 0) & has_conflict


def sum_of(terms: Iterable[Column]) -> Column:
    """Return the sum of the terms; 0 if there are none, and null if any is null."""
    return reduce(add, terms, lit(0))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; true if there are none."""
    return reduce(and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; false if there are none."""
    return reduce(or_, conditions, lit(False))
