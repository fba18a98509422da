"""Skew-resistant joins and windows for data with hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

_COPIES_PER_TASK = 8


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the default parallelism and the configured shuffle partition count."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return max(int(shuffle_partitions or 0), spark.sparkContext.defaultParallelism)


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    rows_per_salt: int = 32,
) -> DataFrame:
    """Inner or left join ``skewed_df`` to ``lookup_df`` on ``key``, salting the hot keys.

    AQE detects skew from input bytes, so it misses a key whose many small rows each join to one
    large row. Here that lookup row is replicated once per ``rows_per_salt`` matching rows, capped
    at several copies per task, and each matching row gets a salt by hash. Other keys are not
    replicated.
    """
    required_salts = ceil(count("*") / rows_per_salt)
    max_salts = lit(_COPIES_PER_TASK * get_parallelism(skewed_df.sparkSession))
    hot_keys = (
        skewed_df.groupBy(key)
        .agg(least(required_salts, max_salts).alias("_copies"))
        .filter("_copies > 1")
    )
    n_salts = coalesce("_copies", lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(hot_keys, key, "left").withColumn("_copy", salt).drop("_copies")

    left = with_salt(skewed_df, pmod(xxhash64(*skewed_df.columns), n_salts))
    right = with_salt(lookup_df, explode(sequence(lit(0), n_salts - 1)))
    # Use a sort-merge join: broadcasting the left side would keep all copies of a row in one task.
    return left.join(right.hint("merge"), [key, "_copy"], how).drop("_copy")


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    bucket: Column,
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``previous``, a struct of ``value_cols`` from the key's preceding row, or null if none.

    Equivalent to ``lag`` without sending all rows of a key to one task. The lag is first computed
    within each ``bucket``, which must be non-decreasing in ``order_col``. Only the first and last
    rows of each bucket then share a per-key window partition.
    """
    payload = struct(*value_cols)
    bucket_window = Window.partitionBy(*keys, bucket).orderBy(order_col)
    lagged = df.withColumns(
        {
            "previous": lag(payload).over(bucket_window),
            "_next": lead(order_col).over(bucket_window),
        }
    )
    is_interior = col("previous").isNotNull() & col("_next").isNotNull()
    boundary_window = Window.partitionBy(*keys, when(is_interior, bucket)).orderBy(
        order_col
    )
    previous = coalesce("previous", lag(payload).over(boundary_window))
    return lagged.withColumn("previous", previous).drop("_next")
