"""Resampling of irregular observations to a regular frequency."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    greatest,
    isnotnull,
    last,
    lead,
    least,
    row_number,
    sequence,
    struct,
    when,
)

from panelcast.functions.numeric import sum_of
from panelcast.operators.skew import with_previous_row
from panelcast.spec import Panel


def resample(
    df: DataFrame, panel: Panel, time_col: str, static_cols: Sequence[str] = ()
) -> DataFrame:
    """Resample each series over its full range, taking the latest row as of each period's start.

    ``df`` must be unique per series and ``time_col``. The whole row is copied, including nulls and
    ``time_col``. A period that starts before the first observation has all null values, except in
    ``static_cols``, which are constant for the series.

    Each row is exploded into the periods it covers, which avoids a calendar join and keeps the
    result partitioned by series for downstream windows.
    """
    step, time = panel.step, col(time_col)
    window = Window.partitionBy(*panel.keys).orderBy(time_col)
    indexed = df.withColumns(
        {"_within": step.index(time), "_from": step.next_index(time)}
    )
    observed_period = col("_within")
    valid_from = col("_from")
    spans = indexed.withColumns(
        {
            "_first": when(row_number().over(window) == 1, observed_period).otherwise(
                valid_from
            ),
            "_last": coalesce(lead(valid_from).over(window) - 1, observed_period),
        }
    )
    periods = when(col("_first") <= col("_last"), sequence("_first", "_last"))
    is_available = col("_period") >= valid_from
    value_cols = [
        name for name in df.columns if name not in (*panel.keys, *static_cols)
    ]
    return spans.withColumn("_period", explode(periods)).select(
        *panel.keys,
        step.start(col("_period")).alias(panel.time),
        *[when(is_available, col(name)).alias(name) for name in value_cols],
        *static_cols,
    )


def resample_in_blocks(
    df: DataFrame, panel: Panel, time_col: str, block_size: int, overlap: int
) -> DataFrame:
    """Like :func:`resample`, in blocks of ``block_size`` periods for series too long for one task.

    Adds a ``block`` column and partitions the result by series and block. Each block also includes
    the preceding ``overlap`` periods, flagged ``is_overlap``, for lookback windows.
    """
    step, time = panel.step, col(time_col)
    value_cols = [name for name in df.columns if name not in panel.keys]

    def get_block(period: Column) -> Column:
        return floor(period / block_size).cast("int")

    # Each row generates the periods that start after the previous row and at or before its own time.
    lagged = with_previous_row(
        df, panel.keys, time_col, get_block(step.index(time)), value_cols
    )
    last_period = step.index(time)
    first_period = coalesce(step.index(col("previous")[time_col]) + 1, last_period)
    blocks = explode(
        sequence(get_block(first_period), get_block(last_period + overlap))
    )
    spans = lagged.filter(first_period <= last_period).withColumn("block", blocks)
    repartitioned = spans.repartition(*panel.keys, "block")

    start = col("block") * block_size
    period = col("_period")
    periods = sequence(
        greatest(first_period, start - overlap),
        least(last_period, start + block_size - 1),
    )
    as_of_row = when(period >= step.next_index(time), struct(*value_cols)).otherwise(
        col("previous")
    )
    return repartitioned.withColumn("_period", explode(periods)).select(
        *panel.keys,
        "block",
        (period < start).alias("is_overlap"),
        step.start(period).alias(panel.time),
        *[as_of_row[name].alias(name) for name in value_cols],
    )


def downsample_events(
    events: DataFrame, panel: Panel, time_col: str, value_col: str
) -> DataFrame:
    """Reduce raw events to those :func:`resample` needs, without changing its output.

    For each period, keeps the event exactly at its start and the latest one after it. Timestamp
    ties are broken by the largest value.
    """
    time = col(time_col)
    grouped = events.groupBy(
        *panel.keys, panel.step.index(time), panel.step.next_index(time)
    )
    latest = grouped.agg(F.max(struct(time_col, value_col)).alias("latest"))
    return latest.select(*panel.keys, "latest.*")


def last_non_null(name: str, panel: Panel) -> Column:
    """Return the column's latest non-null value up to and including the current row."""
    return last(name, ignorenulls=True).over(panel.so_far())


def forward_fill(df: DataFrame, panel: Panel, value_cols: Sequence[str]) -> DataFrame:
    """Forward-fill each column independently, and count each row's filled nulls in ``n_filled``."""

    def count_non_null(columns: Sequence[Column | str]) -> Column:
        return sum_of(isnotnull(column).cast("int") for column in columns)

    filled = {name: last_non_null(name, panel) for name in value_cols}
    return df.withColumns(
        {
            **filled,
            "n_filled": count_non_null(list(filled.values()))
            - count_non_null(value_cols),
        }
    )
