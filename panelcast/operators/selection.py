"""Row selection by time order within each series."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, max_by, row_number, struct

from panelcast.functions.numeric import is_finite
from panelcast.spec import MIN_VALUES_TO_TEST, Panel


def number_rows(df: DataFrame, panel: Panel) -> DataFrame:
    """Add a 1-based ``row_no`` in time order and the series' row count as ``n_rows``."""
    return df.withColumns(
        {
            "row_no": row_number().over(panel.in_order()),
            "n_rows": F.count("*").over(panel.whole()),
        }
    )


def first_rows(df: DataFrame, panel: Panel, count: int) -> DataFrame:
    """Return the earliest ``count`` rows of each series, numbered by :func:`number_rows`."""
    return number_rows(df, panel).filter(col("row_no") <= count)


def last_rows(df: DataFrame, panel: Panel, count: int) -> DataFrame:
    """Return the latest ``count`` rows of each series, ranked by ``recency`` (1 is the latest)."""
    recency_window = Window.partitionBy(*panel.keys).orderBy(desc(panel.time))
    ranked = df.withColumn("recency", row_number().over(recency_window))
    return ranked.filter(col("recency") <= count)


def last_observation(df: DataFrame, panel: Panel) -> DataFrame:
    """Return the latest row of each series."""
    payload = struct(*[name for name in df.columns if name not in panel.keys])
    latest = df.groupBy(*panel.keys).agg(max_by(payload, panel.time).alias("newest"))
    return latest.select(*panel.keys, "newest.*")


def filter_by_min_count(
    df: DataFrame, panel: Panel, value_col: str, min_count: int = MIN_VALUES_TO_TEST
) -> DataFrame:
    """Keep rows with a finite ``value_col``, in series with at least ``min_count`` such rows."""
    counted = df.filter(is_finite(value_col)).withColumn(
        "_count", F.count("*").over(panel.whole())
    )
    return counted.filter(col("_count") >= min_count).drop("_count")
