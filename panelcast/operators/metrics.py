"""Forecast accuracy metrics, computed from rows that pair a ``forecast`` with its ``actual``.

All summaries use partial aggregation, so they tolerate skewed groups.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    percentile_approx,
    sqrt,
    try_divide,
    when,
)

from panelcast.functions import arrays
from panelcast.functions.numeric import finite_or_null

METRIC_NAMES = ("mae", "rmse", "mape")
_TIE_TOLERANCE = 1e-9
# Errors are scaled down by this factor when squaring them would overflow.
_OVERFLOW_SCALE = 2.0**600


def forecast_error() -> Column:
    """Return actual minus forecast."""
    return col("actual") - col("forecast")


def absolute_percentage_error() -> Column:
    """Return the absolute error as a percentage of the actual, or null if the actual is 0."""
    return F.abs(try_divide(forecast_error(), col("actual"))) * 100


def score(
    pairs: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute any ``extra_aggs``, then MAE, RMSE and MAPE, per group. Supports streaming input."""
    error = forecast_error()
    mae = avg(F.abs(error))
    raw_rmse, scaled_rmse = (
        sqrt(avg(err * err)) for err in (error, error / _OVERFLOW_SCALE)
    )
    # RMSE equals MAE when all errors have the same magnitude; rounding must not push it below MAE.
    rmse = greatest(
        coalesce(finite_or_null(raw_rmse), scaled_rmse * _OVERFLOW_SCALE), mae
    )
    return pairs.groupBy(*group_cols).agg(
        *extra_aggs,
        mae.alias("mae"),
        rmse.alias("rmse"),
        avg(absolute_percentage_error()).alias("mape")
    )


def flag_best_models(metrics: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot to a row per series, model and metric; ``is_best`` flags the minimum and any ties."""
    metric_rows = (
        {"metric_name": lit(name), "metric_value": col(name)} for name in METRIC_NAMES
    )
    min_value = F.min("metric_value").over(Window.partitionBy(*keys, "metric_name"))
    is_best = coalesce(col("metric_value") - min_value <= _TIE_TOLERANCE, lit(False))
    return metrics.select(
        *keys, "model_name", arrays.explode_rows(metric_rows)
    ).withColumn("is_best", is_best)


def band_coverage(pairs: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute coverage, miss counts and mean width of valid prediction intervals per group."""
    actual = col("actual")
    lower = col("lower_bound")
    upper = col("upper_bound")
    return (
        pairs.filter(lower <= upper)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("n_pairs"),
            count_if(actual < lower).alias("n_below"),
            count_if(actual > upper).alias("n_above"),
            avg(actual.between(lower, upper).cast("double")).alias("coverage"),
            avg(upper - lower).alias("mean_width"),
        )
    )


def with_band_position(pairs: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add each actual's ``band_position`` and its group's ``coverage`` (the fraction ``inside``).

    Unlike :func:`band_coverage`, this uses a window, so each group should be a single
    forecast path.
    """
    position = (
        when(col("actual") < col("lower_bound"), "below")
        .when(col("actual") > col("upper_bound"), "above")
        .otherwise("inside")
    )
    coverage = avg((position == "inside").cast("double")).over(
        Window.partitionBy(*group_cols)
    )
    return pairs.withColumns({"band_position": position, "coverage": coverage})


def approximate_quantiles(
    value: Column, probabilities: Mapping[str, float]
) -> list[Column]:
    """Return named quantile aggregates that share one mergeable sketch (rank error <= 0.02%)."""
    quantiles = percentile_approx(value, list(probabilities.values()), 5000)
    return [quantiles[index].alias(name) for index, name in enumerate(probabilities)]
