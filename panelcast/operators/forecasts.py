"""Long and wide forecast table formats, and prediction intervals.

A long table has ``model_name``, ``forecast``, ``lower_bound`` and ``upper_bound``. A wide one has
``<model>_forecast``, ``<model>_lower`` and ``<model>_upper`` for each model.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from panelcast.functions import arrays
from panelcast.spec import MODEL_NAMES

_WIDE_SUFFIXES = {
    "forecast": "forecast",
    "lower_bound": "lower",
    "upper_bound": "upper",
}
FORECAST_COLUMNS = tuple(_WIDE_SUFFIXES)
# Half-width of a prediction interval, in residual standard deviations.
INTERVAL_Z_SCORE = 1.96


def _wide_names(model: str) -> dict[str, str]:
    return {name: f"{model}_{suffix}" for name, suffix in _WIDE_SUFFIXES.items()}


def wide_columns(models: Sequence[str] = MODEL_NAMES) -> list[str]:
    """Return the forecast column names of a wide table."""
    return [name for model in models for name in _wide_names(model).values()]


def union_by_model(dfs_by_model: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-model DataFrames, labelling each row with its ``model_name``."""
    labelled = [
        df.withColumn("model_name", lit(model)) for model, df in dfs_by_model.items()
    ]
    return reduce(DataFrame.unionByName, labelled)


def to_long(wide_df: DataFrame, models: Sequence[str] = MODEL_NAMES) -> DataFrame:
    """Unpivot a wide table to one row per input row and model."""
    model_rows = (
        {
            "model_name": lit(model),
            **{name: col(wide_name) for name, wide_name in _wide_names(model).items()},
        }
        for model in models
    )
    return wide_df.select("*", arrays.explode_rows(model_rows)).drop(
        *wide_columns(models)
    )


def to_wide(
    long_df: DataFrame, group_cols: Sequence[str], models: Sequence[str] = MODEL_NAMES
) -> DataFrame:
    """Pivot to one row per group; a model's columns are null where it has no forecast."""
    return long_df.groupBy(*group_cols).agg(
        *[
            F.max(when(col("model_name") == model, col(name))).alias(wide_name)
            for model in models
            for name, wide_name in _wide_names(model).items()
        ]
    )


def add_interval(forecasts: DataFrame, half_width: Column) -> DataFrame:
    """Add interval bounds ``half_width`` below and above the forecast."""
    forecast = col("forecast")
    bounds = {
        "lower_bound": forecast - half_width,
        "upper_bound": forecast + half_width,
    }
    return forecasts.withColumns(bounds)


def add_residual_interval(forecasts: DataFrame, std_col: str) -> DataFrame:
    """Add a constant-width interval from the standard deviation of residuals or past errors."""
    return add_interval(forecasts, col(std_col) * INTERVAL_Z_SCORE)
