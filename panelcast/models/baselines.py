"""Baseline forecasts for benchmarking fitted models, as Spark expressions on packed series."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    lit,
    sequence,
    sqrt,
    transform,
    try_element_at,
)

from panelcast.functions import arrays
from panelcast.functions.statistics import least_squares, normal_quantile
from panelcast.operators import forecasts, history
from panelcast.spec import INFLATION, FeatureSpec


def _last_season(spec: FeatureSpec) -> Column:
    """Return the latest observed value at the same seasonal position for each future period."""
    season = spec.panel.step.season

    def get_seasonal_value(_: Column, index: Column) -> Column:
        return try_element_at("history", index % season - season)[spec.target]

    return transform("future", get_seasonal_value)


def naive(series: DataFrame, spec: FeatureSpec = INFLATION) -> DataFrame:
    """Return naive (``last_value``) and seasonal naive (``last_year``) forecasts per period."""
    with_forecasts = series.withColumns(
        {
            "last_value": arrays.last(col("history"))[spec.target],
            "last_year": _last_season(spec),
        }
    )
    models = ("last_value", "last_year")
    rows = arrays.explode_rows(
        {"model_name": lit(name), "forecast": col(name)} for name in models
    )
    periods = history.explode_periods(
        with_forecasts.drop("history"), "future", ["last_year"]
    )
    return periods.select("*", rows).drop(*models)


def seasonal_random_walk(
    series: DataFrame, spec: FeatureSpec = INFLATION, alpha: float = 0.05
) -> DataFrame:
    """Return seasonal naive forecasts with seasonal random walk intervals and ``sigma``."""
    season = spec.panel.step.season
    seasonal_diffs = arrays.let(
        history.values(spec.target), lambda y: arrays.differences(y, season)
    )
    sigma = sqrt(arrays.let(seasonal_diffs, arrays.mean_square))
    with_forecasts = series.withColumns(
        {"forecast": _last_season(spec), "sigma": sigma}
    ).drop("history")
    std_error = col("sigma") * sqrt(ceil(col("months_ahead") / season))
    periods = history.explode_periods(with_forecasts, "future", ["forecast"])
    return forecasts.add_interval(periods, std_error * normal_quantile(1 - alpha / 2))


def autoregression(series: DataFrame, spec: FeatureSpec = INFLATION) -> DataFrame:
    """Fit an AR(1) model on ``lag_1`` and forecast recursively; adds ``intercept`` and ``slope``."""
    fit = least_squares(history.values(spec.target), history.to_field_arrays(["lag_1"]))
    fitted = series.select("*", arrays.expand_struct(fit)).withColumns(
        {
            "slope": coalesce(col("slopes")[0], lit(0.0)),
            "origin": arrays.last(col("history"))[spec.target],
        }
    )
    forecast = aggregate(
        sequence(lit(1), "months_ahead"),
        col("origin"),
        lambda previous, _: col("intercept") + col("slope") * previous,
    )
    periods = history.explode_periods(
        fitted.drop("history", "slopes", "sigma2"), "future"
    )
    return periods.withColumn("forecast", forecast).drop("origin")
