"""Operators for issued forecasts. A run is all rows with the same area and ``issued_at``.

The number of runs per area is unbounded, so no operator here collects them by area alone.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    max_by,
    stddev_pop,
    struct,
    when,
)

from panelcast.functions.numeric import finite_columns, is_finite
from panelcast.operators import forecasts
from panelcast.operators.metrics import forecast_error, score

_AREA_MONTH_KEYS = ["area_id", "month_start"]


def deduplicate_forecasts(issued: DataFrame) -> DataFrame:
    """Remove duplicates from re-uploaded runs and replace non-finite values with null."""
    finite_cols = finite_columns(forecasts.wide_columns())
    # Duplicates are identical in every column. Unlike distinct(), aggregating allows column pruning.
    aggs = [F.max(name).alias(name) for name in ("months_ahead", *finite_cols)]
    return (
        issued.withColumns(finite_cols)
        .groupBy("area_id", "issued_at", "month_start")
        .agg(*aggs)
    )


def newest_runs(issued: DataFrame) -> DataFrame:
    """Return all rows of each area's latest run, with non-finite values replaced by null.

    Reduces to the latest row per area and month first, so the area window sees one row per month.
    """
    payload = struct(*[name for name in issued.columns if name not in _AREA_MONTH_KEYS])
    latest_per_month = issued.groupBy(*_AREA_MONTH_KEYS).agg(
        max_by(payload, "issued_at").alias("newest")
    )
    return (
        latest_per_month.select(*_AREA_MONTH_KEYS, "newest.*")
        .withColumn(
            "last_issue", F.max("issued_at").over(Window.partitionBy("area_id"))
        )
        .filter(col("issued_at") == col("last_issue"))
        .select(*issued.columns)
        .withColumns(finite_columns(forecasts.wide_columns()))
    )


def select_actuals(rates: DataFrame) -> DataFrame:
    """Select the months with finite inflation, renaming that column to ``actual``."""
    return rates.filter(is_finite("inflation")).select(
        *_AREA_MONTH_KEYS, col("inflation").alias("actual")
    )


def unpivot_forecasts(issued: DataFrame) -> DataFrame:
    """Return the finite forecasts of all runs in long format."""
    return forecasts.to_long(deduplicate_forecasts(issued)).filter(
        col("forecast").isNotNull()
    )


def join_actuals(issued: DataFrame, rates: DataFrame) -> DataFrame:
    """Join each finite forecast to the finite ``actual`` for its area and month."""
    pairs = forecasts.to_long(
        deduplicate_forecasts(issued).join(select_actuals(rates), _AREA_MONTH_KEYS)
    )
    return pairs.filter(col("forecast").isNotNull())


def compute_metrics(issued: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute accuracy metrics and pair counts per area and model across all runs."""
    counts = count("*").alias("n_pairs"), count_if(col("actual") == 0).alias(
        "n_zero_actuals"
    )
    return score(join_actuals(issued, rates), ["area_id", "model_name"], *counts)


def classify_availability(rates: DataFrame, issued: DataFrame) -> DataFrame:
    """Classify each area as ``no_history``, ``no_forecast``, ``stale`` or ``current``.

    An area is stale once its actuals reach the first forecast month of its latest run.
    """
    has_actual = is_finite("inflation")
    actual_stats = rates.groupBy("area_id").agg(
        count_if(has_actual).alias("n_actuals"),
        F.max(when(has_actual, col("month_start"))).alias("last_actual_month"),
    )
    latest_runs = (
        newest_runs(issued)
        .groupBy("area_id")
        .agg(
            F.max("issued_at").alias("issued_at"),
            collect_list("month_start").alias("months"),
        )
    )
    stale_months = F.filter("months", lambda month: month <= col("last_actual_month"))
    status = (
        when(col("n_actuals") == 0, "no_history")
        .when(col("issued_at").isNull(), "no_forecast")
        .when(col("n_overtaken") > 0, "stale")
        .otherwise("current")
    )
    return (
        actual_stats.join(latest_runs, "area_id", "full")
        .select(
            "area_id",
            coalesce("n_actuals", lit(0)).alias("n_actuals"),
            "last_actual_month",
            "issued_at",
            array_min("months").alias("first_forecast_month"),
            coalesce(array_size(stale_months), lit(0))
            .cast("bigint")
            .alias("n_overtaken"),
        )
        .withColumn("area_status", status)
    )


def recalibrate_intervals(issued: DataFrame, rates: DataFrame) -> DataFrame:
    """Recompute each latest run's prediction intervals from errors before its first month."""
    model_keys = ["area_id", "model_name"]
    latest_runs = newest_runs(issued)
    first_months = latest_runs.groupBy("area_id").agg(
        F.min("month_start").alias("first_month")
    )
    # Only earlier runs can have forecast these months.
    prior_rates = rates.join(first_months, "area_id").filter(
        col("month_start") < col("first_month")
    )
    error_stats = (
        join_actuals(issued, prior_rates)
        .groupBy(*model_keys)
        .agg(
            count("*").alias("n_errors"),
            when(count("*") > 1, stddev_pop(forecast_error())).alias("error_std"),
        )
    )
    point_forecasts = (
        forecasts.to_long(latest_runs)
        .filter(col("forecast").isNotNull())
        .select(*model_keys, "month_start", "forecast")
        .join(error_stats, model_keys, "left")
        .fillna({"n_errors": 0})
    )
    return forecasts.add_residual_interval(point_forecasts, "error_std")
