"""Queries that evaluate issued forecasts against actuals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, count_distinct

from panelcast.operators import metrics, runs
from panelcast.plans.run import Run
from panelcast.sources.formats import CSV
from panelcast.sources.tables import read_table

_BY_AREA = ("area_id", "model_name")
_BY_HORIZON = ("model_name", "months_ahead")


def _read_forecasts_and_rates(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    forecasts_df = read_table(spark, data_dir, "issued_forecasts")
    return forecasts_df, read_table(spark, data_dir, "area_rates")


def _read_forecasts_with_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.join_actuals(*_read_forecasts_and_rates(spark, data_dir))


def align_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each issued forecast to the actual for its month and compute the error."""
    return _read_forecasts_with_actuals(spark, data_dir).select(
        "area_id",
        "issued_at",
        "month_start",
        "model_name",
        "months_ahead",
        "actual",
        "forecast",
        metrics.forecast_error().alias("forecast_error"),
        metrics.absolute_percentage_error().alias("pct_error"),
    )


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for issued forecasts per area and model, and write them as CSV."""
    metrics_df = runs.compute_metrics(*_read_forecasts_and_rates(spark, data_dir))
    return Run.in_new_folder(spark, "accuracy").table("metrics", metrics_df, CSV)


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the best model per area and metric, including ties."""
    return metrics.flag_best_models(
        metrics.score(_read_forecasts_with_actuals(spark, data_dir), _BY_AREA),
        ["area_id"],
    )


def metrics_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics per model and forecast horizon across all areas."""
    return metrics.score(
        _read_forecasts_with_actuals(spark, data_dir),
        _BY_HORIZON,
        count("*").alias("n_pairs"),
        count_distinct("area_id").alias("n_areas"),
        avg(metrics.forecast_error()).alias("bias"),
    )


def interval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of actuals within the prediction interval, per model and horizon."""
    return metrics.band_coverage(
        _read_forecasts_with_actuals(spark, data_dir), _BY_HORIZON
    )


def recalibrated_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recalibrate the latest intervals from past out-of-sample errors, not training residuals."""
    return runs.recalibrate_intervals(*_read_forecasts_and_rates(spark, data_dir))


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median error and empirical 95% error interval per model and horizon."""
    probabilities = {"error_low": 0.025, "error_median": 0.5, "error_high": 0.975}
    quantiles = metrics.approximate_quantiles(metrics.forecast_error(), probabilities)
    by_horizon = _read_forecasts_with_actuals(spark, data_dir).groupBy(*_BY_HORIZON)
    return by_horizon.agg(count("*").alias("n_pairs"), *quantiles)
