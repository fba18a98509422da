"""Queries that provide the dashboard's data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from panelcast.functions.numeric import finite_or_null
from panelcast.operators import metrics, runs, views
from panelcast.operators.selection import last_rows
from panelcast.plans import dashboard
from panelcast.plans.run import Run
from panelcast.sources.results import load_issued_results, load_saved_results
from panelcast.sources.tables import read_or_empty, read_table
from panelcast.spec import AREA_MONTHS


def _read_latest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.newest_runs(read_table(spark, data_dir, "issued_forecasts"))


def dashboard_forecast_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine three years of history with each model's latest forecast and prediction interval."""
    results = load_issued_results(spark, data_dir)
    return views.forecast_chart(results.history, runs.newest_runs(results.forecasts))


def dashboard_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all four panels from saved results, using oil price change and the tree model."""
    run = Run.in_new_folder(spark, "dashboard")
    rates_df = read_table(spark, data_dir, "area_rates")
    dashboard.save_results(
        run, rates_df, read_table(spark, data_dir, "issued_forecasts")
    )
    results = load_saved_results(spark, run.folder)
    return dashboard.build_page(run, results, indicator="oil_change", model="trees")


def result_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each area has history and forecasts, and whether the forecasts are stale."""
    forecasts_df = read_or_empty(spark, data_dir, "issued_forecasts")
    return runs.classify_availability(
        read_table(spark, data_dir, "area_rates"), forecasts_df
    )


def recent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last three years of inflation per area, including areas without forecasts."""
    recent_df = last_rows(
        read_table(spark, data_dir, "area_rates"), AREA_MONTHS, views.CONTEXT_MONTHS
    )
    inflation = finite_or_null("inflation").alias("inflation")
    return recent_df.select("area_id", "month_start", "recency", inflation)


def model_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each area's latest forecasts and bounds to one row per model and month."""
    return views.unpivot_models(_read_latest_runs(spark, data_dir))


def stitch_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each issued forecast path, starting from the last actual that precedes it."""
    forecasts_df = read_table(spark, data_dir, "issued_forecasts")
    return views.build_forecast_paths(
        forecasts_df, read_table(spark, data_dir, "area_rates")
    )


def band_outline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's latest prediction interval as polygon vertices."""
    return views.build_band_polygons(_read_latest_runs(spark, data_dir))


def approx_inflation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of inflation across areas for each month."""
    quantiles = metrics.approximate_quantiles(
        col("actual"), {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    )
    actuals_df = runs.select_actuals(read_table(spark, data_dir, "area_rates"))
    return actuals_df.groupBy("month_start").agg(
        count("*").alias("n_areas"), *quantiles
    )
