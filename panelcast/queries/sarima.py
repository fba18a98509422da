"""Queries that fit seasonal ARIMA models or apply stored models."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, posexplode, size

from panelcast.functions.calendar import MONTHLY
from panelcast.functions.numeric import is_finite
from panelcast.kernels.arima_search import START_LENGTHS
from panelcast.models import baselines, sarima
from panelcast.operators import history
from panelcast.operators.tasks import repartition_series
from panelcast.plans.forecast import sarima_forecasts, with_sarima_models
from panelcast.queries.features import build_features
from panelcast.sources.tables import read_table
from panelcast.spec import AREA_MONTHS, INFLATION

_WEIGHT_NAMES = ("policy_weight", "oil_weight", "fx_weight")


def _build_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.collect_measures(build_features(spark, data_dir))


def _read_rates_and_models(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "area_rates"), read_table(
        spark, data_dir, "sarima_models"
    )


def _weight_columns() -> list[Column]:
    aliases = zip(INFLATION.regressors, _WEIGHT_NAMES, strict=True)
    return [col("sarima.weights")[regressor].alias(name) for regressor, name in aliases]


def seasonal_regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an OLS regression of each area's twelve-month differences on those of its regressors."""
    return sarima.seasonal_regression(_build_series(spark, data_dir)).select(
        "area_id",
        (size("history").cast("bigint") - MONTHLY.season).alias("n_obs"),
        "regression.intercept",
        *[
            col("regression.slopes")[i].alias(name)
            for i, name in enumerate(_WEIGHT_NAMES)
        ],
        "regression.sigma2",
    )


def sarimax_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a fixed-order model for each area: AR(1), MA(1), seasonal MA(1) and an intercept."""
    series_df = repartition_series(_build_series(spark, data_dir), AREA_MONTHS.keys)
    return sarima.fit(series_df, sarima.make_order_template(START_LENGTHS)).select(
        "area_id",
        sarima.n_differenced().alias("n_obs"),
        *[
            col("sarima")[name][0].alias(f"{name}_1")
            for name in ("ar", "ma", "seasonal_ma")
        ],
        "sarima.intercept",
        *_weight_columns(),
        "sarima.sigma2",
        "is_fallback",
    )


def auto_sarimax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model for each area, selecting its order by stepwise AIC search."""
    best_candidate = get(
        F.filter("candidates", lambda candidate: candidate["is_chosen"]), 0
    )
    return sarima.search_orders(
        repartition_series(_build_series(spark, data_dir), AREA_MONTHS.keys)
    ).select(
        "area_id",
        size("history").cast("bigint").alias("n_rows"),
        *[f"sarima.{name}" for name in ("diff_order", *sarima.TERMS, "intercept")],
        *_weight_columns(),
        "sarima.sigma2",
        best_candidate["aic"].alias("aic"),
        col("candidates")[0]["aic"].alias("start_aic"),
    )


def sarimax_search_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the candidate orders evaluated for each area, in sequence, with their AIC or failure."""
    search_df = sarima.search_orders(
        repartition_series(_build_series(spark, data_dir), AREA_MONTHS.keys)
    )
    exploded_candidates = posexplode("candidates").alias("place", "candidate")
    attempts_df = search_df.select("area_id", "sarima.diff_order", exploded_candidates)
    attempt_no = (col("place") + 1).alias("attempt_no")
    return attempts_df.select("area_id", attempt_no, "diff_order", "candidate.*")


def sarimax_stored_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored model's one-step fitted values and residuals over its area's history."""
    residuals_df = sarima.residuals(
        with_sarima_models(*_read_rates_and_models(spark, data_dir))
    )
    return residuals_df.select("area_id", "month_start", "inflation", "fitted", "shock")


def sarimax_stored_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast twelve months from each stored model, with analytic 95% prediction intervals."""
    return sarima_forecasts(*_read_rates_and_models(spark, data_dir))


def sarimax_stored_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact likelihood and AIC of each stored model on its area's current history."""
    return sarima.likelihood(
        with_sarima_models(*_read_rates_and_models(spark, data_dir))
    )


def seasonal_walk_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's seasonal naive forecast with intervals, used if no model can be fitted."""
    valid_df = read_table(spark, data_dir, "area_rates").filter(is_finite("inflation"))
    series_df = history.collect_history(
        valid_df, AREA_MONTHS, INFLATION.measures, MONTHLY.season + 1
    )
    return baselines.seasonal_random_walk(history.with_horizon(series_df)).select(
        "area_id",
        "months_ahead",
        "month_start",
        "forecast",
        "sigma",
        "lower_bound",
        "upper_bound",
    )
