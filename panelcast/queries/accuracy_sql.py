"""DuckDB reference SQL for the forecast accuracy queries."""

from panelcast.operators.forecasts import wide_columns
from panelcast.queries.common_sql import ERROR_METRICS, finite_columns

ALL_RUNS = f"""
SELECT DISTINCT area_id, issued_at, month_start, months_ahead, {finite_columns(wide_columns())}
FROM issued_forecasts"""

LATEST_RUNS = (
    f"FROM ({ALL_RUNS}) QUALIFY issued_at = max(issued_at) OVER (PARTITION BY area_id)"
)


def unpivot_models(runs_sql: str) -> str:
    """Build a query that unpivots issued forecasts to one row per model."""
    return f"""
    SELECT area_id, issued_at, month_start, months_ahead, unnest(['sarima', 'trees']) AS model_name,
           unnest([sarima_forecast, trees_forecast]) AS forecast,
           unnest([sarima_lower, trees_lower]) AS lower_bound,
           unnest([sarima_upper, trees_upper]) AS upper_bound
    FROM ({runs_sql})"""


_FORECASTS_WITH_ACTUALS = f"""
SELECT issued.*, inflation AS actual
FROM ({unpivot_models(ALL_RUNS)}) AS issued JOIN area_rates USING (area_id, month_start)
WHERE isfinite(forecast) AND isfinite(inflation)"""

FORECAST_ERRORS = f"""
SELECT area_id, issued_at, month_start, model_name, months_ahead, actual, forecast,
       actual - forecast AS forecast_error,
       100 * abs(forecast_error / nullif(actual, 0)) AS pct_error
FROM ({_FORECASTS_WITH_ACTUALS})"""

METRICS_BY_AREA = f"""
SELECT area_id, model_name, count(*) AS n_pairs, count(*) FILTER (actual = 0) AS n_zero_actuals,
       {ERROR_METRICS}
FROM ({_FORECASTS_WITH_ACTUALS}) GROUP BY ALL"""

BEST_MODELS = f"""
SELECT area_id, model_name, metric_name, metric_value,
       coalesce(metric_value <= min(metric_value) OVER rivals + 1e-9, false) AS is_best
FROM ({METRICS_BY_AREA}) UNPIVOT INCLUDE NULLS (metric_value FOR metric_name IN (mae, rmse, mape))
WINDOW rivals AS (PARTITION BY area_id, metric_name)"""

METRICS_BY_HORIZON = f"""
SELECT model_name, months_ahead, count(*) AS n_pairs, count(DISTINCT area_id) AS n_areas,
       avg(actual - forecast) AS bias, {ERROR_METRICS}
FROM ({_FORECASTS_WITH_ACTUALS}) GROUP BY ALL"""

BAND_COVERAGE = f"""
SELECT model_name, months_ahead, count(*) AS n_pairs,
       count(*) FILTER (actual < lower_bound) AS n_below,
       count(*) FILTER (actual > upper_bound) AS n_above,
       (n_pairs - n_below - n_above) / n_pairs AS coverage,
       avg(upper_bound - lower_bound) AS mean_width
FROM ({_FORECASTS_WITH_ACTUALS}) WHERE lower_bound <= upper_bound GROUP BY model_name, months_ahead"""

BANDS_FROM_PAST_ERRORS = f"""
WITH newest AS (
    SELECT *, min(month_start) OVER (PARTITION BY area_id) AS first_month
    FROM ({unpivot_models(LATEST_RUNS)})
), spreads AS (
    SELECT newest.area_id, newest.model_name, newest.month_start, newest.forecast,
           count(forecast_error) AS n_errors,
           CASE WHEN n_errors > 1 THEN stddev_pop(forecast_error) END AS error_std
    FROM newest LEFT JOIN ({FORECAST_ERRORS}) AS past
      ON past.area_id = newest.area_id AND past.model_name = newest.model_name
     AND past.issued_at < newest.issued_at AND past.month_start < first_month
    WHERE newest.forecast IS NOT NULL GROUP BY 1, 2, 3, 4
)
SELECT *, forecast - 1.96 * error_std AS lower_bound, forecast + 1.96 * error_std AS upper_bound
FROM spreads"""
