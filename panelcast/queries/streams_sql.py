"""DuckDB reference SQL for the final output of the streaming jobs, computed over full tables."""

from panelcast.queries.accuracy_sql import FORECAST_ERRORS
from panelcast.queries.common_sql import ERROR_METRICS
from panelcast.queries.features_sql import FINITE_RATES, next_month_features
from panelcast.queries.trees_sql import FEATURE_LIST, predictions
from panelcast.queries.updates_sql import calendar_growth

SERIES_GROWTH = calendar_growth()

DAILY_FETCH_ACTIVITY = """
SELECT fetch_day, count(*) AS n_rows,
       count(*) FILTER (isfinite(obs_value) IS NOT true) AS n_missing,
       count(*) FILTER (fetch_day - obs_date > 365) AS n_old, max(obs_date) AS newest_date
FROM (SELECT *, CAST(fetched_at AS DATE) AS fetch_day FROM api_observations) GROUP BY fetch_day"""

RUNNING_METRICS = f"""
SELECT area_id, model_name, count(*) AS n_pairs, max(month_start) AS last_month, {ERROR_METRICS}
FROM ({FORECAST_ERRORS}) GROUP BY ALL"""

_LATEST_TWELVE_ROWS = f"""
FROM ({FINITE_RATES}) WHERE inflation IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY area_id ORDER BY month_start DESC) <= 12"""

NEXT_MONTH_FORECASTS = f"""
WITH upcoming AS (SELECT *, {FEATURE_LIST} AS inputs FROM ({next_month_features(_LATEST_TWELVE_ROWS)}))
SELECT area_id, month_start, lag_1, mean_12, prediction AS forecast
FROM upcoming JOIN ({predictions("FROM upcoming", "month_start")}) USING (area_id, month_start)"""
