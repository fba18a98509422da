"""DuckDB reference SQL for the dashboard queries."""

from panelcast.queries.accuracy_sql import (
    ALL_RUNS,
    BEST_MODELS,
    LATEST_RUNS,
    unpivot_models,
)
from panelcast.queries.common_sql import finite_or_null
from panelcast.queries.features_sql import FINITE_RATES

RECENT_INFLATION = f"""
SELECT area_id, month_start,
       CAST(row_number() OVER (PARTITION BY area_id ORDER BY month_start DESC) AS INTEGER)
           AS recency,
       inflation
FROM ({FINITE_RATES}) QUALIFY recency <= 36"""

LATEST_FORECASTS = f"""
SELECT area_id, model_name, month_start, forecast, lower_bound, upper_bound
FROM ({unpivot_models(LATEST_RUNS)})"""

FORECAST_CHART_ROWS = f"""
WITH past AS (
    SELECT *, unnest(['sarima', 'trees']) AS model_name FROM ({RECENT_INFLATION})
    WHERE area_id IN (SELECT area_id FROM issued_forecasts)
)
SELECT area_id, model_name, 'forecast' AS row_kind, month_start, forecast AS point_value,
       lower_bound, upper_bound
FROM ({LATEST_FORECASTS}) WHERE area_id IN (SELECT area_id FROM area_rates)
UNION ALL
SELECT area_id, model_name, 'history', month_start, inflation, NULL, NULL FROM past
UNION ALL
SELECT area_id, model_name, 'anchor', month_start, inflation, NULL, NULL FROM past
WHERE recency = 1"""

PAGE_PANELS = f"""
WITH points AS (
    SELECT area_id, 'history' AS panel_name, 'inflation' AS series_name, month_start,
           inflation AS point_value
    FROM ({FINITE_RATES})
    UNION ALL BY NAME
    SELECT area_id, 'indicator' AS panel_name, 'oil_change' AS series_name, month_start,
           oil_change AS point_value
    FROM ({FINITE_RATES}) QUALIFY count(oil_change) OVER (PARTITION BY area_id) > 0
    UNION ALL BY NAME
    SELECT area_id, 'metrics' AS panel_name, model_name || '_' || metric_name AS series_name,
           {finite_or_null("metric_value")} AS point_value, is_best
    FROM ({BEST_MODELS})
    UNION ALL BY NAME
    SELECT *, 'forecast' AS panel_name, 'trees_' || row_kind AS series_name
    FROM ({FORECAST_CHART_ROWS}) WHERE model_name = 'trees'
)
SELECT area_id, panel_name, series_name, CAST(row_number() OVER line AS INTEGER) AS point_no,
       month_start, point_value, lower_bound, upper_bound, is_best
FROM points WINDOW line AS (PARTITION BY area_id, panel_name, series_name ORDER BY month_start)"""

AVAILABILITY = f"""
WITH known AS (
    SELECT area_id, count(inflation) AS n,
           max(month_start) FILTER (inflation IS NOT NULL) AS last_actual_month
    FROM ({FINITE_RATES}) GROUP BY area_id
), figures AS (
    SELECT area_id, coalesce(n, 0) AS n_actuals, last_actual_month, issued_at,
           min(month_start) AS first_forecast_month,
           count(*) FILTER (month_start <= last_actual_month) AS n_overtaken
    FROM known FULL JOIN ({LATEST_RUNS}) USING (area_id) GROUP BY ALL
)
SELECT *, CASE WHEN n_actuals = 0 THEN 'no_history' WHEN issued_at IS NULL THEN 'no_forecast'
               WHEN n_overtaken > 0 THEN 'stale' ELSE 'current' END AS area_status
FROM figures"""

FORECAST_PATHS = f"""
WITH points AS (
    SELECT area_id, issued_at, model_name, CAST(row_number() OVER line AS INTEGER) AS point_no,
           'forecast' AS row_kind, month_start, forecast AS point_value
    FROM ({unpivot_models(ALL_RUNS)}) WHERE forecast IS NOT NULL
    WINDOW line AS (PARTITION BY area_id, issued_at, model_name ORDER BY month_start)
)
FROM points
UNION ALL
SELECT known.area_id, issued_at, model_name, 0, 'actual', known.month_start, inflation
FROM (FROM points WHERE point_no = 1) AS starts
ASOF JOIN (FROM area_rates WHERE isfinite(inflation)) AS known
  ON known.area_id = starts.area_id AND starts.month_start > known.month_start"""

BAND_VERTICES = f"""
WITH edges AS (
    SELECT area_id, model_name, month_start, unnest(['upper', 'lower']) AS edge_name,
           unnest([upper_bound, lower_bound]) AS bound_value
    FROM ({LATEST_FORECASTS}) WHERE lower_bound IS NOT NULL AND upper_bound IS NOT NULL
)
SELECT area_id, model_name, CAST(row_number() OVER around AS INTEGER) AS vertex_no, edge_name,
       month_start, bound_value
FROM edges
WINDOW around AS (
    PARTITION BY area_id, model_name
    ORDER BY if(edge_name = 'upper', month_start, NULL) NULLS LAST, month_start DESC)"""
