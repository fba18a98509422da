"""DuckDB reference SQL for the incremental update queries."""

from panelcast.queries.common_sql import finite_or_null, growth, months_after
from panelcast.queries.ingestion_sql import current_values

CURRENT_OBSERVATIONS = f"""
FROM ({current_values()}) JOIN (
    SELECT series_id, obs_date,
           min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
    FROM api_observations GROUP BY ALL
) USING (series_id, obs_date)"""

REVISIONS = f"""
WITH fetches AS (
    SELECT series_id, obs_date, fetched_at, max({finite_or_null("obs_value")}) AS new_value
    FROM api_observations GROUP BY ALL
), pairs AS (
    SELECT series_id, obs_date, fetched_at, lag(fetched_at) OVER point AS previous_fetched_at,
           lag(new_value) OVER point AS old_value, new_value
    FROM fetches WINDOW point AS (PARTITION BY series_id, obs_date ORDER BY fetched_at)
)
SELECT *, CASE WHEN old_value IS NULL THEN 'filled' WHEN new_value IS NULL THEN 'withdrawn'
               ELSE 'revised' END AS change_kind
FROM pairs WHERE previous_fetched_at IS NOT NULL AND old_value IS DISTINCT FROM new_value"""


def calendar_growth(source: str = "api_observations") -> str:
    """Build SQL for month-start values with month-over-month and year-over-year growth."""
    return f"""
    WITH points AS (FROM ({current_values(source)}) WHERE day(obs_date) = 1)
    SELECT own.series_id, own.obs_date AS month_start, own.obs_value,
           {growth("own.obs_value", "month_ago.obs_value")} AS mom_growth,
           {growth("own.obs_value", "year_ago.obs_value")} AS yoy_growth
    FROM points AS own
    LEFT JOIN points AS month_ago ON month_ago.series_id = own.series_id
     AND own.obs_date = {months_after("month_ago.obs_date", "1")}
    LEFT JOIN points AS year_ago ON year_ago.series_id = own.series_id
     AND own.obs_date = {months_after("year_ago.obs_date", "12")}"""


_EARLIER_FETCHES = """(
    FROM api_observations
    WHERE fetched_at < (SELECT date_trunc('month', max(fetched_at)) FROM api_observations))"""

CHANGED_GROWTH = f"""
SELECT area_id, month_start, earlier.yoy_growth AS old_growth, later.yoy_growth AS new_growth
FROM ({calendar_growth()}) AS later
LEFT JOIN ({calendar_growth(_EARLIER_FETCHES)}) AS earlier USING (series_id, month_start)
JOIN series_catalog USING (series_id)
WHERE series_label = 'CPI'
  AND ((old_growth IS NULL) <> (new_growth IS NULL) OR abs(new_growth - old_growth) > 1e-9)"""
