"""DuckDB reference SQL for the queries on merged indicator levels."""

from panelcast.queries.common_sql import finite_columns, growth, month_grid, month_of
from panelcast.spec import LEVELS

_FINITE_LEVELS = f"SELECT area_id, obs_date, {finite_columns(LEVELS)} FROM area_levels"

_VALID_LEVELS = f"""
FROM (SELECT DISTINCT * FROM ({_FINITE_LEVELS}) WHERE obs_date IS NOT NULL)
WINDOW area AS (PARTITION BY area_id)
QUALIFY count(*) OVER area = count(DISTINCT obs_date) OVER area"""


def _resample_monthly(levels_sql: str) -> str:
    return f"""
    WITH levels AS MATERIALIZED ({levels_sql}), grid AS ({month_grid("levels", "area_id", "obs_date")})
    SELECT grid.*, obs_date AS source_date, levels.* EXCLUDE (area_id, obs_date)
    FROM grid ASOF LEFT JOIN levels ON grid.area_id = levels.area_id AND month_start >= obs_date"""


def _growth_rates(prefix: str) -> str:
    specs = [
        ("mom", "cpi", 1),
        ("yoy", "cpi", 12),
        ("oil", "oil_price", 12),
        ("fx", "fx_rate", 12),
    ]
    return ", ".join(
        f"{growth(prefix + column, f'lag({prefix}{column}, {lag}) OVER months')} AS {name}_growth"
        for name, column, lag in specs
    )


def _forward_fill_columns(prefix: str, window: str) -> str:
    return ", ".join(
        f"last_value({name} IGNORE NULLS) OVER {window} AS {prefix}{name}"
        for name in LEVELS
    )


def process_levels(levels_sql: str) -> str:
    """Build SQL that resamples levels monthly and computes growth from forward-filled values."""
    return f"""
    WITH padded AS (
        SELECT *, {_forward_fill_columns("padded_", "months")} FROM ({_resample_monthly(levels_sql)})
        WINDOW months AS (PARTITION BY area_id ORDER BY month_start)
    )
    SELECT * EXCLUDE (source_date, {", ".join(f"padded_{name}" for name in LEVELS)}),
           {_growth_rates("padded_")}
    FROM padded WINDOW months AS (PARTITION BY area_id ORDER BY month_start)"""


MONTHLY_LEVELS = _resample_monthly(_VALID_LEVELS)

PROCESSED_LEVELS = process_levels(_VALID_LEVELS)

UNFILLED_GROWTH = f"""
SELECT area_id, month_start, {_growth_rates("")}, policy_rate FROM ({MONTHLY_LEVELS})
WINDOW months AS (PARTITION BY area_id ORDER BY month_start)"""

FORWARD_FILLED_LEVELS = f"""
WITH padded AS (
    SELECT area_id, obs_date, {_forward_fill_columns("", "dates")},
           list_count([levels.cpi, levels.policy_rate, levels.oil_price, levels.fx_rate]) AS n_given
    FROM ({_VALID_LEVELS}) AS levels WINDOW dates AS (PARTITION BY area_id ORDER BY obs_date)
)
SELECT * EXCLUDE (n_given),
       CAST(list_count([cpi, policy_rate, oil_price, fx_rate]) - n_given AS INTEGER) AS n_filled
FROM padded"""

LEVELS_WITHOUT_NAN = f"""
SELECT area_id, obs_date,
       {", ".join(f"CASE WHEN NOT isnan({name}) THEN {name} END AS {name}" for name in LEVELS)}
FROM area_levels"""

LEVEL_VALIDATION = f"""
WITH levels AS ({_FINITE_LEVELS}), dates AS (
    SELECT area_id, obs_date, count(*) AS variants
    FROM (SELECT DISTINCT * FROM levels WHERE obs_date IS NOT NULL) GROUP BY ALL
), areas AS (
    SELECT area_id, count(*) AS n_rows, count(*) - count(obs_date) AS n_undated
    FROM levels GROUP BY ALL
)
SELECT area_id, n_rows, n_undated,
       CAST(n_rows - n_undated - coalesce(sum(variants), 0) AS BIGINT) AS n_repeats,
       count(obs_date) AS n_dates, count(*) FILTER (variants > 1) AS n_conflict_dates,
       count(*) FILTER (day(obs_date) > 1) AS n_off_grid_dates,
       n_dates > 0 AND n_conflict_dates = 0 AS is_accepted
FROM areas LEFT JOIN dates USING (area_id) GROUP BY area_id, n_rows, n_undated"""

INDICATOR_SPANS = f"""
WITH cells AS (
    SELECT area_id, indicator_name, CASE WHEN isfinite(level) THEN obs_date END AS known_on
    FROM area_levels
    UNPIVOT INCLUDE NULLS (level FOR indicator_name IN (cpi, policy_rate, oil_price, fx_rate))
), spans AS (
    SELECT area_id, indicator_name, count(DISTINCT known_on) AS n_dates,
           min(known_on) AS first_date, max(known_on) AS last_date,
           coalesce(date_diff('month', first_date, last_date) + 1, 0)
               - count(DISTINCT {month_of("known_on")}) AS n_gap_months
    FROM cells GROUP BY area_id, indicator_name
)
SELECT *, coalesce(last_date = min(last_date) OVER (PARTITION BY area_id), false) AS ends_first
FROM spans"""

INDICATOR_CHART_ROWS = f"""
SELECT area_id, month_start, indicator_name,
       if(ends_with(indicator_name, 'growth'), 'inflation', 'indicators') AS chart_name,
       indicator_value
FROM ({PROCESSED_LEVELS}) UNPIVOT INCLUDE NULLS (
    indicator_value FOR indicator_name IN (yoy_growth, mom_growth, policy_rate, oil_price, fx_rate))
QUALIFY count(indicator_value) OVER (PARTITION BY area_id, indicator_name) > 0"""
