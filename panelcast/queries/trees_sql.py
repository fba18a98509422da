"""DuckDB reference SQL for the stored tree model queries, with a maximum tree depth of 5."""

from panelcast.queries.common_sql import finite_or_null, months_after
from panelcast.queries.features_sql import (
    COMPLETE_FEATURES,
    PAST_LISTS,
    REGRESSORS,
    features_from_lists,
)

_DEPTH = 5
_INPUT_NAMES = list(features_from_lists("month_start"))
FEATURE_LIST = f"[{', '.join(_INPUT_NAMES)}]"

_NODES = f"""
SELECT area_id, tree_no, node_no, feature IS NULL AS is_leaf,
       list_position({_INPUT_NAMES}, feature) AS place,
       {finite_or_null("threshold")} AS threshold, {finite_or_null("leaf_value")} AS leaf_value
FROM tree_nodes"""


def predictions(features_sql: str, key: str) -> str:
    """Build SQL that computes ``prediction`` per area and ``key`` from the ``inputs`` list."""
    traversal_sql = f"""
    SELECT area_id, {key}, inputs, tree_no, 1 AS node_no
    FROM ({features_sql}) JOIN (SELECT DISTINCT area_id, tree_no FROM tree_nodes) USING (area_id)"""
    for _ in range(_DEPTH):
        traversal_sql = f"""
        SELECT area_id, {key}, inputs, tree_no,
               CASE WHEN is_leaf IS NOT false THEN node_no
                    WHEN inputs[place] <= threshold THEN 2 * node_no
                    ELSE 2 * node_no + 1 END AS node_no
        FROM ({traversal_sql}) LEFT JOIN ({_NODES}) USING (area_id, tree_no, node_no)"""
    return f"""
    SELECT area_id, {key}, coalesce(sum(leaf_value) FILTER (is_leaf), 0) AS prediction
    FROM ({traversal_sql}) LEFT JOIN ({_NODES}) USING (area_id, tree_no, node_no) GROUP BY area_id, {key}"""


def recursive_forecasts(origins_sql: str) -> str:
    """Build SQL for recursive multi-step forecasts from the given forecast origins.

    Each row of ``origins_sql`` has ``past_<measure>`` and ``coming_<regressor>`` lists, a
    ``month_start``, and a ``regressor_mode`` that identifies the row within its area.
    """
    next_month = months_after("month_start", "1")
    feature_exprs = ", ".join(features_from_lists(next_month).values())
    pending_sql = f"SELECT *, [{feature_exprs}] AS inputs FROM steps WHERE ahead < len(coming_policy_rate)"
    regressor_updates = [
        f"list_append(past_{name}, coming_{name}[ahead + 1]) AS past_{name}"
        for name in REGRESSORS
    ]
    return f"""
    WITH RECURSIVE steps AS (
        SELECT *, 0 AS ahead FROM ({origins_sql})
        UNION ALL
        SELECT steps.* REPLACE (
            ahead + 1 AS ahead, {next_month} AS month_start, {", ".join(regressor_updates)},
            list_append(past_inflation, prediction) AS past_inflation)
        FROM steps JOIN ({predictions(pending_sql, "regressor_mode")}) USING (area_id, regressor_mode)
    )
    SELECT area_id, regressor_mode, ahead, month_start, past_inflation[-1] AS forecast
    FROM steps WHERE ahead > 0"""


STORED_TREE_PREDICTIONS = f"""
WITH features AS MATERIALIZED (SELECT *, {FEATURE_LIST} AS inputs FROM ({COMPLETE_FEATURES}))
SELECT area_id, month_start, inflation, prediction, inflation - prediction AS residual
FROM features JOIN ({predictions("FROM features", "month_start")}) USING (area_id, month_start)"""

RESIDUAL_STATS = f"""
SELECT area_id, count(*) AS n_rows, avg(residual) AS residual_mean,
       stddev_pop(residual) AS residual_std, 1.96 * residual_std AS half_width
FROM ({STORED_TREE_PREDICTIONS}) GROUP BY area_id"""

_FORECAST_ORIGINS = f"""
SELECT *, {", ".join(f"repeat([past_{name}[-1]], 12) AS coming_{name}" for name in REGRESSORS)}
FROM (SELECT area_id, 'carry' AS regressor_mode, max(month_start) AS month_start, {PAST_LISTS}
      FROM ({COMPLETE_FEATURES}) GROUP BY area_id HAVING count(*) >= 12)"""

STORED_TREE_FORECASTS = f"""
SELECT area_id, ahead AS months_ahead, month_start, forecast,
       forecast - half_width AS lower_bound, forecast + half_width AS upper_bound
FROM ({recursive_forecasts(_FORECAST_ORIGINS)}) JOIN ({RESIDUAL_STATS}) USING (area_id)"""
