"""DuckDB reference SQL for the queries that compare stored and baseline models."""

from panelcast.queries.common_sql import ERROR_METRICS
from panelcast.queries.features_sql import (
    FOLD_ROWS,
    MODELLED_FEATURES,
    PAST_LISTS,
    REGRESSORS,
)
from panelcast.queries.sarima_sql import (
    REGRESSOR_EFFECT,
    STORED_MODEL_FORECASTS,
    net_forecasts,
)
from panelcast.queries.trees_sql import STORED_TREE_FORECASTS, recursive_forecasts

WIDE_STORED_FORECASTS = f"""
SELECT area_id, month_start,
       sarima.forecast AS sarima_forecast, sarima.lower_bound AS sarima_lower,
       sarima.upper_bound AS sarima_upper, trees.forecast AS trees_forecast,
       trees.lower_bound AS trees_lower, trees.upper_bound AS trees_upper
FROM ({STORED_MODEL_FORECASTS}) AS sarima
FULL JOIN ({STORED_TREE_FORECASTS}) AS trees USING (area_id, month_start)"""

_HOLDOUT_LISTS = ", ".join(
    f"list({name} ORDER BY ahead) AS held_{name}" for name in REGRESSORS
)
_FUTURE_REGRESSOR_LISTS = ", ".join(
    f"[if(regressor_mode = 'actual', x, past_{name}[-1]) FOR x IN held_{name}] AS coming_{name}"
    for name in REGRESSORS
)

STORED_MODEL_METRICS = f"""
WITH modelled AS MATERIALIZED ({MODELLED_FEATURES}),
training AS (FROM modelled WHERE row_no <= n_train),
held_out AS (
    SELECT area_id, row_no - n_train AS ahead, inflation AS actual, {", ".join(REGRESSORS)},
           unnest(['actual', 'carry']) AS regressor_mode
    FROM modelled WHERE row_no > n_train
), horizons AS (
    SELECT area_id, max(ahead) AS horizon FROM held_out GROUP BY area_id
), origins AS (
    SELECT *, {_FUTURE_REGRESSOR_LISTS}
    FROM (SELECT area_id, max(month_start) AS month_start, {PAST_LISTS} FROM training GROUP BY ALL)
    JOIN (SELECT area_id, regressor_mode, {_HOLDOUT_LISTS} FROM held_out GROUP BY ALL)
    USING (area_id)
), pairs AS (
    SELECT area_id, 'sarima' AS model_name, regressor_mode, actual,
           net + if(regressor_mode = 'actual', {REGRESSOR_EFFECT}, last_effect) AS forecast
    FROM ({net_forecasts("FROM training", "FROM horizons")}) JOIN held_out USING (area_id, ahead)
    UNION ALL
    SELECT area_id, 'trees', regressor_mode, actual, forecast
    FROM ({recursive_forecasts("FROM origins")})
    JOIN held_out USING (area_id, regressor_mode, ahead)
)
SELECT area_id, model_name, regressor_mode, count(*) AS n_test, {ERROR_METRICS}
FROM pairs GROUP BY ALL"""

BASELINE_METRICS = f"""
WITH features AS ({MODELLED_FEATURES}), held_out AS (
    SELECT area_id, n_train, inflation AS actual, unnest(['last_value', 'last_year']) AS model_name,
           unnest([n_train, n_train - 11 + (row_no - n_train - 1) % 12]) AS source_row
    FROM features WHERE row_no > n_train
)
SELECT area_id, model_name, n_train, count(*) AS n_test, {ERROR_METRICS}
FROM held_out
JOIN (SELECT area_id, row_no AS source_row, inflation AS forecast FROM features)
USING (area_id, source_row) GROUP BY ALL"""

AUTOREGRESSION_METRICS = f"""
WITH fold_rows AS MATERIALIZED ({FOLD_ROWS}), fits AS (
    SELECT area_id, window_kind, fold_no, arg_max(inflation, row_no) AS latest,
           if(min(lag_1) < max(lag_1), regr_slope(inflation, lag_1), 0) AS slope,
           avg(inflation) - slope * avg(lag_1) AS intercept
    FROM fold_rows WHERE is_training GROUP BY area_id, window_kind, fold_no
), pairs AS (
    SELECT fits.*, inflation AS actual,
           latest * pow(slope, row_no - origin)
               + intercept * list_sum([pow(slope, k) FOR k IN range(row_no - origin)]) AS forecast
    FROM fold_rows JOIN fits USING (area_id, window_kind, fold_no) WHERE NOT is_training
)
SELECT area_id, window_kind, fold_no, count(*) AS n_test, intercept, slope, {ERROR_METRICS}
FROM pairs GROUP BY ALL"""
