"""DuckDB reference SQL for the feature and train/test split queries."""

from panelcast.queries.common_sql import finite_columns, months_after
from panelcast.queries.ingestion_sql import MERGED_SOURCES_WITH_LAYOUT
from panelcast.queries.levels_sql import PROCESSED_LEVELS, process_levels

REGRESSORS = ("policy_rate", "oil_change", "fx_change")
MEASURES = ("inflation", *REGRESSORS)
_LAGS = (1, 2, 3, 12)
_WINDOWS = (3, 6, 12)
_REGRESSOR_LAGS = (1, 2, 3)


def features_from_lists(month: str) -> dict[str, str]:
    """Build feature expressions for ``month`` from ``past_<measure>`` lists of preceding values."""

    def rolling_agg(function: str, size: int) -> str:
        values = f"list_reverse(past_inflation)[:{size}]"
        return f"CASE WHEN list_count({values}) = {size} THEN {function}({values}) END"

    return {
        **{f"lag_{lag}": f"past_inflation[-{lag}]" for lag in _LAGS},
        **{f"mean_{size}": rolling_agg("list_avg", size) for size in _WINDOWS},
        **{f"std_{size}": rolling_agg("list_stddev_samp", size) for size in _WINDOWS},
        **{
            f"{name}_lag_{k}": f"past_{name}[-{k}]"
            for name in REGRESSORS
            for k in _REGRESSOR_LAGS
        },
        "month_sin": f"sin(2 * pi() * month({month}) / 12)",
        "month_cos": f"cos(2 * pi() * month({month}) / 12)",
    }


_FEATURE_NAMES = list(features_from_lists("month_start"))
_FEATURE_COLUMNS = ", ".join(
    f"{sql} AS {name}" for name, sql in features_from_lists("month_start").items()
)
PAST_LISTS = ", ".join(
    f"list({name} ORDER BY month_start) AS past_{name}" for name in MEASURES
)
FINITE_RATES = (
    f"SELECT area_id, month_start, {finite_columns(MEASURES)} FROM area_rates"
)


def _with_features(rates_sql: str) -> str:
    return f"""
    SELECT * EXCLUDE ({", ".join(f"past_{name}" for name in MEASURES)}), {_FEATURE_COLUMNS}
    FROM (
        SELECT *, {", ".join(f"list({name}) OVER past AS past_{name}" for name in MEASURES)}
        FROM ({rates_sql})
        WINDOW past AS (
            PARTITION BY area_id ORDER BY month_start ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING))"""


def complete_rows(rates_sql: str) -> str:
    """Build a query for complete feature rows.

    ``rates_sql`` must include the ``has_<regressor>`` and ``is_whole`` flags.
    """

    def build_null_check(name: str) -> str:
        exemptions = [
            f" OR NOT has_{regressor}" for regressor in REGRESSORS if regressor in name
        ]
        return f"({name} IS NOT NULL{''.join(exemptions)})"

    columns = [*MEASURES, *_FEATURE_NAMES]
    return f"""
    SELECT area_id, month_start, {", ".join(columns)} FROM ({_with_features(rates_sql)})
    WHERE is_whole AND {" AND ".join(map(build_null_check, columns))}"""


def with_default_flags(rates_sql: str) -> str:
    """Add the flags for :func:`complete_rows`, treating an area's all-null regressors as absent."""
    flags = [
        f"count({name}) OVER (PARTITION BY area_id) > 0 AS has_{name}"
        for name in REGRESSORS
    ]
    return f"SELECT *, {', '.join(flags)}, true AS is_whole FROM ({rates_sql})"


COMPLETE_FEATURES = complete_rows(with_default_flags(FINITE_RATES))

NUMBERED_FEATURES = f"""
SELECT *, row_number() OVER (PARTITION BY area_id ORDER BY month_start) AS row_no,
       count(*) OVER (PARTITION BY area_id) AS n_rows,
       count(*) OVER (PARTITION BY area_id) * 4 // 5 AS n_train
FROM ({COMPLETE_FEATURES})"""

MODELLED_FEATURES = f"FROM ({NUMBERED_FEATURES}) WHERE n_rows >= 36"

FEATURES_FROM_SOURCES = complete_rows(f"""
    SELECT area_id, month_start, yoy_growth AS inflation, policy_rate, oil_growth AS oil_change,
           fx_growth AS fx_change, has_policy_rate, has_oil_change, has_fx_change,
           mom_growth IS NOT NULL AND n_missing = 0 AS is_whole
    FROM ({process_levels(MERGED_SOURCES_WITH_LAYOUT)})""")

ALL_FEATURES = (
    f"SELECT * EXCLUDE ({', '.join(REGRESSORS)}) FROM ({_with_features(FINITE_RATES)})"
)

READINESS = f"""
WITH areas AS (
    SELECT area_id, count(*) AS n_rows, count(inflation) AS n_targets,
           [{", ".join(f"CASE WHEN count({name}) > 0 THEN '{name}' END" for name in REGRESSORS)}]
               AS present
    FROM ({FINITE_RATES}) GROUP BY area_id
), complete AS (
    SELECT area_id, count(*) AS n, max(month_start) AS origin_month
    FROM ({COMPLETE_FEATURES}) GROUP BY area_id
)
SELECT area_id, n_rows, n_targets, n_targets > 10 AS can_test,
       concat_ws(',', present[1], present[2], present[3]) AS regressor_names,
       CAST(12 + 3 * list_count(present) AS INTEGER) AS n_features,
       coalesce(n, 0) AS n_complete, n_complete * 4 // 5 AS n_train, n_complete - n_train AS n_test,
       origin_month, n_complete >= 36 AS can_model
FROM areas LEFT JOIN complete USING (area_id)"""

FIRST_FEATURE_ROWS = f"""
SELECT area_id, CAST(row_no AS INTEGER) AS row_no, month_start, inflation, lag_1, lag_12, mean_12,
       std_12, n_rows AS n_complete
FROM ({NUMBERED_FEATURES}) WHERE row_no <= 5"""

TESTABLE_INFLATION = """
SELECT area_id, month_start, inflation FROM area_rates WHERE isfinite(inflation)
QUALIFY count(*) OVER (PARTITION BY area_id) > 10"""

LATEST_RATES = f"""
FROM ({FINITE_RATES}) QUALIFY month_start = max(month_start) OVER (PARTITION BY area_id)"""


def next_month_features(history_sql: str) -> str:
    """Build a query for next month's features in each area with at least twelve history rows."""
    return f"""
    SELECT area_id, month_start, {_FEATURE_COLUMNS}
    FROM (SELECT area_id, {months_after("max(month_start)", "1")} AS month_start, {PAST_LISTS}
          FROM ({history_sql}) GROUP BY area_id HAVING count(*) >= 12)"""


NEXT_MONTH_FEATURES = next_month_features(COMPLETE_FEATURES)

FUTURE_REGRESSORS = f"""
SELECT area_id, CAST(ahead AS INTEGER) AS months_ahead, origin.month_start AS origin_month,
       {months_after("origin.month_start", "ahead")} AS month_start, {", ".join(REGRESSORS)}
FROM (SELECT *, unnest(range(1, 13)) AS ahead FROM ({NUMBERED_FEATURES}) WHERE row_no = n_rows)
    AS origin"""

CHRONOLOGICAL_SPLIT = f"""
SELECT area_id, month_start, inflation, row_no, if(row_no <= n_train, 'train', 'test') AS split_name
FROM ({NUMBERED_FEATURES})"""

COMMON_CUTOFF_SPLIT = f"""
WITH features AS ({COMPLETE_FEATURES}), late_months AS (
    SELECT month_start FROM features
    QUALIFY 5 * count(*) OVER (ORDER BY month_start) >= 4 * count(*) OVER ()
)
SELECT area_id, cutoff_month,
       count(*) FILTER (month_start <= cutoff_month) AS n_train,
       count(*) FILTER (month_start > cutoff_month) AS n_test,
       max(month_start) FILTER (month_start <= cutoff_month) AS last_train_month,
       min(month_start) FILTER (month_start > cutoff_month) AS first_test_month
FROM (SELECT *, (SELECT min(month_start) FROM late_months) AS cutoff_month FROM features)
GROUP BY area_id, cutoff_month"""

FOLD_ROWS = f"""
WITH features AS ({MODELLED_FEATURES}), origins AS (
    SELECT area_id, unnest(range(n_train, n_rows, 12)) AS origin FROM features WHERE row_no = 1
), folds AS (
    SELECT *, unnest(['expanding', 'rolling']) AS window_kind FROM origins
)
SELECT *, CAST((origin - n_train) // 12 + 1 AS INTEGER) AS fold_no, row_no <= origin AS is_training
FROM features JOIN folds USING (area_id)
WHERE row_no <= origin + 12 AND (window_kind = 'expanding' OR row_no > origin - n_train)"""

FOLD_RANGES = f"""
SELECT area_id, window_kind, fold_no,
       min(month_start) AS train_start, max(month_start) FILTER (is_training) AS train_end,
       min(month_start) FILTER (NOT is_training) AS test_start, max(month_start) AS test_end,
       count(*) FILTER (is_training) AS n_train, count(*) FILTER (NOT is_training) AS n_test
FROM ({FOLD_ROWS}) GROUP BY area_id, window_kind, fold_no"""

FEATURES_FROM_LEVELS = complete_rows(f"""
    SELECT area_id, month_start, yoy_growth AS inflation, policy_rate,
           oil_growth AS oil_change, fx_growth AS fx_change,
           count(policy_rate) OVER area > 0 AS has_policy_rate,
           count(oil_price) OVER area > 0 AS has_oil_change,
           count(fx_rate) OVER area > 0 AS has_fx_change,
           mom_growth IS NOT NULL AND cpi IS NOT NULL
               AND (oil_price IS NOT NULL OR count(oil_price) OVER area = 0)
               AND (fx_rate IS NOT NULL OR count(fx_rate) OVER area = 0) AS is_whole
    FROM ({PROCESSED_LEVELS})
    WINDOW area AS (PARTITION BY area_id)
    """)
