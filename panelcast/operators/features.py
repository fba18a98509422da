"""Point-in-time features that use only data available before each row's period.

All features of a panel are computed with one shuffle by series, one sort and one window pass. That
pass only fetches lagged values. Rolling statistics are arithmetic expressions over those lags,
which Spark compiles, whereas it would re-aggregate a sliding window frame for every row.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    lead,
    lit,
    sqrt,
    when,
)

from panelcast.functions.numeric import all_of, finite_or_null, sum_of
from panelcast.operators.splits import train_size
from panelcast.spec import INFLATION, MIN_ROWS_TO_MODEL, MIN_VALUES_TO_TEST, FeatureSpec


def resolve_columns(df: DataFrame, spec: FeatureSpec = INFLATION) -> DataFrame:
    """Require the target column, add missing regressors as nulls, and null out non-finite values."""
    available_cols = df.columns
    if spec.target not in available_cols:
        raise ValueError(
            f"The target column '{spec.target}' is not among {available_cols}"
        )
    values = {
        name: col(name) if name in available_cols else lit(None)
        for name in spec.measures
    }
    return df.withColumns(
        {name: finite_or_null(value.cast("double")) for name, value in values.items()}
    )


def add_features(df: DataFrame, spec: FeatureSpec = INFLATION) -> DataFrame:
    """Add ``spec.inputs`` to every row. A rolling statistic is null unless its window is full."""
    lag_cols = _lagged_values(spec)
    features = _feature_expressions(spec, col(spec.panel.time))
    return (
        resolve_columns(df, spec)
        .withColumns(lag_cols)
        .withColumns(features)
        .drop(*lag_cols)
    )


def flag_complete_rows(
    df: DataFrame,
    spec: FeatureSpec = INFLATION,
    has_regressor: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add the features and ``is_complete``, which is true if a model can train on the row.

    Only the regressors that a series has are required. ``has_regressor`` flags those; it defaults
    to the regressors with at least one non-null value in the series.
    """
    if has_regressor is None:
        has_regressor = {
            name: count(name).over(spec.panel.whole()) > 0 for name in spec.regressors
        }

    def has_value_and_lags(name: str) -> Column:
        return all_of(map(isnotnull, [name, *_lag_columns(spec, name).values()]))

    helper_cols = _lagged_values(spec) | {
        f"_has_{name}": has_regressor[name] for name in spec.regressors
    }
    regressors_complete = all_of(
        ~col(f"_has_{name}") | has_value_and_lags(name) for name in spec.regressors
    )
    features = _feature_expressions(spec, col(spec.panel.time))
    return (
        resolve_columns(df, spec)
        .withColumns(helper_cols)
        .withColumns(
            {
                **features,
                "is_complete": has_value_and_lags(spec.target) & regressors_complete,
            }
        )
        .drop(*helper_cols)
    )


def build_training_features(
    df: DataFrame,
    spec: FeatureSpec = INFLATION,
    has_regressor: Mapping[str, Column] | None = None,
    condition: Column | None = None,
) -> DataFrame:
    """Build the training set from the measures and features of the complete rows.

    The optional ``condition`` filter is applied after the features are computed, so the rows it
    drops still contribute to the features of later rows.
    """
    complete_rows = flag_complete_rows(df, spec, has_regressor).filter("is_complete")
    if condition is not None:
        complete_rows = complete_rows.filter(condition)
    return complete_rows.select(
        *spec.panel.keys, spec.panel.time, *spec.measures, *spec.inputs
    )


def next_step_features(history: DataFrame, spec: FeatureSpec = INFLATION) -> DataFrame:
    """Return the next period's features for each series with at least ``spec.memory`` rows."""
    panel = spec.panel
    row_number = F.row_number().over(panel.in_order())
    is_origin = lead(panel.time).over(panel.in_order()).isNull() & (
        row_number >= spec.memory
    )
    next_period = panel.step.shift(col(panel.time), 1)
    return (
        resolve_columns(history, spec)
        .withColumns({**_lagged_values(spec, ahead=1), "_is_origin": is_origin})
        .filter("_is_origin")
        .withColumns(
            {**_feature_expressions(spec, next_period), panel.time: next_period}
        )
        .select(*panel.keys, panel.time, *spec.inputs)
    )


def check_readiness(df: DataFrame, spec: FeatureSpec = INFLATION) -> DataFrame:
    """Report each series' regressors, usable rows, and whether it has enough to test and fit."""
    regressor_names = [when(count(name) > 0, name) for name in spec.regressors]
    n_regressors = sum_of(name.isNotNull().cast("int") for name in regressor_names)
    n_base_features = len(spec.target_inputs) + len(spec.calendar_inputs)
    n_targets = count(spec.target)
    n_complete = count_if("is_complete")
    return (
        flag_complete_rows(df, spec)
        .groupBy(*spec.panel.keys)
        .agg(
            count("*").alias("n_rows"),
            n_targets.alias("n_targets"),
            (n_targets >= MIN_VALUES_TO_TEST).alias("can_test"),
            concat_ws(",", *regressor_names).alias("regressor_names"),
            (n_regressors * len(spec.regressor_lags) + n_base_features).alias(
                "n_features"
            ),
            n_complete.alias("n_complete"),
            train_size(n_complete).alias("n_train"),
            (n_complete - train_size(n_complete)).alias("n_test"),
            F.max(when(col("is_complete"), col(spec.panel.time))).alias("origin_month"),
            (n_complete >= MIN_ROWS_TO_MODEL).alias("can_model"),
        )
    )


def _lag_columns(spec: FeatureSpec, measure: str) -> dict[int, str]:
    """Map each required lag of a measure to the name of its helper column."""
    target_lags = {*spec.lags, *range(1, max(spec.windows, default=0) + 1)}
    lags = sorted(target_lags) if measure == spec.target else spec.regressor_lags
    return {lag: f"_{measure}_{lag}" for lag in lags}


def _lagged_values(spec: FeatureSpec, ahead: int = 0) -> dict[str, Column]:
    """Build the lag helper columns, relative to the period ``ahead`` steps after each row."""
    window = spec.panel.in_order()
    return {
        name: F.lag(measure, lag - ahead).over(window)
        for measure in spec.measures
        for lag, name in _lag_columns(spec, measure).items()
    }


def _feature_expressions(spec: FeatureSpec, time: Column) -> dict[str, Column]:
    target_by_lag = {
        lag: col(name) for lag, name in _lag_columns(spec, spec.target).items()
    }
    rolling_means, rolling_stds = [], []
    for size in spec.windows:
        # Shift by a value from the window to avoid losing precision when the level is large.
        offsets = [target_by_lag[lag] - target_by_lag[1] for lag in range(2, size + 1)]
        total = sum_of(offsets)
        sum_squares = sum_of(offset * offset for offset in offsets)
        rolling_means.append(target_by_lag[1] + total / size)
        rolling_stds.append(sqrt((sum_squares - total * total / size) / (size - 1)))
    features = [
        *[target_by_lag[lag] for lag in spec.lags],
        *rolling_means,
        *rolling_stds,
        *[
            col(lag_col)
            for name in spec.regressors
            for lag_col in _lag_columns(spec, name).values()
        ],
        *spec.panel.step.cycle(time),
    ]
    return dict(zip(spec.inputs, features, strict=True))
