"""Tests for feature engineering and the train/test split."""

import numpy as np
import pytest
from pyspark.sql.functions import array, col

from panelcast.operators import history
from panelcast.operators.features import (
    add_features,
    build_training_features,
    next_step_features,
)
from panelcast.spec import AREA_MONTHS, INFLATION, FeatureSpec
from tests.builders import collect_column, month, make_rates, collect_row_set
from tests.comparison import assert_same_rows

NOISE = np.random.default_rng(1).normal(size=(2, 30))


def test_spec_has_21_features_and_no_unlagged_measures():
    assert len(set(INFLATION.inputs)) == 21
    assert not set(INFLATION.inputs) & set(INFLATION.measures)


def test_rolling_statistics_require_a_full_window(spark):
    features_df = add_features(make_rates(spark, {1: [1, 2, 4, 8, None, 3, 3, 3, 9]}))
    nulls = [None] * 3
    assert collect_column(features_df, "mean_3") == pytest.approx(
        [*nulls, 7 / 3, 14 / 3, *nulls, 3]
    )
    assert collect_column(features_df, "std_3") == pytest.approx(
        [*nulls, 1.527525, 3.055050, *nulls, 0]
    )


def test_rolling_std_is_numerically_stable_for_large_values(spark):
    features_df = add_features(
        make_rates(spark, {1: [1e12 + 1, 1e12 + 2, 1e12 + 3, 0]})
    )
    assert collect_column(features_df, "std_3")[-1] == 1.0


def test_features_do_not_leak_current_or_future_values(spark):
    def collect_features(target, regressor):
        features_df = add_features(
            make_rates(spark, {1: target}, policy_rate=regressor)
        )
        return collect_column(
            features_df.withColumn("all", array(*INFLATION.inputs)), "all"
        )

    before = collect_features(*NOISE)
    after = collect_features(*(NOISE + (np.arange(30) == 20)))
    assert before[:21] == after[:21]
    assert before[21] != after[21]


def test_next_step_features_match_an_appended_row(spark):
    rates_df = make_rates(spark, {1: NOISE[0], 2: NOISE[0, :11]}, oil_change=NOISE[1])
    next_step_df = next_step_features(rates_df.filter(col("month_start") < month(29)))
    expected_df = add_features(rates_df).filter(col("month_start") == month(29))
    assert_same_rows(next_step_df, expected_df.select(*next_step_df.columns))


def test_missing_target_column_raises(spark):
    with pytest.raises(ValueError, match="target column 'inflation'"):
        build_training_features(make_rates(spark, {1: [1]}).drop("inflation"))


def test_missing_regressor_columns_are_treated_as_null(spark):
    rates_df = make_rates(spark, {1: NOISE[0]}, fx_change=NOISE[1])
    features_df = build_training_features(rates_df.drop("policy_rate", "oil_change"))
    assert features_df.count() == 18
    assert_same_rows(features_df, build_training_features(rates_df))


def test_regressor_ending_early_moves_forecast_origin_back(spark):
    features_df = build_training_features(
        make_rates(spark, {1: NOISE[0]}, policy_rate=[*range(15), *[None] * 15])
    )
    series_df = history.with_horizon(
        history.collect_history(features_df, AREA_MONTHS, INFLATION.measures), horizon=2
    )
    future_df = history.explode_periods(series_df, "future")
    assert collect_row_set(future_df, "month_start", "policy_rate") == {
        (month(15), 14.0),
        (month(16), 14.0),
    }


@pytest.mark.parametrize(
    "fields", [{"lags": (0,)}, {"regressor_lags": (0,)}, {"windows": (1,)}]
)
def test_rejects_specs_that_would_leak_or_divide_by_zero(fields):
    with pytest.raises(ValueError, match="at least"):
        FeatureSpec(**fields)
