"""Test gradient-boosted trees against a reference implementation and hand-computed cases."""

import tracemalloc
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, lit
from panelcast.kernels.forest import forecast_recursively
from panelcast.models import trees
from panelcast.operators import history
from panelcast.operators.features import build_training_features, next_step_features
from panelcast.spec import AREA_MONTHS, INFLATION, FeatureSpec
from tests.builders import collect_column, make_rates, table
from tests.comparison import assert_same_rows


def fit_reference_tree(inputs, residuals, depth):
    """Fit a tree by exact greedy split search and return each row's leaf value."""

    def leaf_score(mask):
        return residuals[mask].sum() ** 2 / (mask.sum() + 1)

    splits = (
        [x <= (a + b) / 2 for x in inputs for a, b in pairwise(np.unique(x))]
        if depth
        else []
    )
    left = max(
        splits, key=lambda mask: leaf_score(mask) + leaf_score(~mask), default=None
    )
    values = np.full(len(residuals), residuals.sum() / (len(residuals) + 1))
    if left is not None and leaf_score(left) + leaf_score(~left) > leaf_score(
        left | ~left
    ):
        for mask in (left, ~left):
            values[mask] = fit_reference_tree(
                inputs[:, mask], residuals[mask], depth - 1
            )
    return values


def sample(seed, n_rows):
    rng = np.random.default_rng(seed)
    inputs = np.vstack(
        [rng.normal(size=(2, n_rows)), rng.integers(3, size=n_rows), [1] * n_rows]
    )
    return inputs, inputs[0] * inputs[2] + rng.normal(size=n_rows)


def test_recursive_forecast_uses_previous_prediction_as_lag():
    spec = FeatureSpec(regressors=(), lags=(1,), windows=(), regressor_lags=())
    known_features = [np.zeros((3, 2)), np.zeros((1, 2))]
    forecasts = forecast_recursively(
        lambda rows: 1 + 0.5 * rows[:, 0], spec, [[4.0], [0.0]], known_features
    )
    assert [forecast.tolist() for forecast in forecasts] == [[3, 2.5, 2.25], [1]]


def test_lagged_regressors_are_forward_filled_over_horizon(spark):
    feature_name = "policy_rate_lag_3"
    splits = [(1, 0, 1, feature_name, 7.0, None), (1, 0, 3, feature_name, 8.0, None)]
    leaves = [
        (1, 0, node, None, None, value)
        for node, value in ((2, 7.0), (6, 8.0), (7, 9.0))
    ]
    rates_df = make_rates(spark, {1: [0] * 12}, policy_rate=range(-2, 10))
    history_df = history.collect_history(rates_df, AREA_MONTHS, INFLATION.measures)
    series_df = history.with_horizon(history_df, horizon=4)
    model_df = trees.join_models(series_df, table(spark, "tree_nodes", splits + leaves))
    assert collect_column(trees.forecast(model_df, band=False), "forecast") == [
        7,
        8,
        9,
        9,
    ]


def test_predict_supports_stored_trees_of_any_depth(spark):
    splits = [(1, -4, 2**level, "lag_1", 5.0, None) for level in range(30)]
    nodes = [*splits, (1, -4, 2**30, None, None, 3.0), (2, 0, 0, None, None, 9.0)]
    features_df = build_training_features(
        make_rates(spark, {1: [5] * 12 + [6, 0], 2: [1] * 13})
    )
    series_df = history.collect_features(features_df, min_rows=1)
    predictions_df = trees.predict(
        trees.join_models(series_df, table(spark, "tree_nodes", nodes)), ["lag_1"]
    )
    assert collect_column(predictions_df, "prediction", "lag_1") == [0, 3, 0]


@pytest.fixture(scope="module")
def noise():
    return np.random.default_rng(7).normal(size=(2, 70))


@pytest.fixture(scope="module")
def fitted(spark, noise):
    features_df = build_training_features(
        make_rates(spark, {1: noise[0]}, fx_change=noise[1])
    )
    return trees.fit(history.with_horizon(history.collect_features(features_df)))


def test_recursive_forecast_features_match_spark_features(spark, noise, fitted):
    forecast = collect_column(trees.forecast(fitted), "forecast")
    history_by_step = {step: [*noise[0], *forecast[:step]] for step in range(12)}
    features_df = next_step_features(
        make_rates(spark, history_by_step, fx_change=np.pad(noise[1], (0, 12), "edge"))
    )
    series_df = history.collect_history(
        features_df.withColumn("area_id", lit(1)), AREA_MONTHS, INFLATION.inputs
    )
    predictions_df = trees.predict(
        series_df.join(fitted.select("area_id", "trees"), "area_id"), []
    )
    assert collect_column(predictions_df, "prediction") == pytest.approx(
        forecast, abs=1e-12
    )


def test_model_round_trip_preserves_forecasts_and_ignores_missing_regressors(fitted):
    nodes_df = trees.to_table(fitted)
    reloaded_df = trees.join_models(fitted.drop("trees"), nodes_df.repartition(3))
    assert_same_rows(trees.forecast(reloaded_df), trees.forecast(fitted))
    assert nodes_df.filter(col("feature").rlike("policy|oil")).isEmpty()
