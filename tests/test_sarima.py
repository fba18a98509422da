"""Tests for seasonal ARIMA models against direct recursions, closed forms and simulated series."""

import math

import numpy as np
import pytest
from panelcast.kernels.arima import Arima, difference, is_stable
from panelcast.models import sarima
from panelcast.operators import history
from panelcast.queries import sarima as queries
from panelcast.queries.features_sql import COMPLETE_FEATURES, FINITE_RATES
from panelcast.spec import INFLATION
from tests.builders import make_rates, collect_row_set, table
from tests.comparison import run_sql

REGRESSOR_BY_WEIGHT_COLUMN = dict(
    zip(["policy_weight", "oil_weight", "fx_weight"], INFLATION.regressors, strict=True)
)


def simulate_sarma(shocks, ar=(), ma=(), seasonal_ar=(), seasonal_ma=()):
    """Simulate the differenced series by applying each MA and AR factor to the shocks in turn."""
    x = np.array(shocks, float)
    for coefs, step in ((ma, 1), (seasonal_ma, 12)):
        source = x.copy()
        for lag, coef in enumerate(coefs, 1):
            x[lag * step :] += coef * source[: -lag * step]
    for coefs, step in ((ar, 1), (seasonal_ar, 12)):
        for t in range(len(x)):
            x[t] += sum(
                c * x[t - lag * step]
                for lag, c in enumerate(coefs, 1)
                if t >= lag * step
            )
    return x


def max_inverse_root_modulus(coefs, sign):
    return np.abs(np.roots([1, *np.multiply(sign, coefs)])).max(initial=0)


def stored(spark, diff_order=0, ar=(), seasonal_ar=(), sigma2=4.0):
    row = (
        1,
        diff_order,
        list(ar),
        [],
        list(seasonal_ar),
        [],
        0.0,
        (None, None, None),
        sigma2,
    )
    return table(spark, "sarima_models", [row])


def collect_by_area(df):
    return {row.area_id: row for row in df.collect()}


def subtract_regressor_effects(pdf, area_id, weights):
    area_pdf = pdf[pdf.area_id == area_id].sort_values("month_start")
    effect = sum(
        weight * area_pdf[name]
        for name, weight in weights.items()
        if weight is not None
    )
    return (area_pdf.inflation - effect).dropna().to_numpy()


def test_stability_check_matches_polynomial_roots():
    rng = np.random.default_rng(0)
    for _ in range(500):
        coefs = rng.normal(0, 0.7, rng.integers(4))
        assert is_stable(coefs, 0.9) == (max_inverse_root_modulus(coefs, -1) < 0.9)
    assert not any(map(is_stable, [[1.0], [0.3, 0.7], [math.nan]]))


def test_ar1_forecast_matches_closed_form():
    values = np.array([0.0] * 23 + [8.0])
    forecasts, variances = Arima(12, 0, ar=[0.5]).forecast(values, 3)
    assert forecasts.tolist() == [4, 2, 1]
    assert variances.tolist() == [1, 1.25, 1.3125]


@pytest.mark.parametrize("tables", ["tiny_dir", "awkward_dir"])
def test_likelihood_matches_multivariate_normal_density(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    rates_pdf = run_sql(FINITE_RATES, input_dir).to_pandas()
    models = {
        row["area_id"]: row
        for row in run_sql("FROM sarima_models", input_dir).to_pylist()
    }
    results = collect_by_area(queries.sarimax_stored_likelihood(spark, input_dir))
    assert (
        results.keys()
        == collect_by_area(queries.sarimax_stored_residuals(spark, input_dir)).keys()
    )
    for area_id, row in results.items():
        model = models[area_id]
        coefs = [model[name] for name in sarima.TERMS]
        w = difference(
            subtract_regressor_effects(rates_pdf, area_id, model["weights"]),
            model["diff_order"],
            12,
        )
        n_weights = sum(weight is not None for weight in model["weights"].values())
        assert row.n_obs == len(w)
        assert row.n_params == sum(map(len, coefs)) + n_weights + 1 + (
            model["intercept"] != 0
        )
        if (
            model["sigma2"] <= 0
            or max(max_inverse_root_modulus(ar, -1) for ar in coefs[::2]) >= 1
        ):
            assert (row.log_likelihood, row.aic) == (None, None)
            continue
        impulse_response = simulate_sarma([1] + [0] * 5000, *coefs)
        autocovariance = (
            np.correlate(impulse_response, impulse_response, "full")[5000:]
            * model["sigma2"]
        )
        covariance = autocovariance[
            np.abs(np.subtract.outer(range(len(w)), range(len(w))))
        ]
        demeaned = w - model["intercept"] / (1 - sum(coefs[0])) / (1 - sum(coefs[2]))
        deviance = np.linalg.slogdet(2 * math.pi * covariance)[1]
        deviance += demeaned @ np.linalg.solve(covariance, demeaned)
        assert row.log_likelihood == pytest.approx(-deviance / 2, rel=1e-8)
        assert row.aic == pytest.approx(deviance + 2 * row.n_params, rel=1e-8)


def test_known_coefficients_are_recovered(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=700)
    errors = simulate_sarma(rng.normal(0, 0.5, 700), [0.6], [0.3], [1], [-0.5])
    series_df = history.collect_measures(
        make_rates(spark, {1: errors + 2 * x}, oil_change=x)
    )
    fixed_order_df = sarima.fit(series_df, sarima.make_order_template((1, 1, 0, 1)))
    auto_order_df = sarima.search_orders(series_df)
    model = fixed_order_df.first().sarima
    assert [*model.ar, *model.ma, *model.seasonal_ma] == pytest.approx(
        [0.6, 0.3, -0.5], abs=0.1
    )
    for fitted in (model, auto_order_df.first().sarima):
        assert tuple(fitted.weights) == pytest.approx((None, 2, None), abs=0.05)
        assert fitted.sigma2 == pytest.approx(0.25, rel=0.15)


def test_failed_fit_falls_back_without_affecting_other_series(spark):
    noise = np.random.default_rng(3).normal(size=(2, 60))
    panel = {1: noise[0], 2: [2.5] * 60, 3: noise[0] * 1e200}
    series_df = history.collect_measures(
        make_rates(spark, panel, policy_rate=noise[1], fx_change=noise[1])
    )
    fitted_df = sarima.fit(series_df, sarima.make_order_template((1, 1, 0, 1)))
    assert collect_row_set(fitted_df, "area_id", "is_fallback") == {
        (1, False),
        (2, True),
        (3, True),
    }
    search_results = collect_by_area(sarima.search_orders(series_df))
    assert {candidate.failure for candidate in search_results[2].candidates} == {
        "no_variation"
    }
    assert search_results[2].sarima == (0, [], [], [], [], 0.0, (0.0, None, 0.0), 0.0)
    assert (
        search_results[1]
        == sarima.search_orders(series_df.where("area_id = 1")).first()
    )


@pytest.fixture(scope="module")
def regressions(spark, data_dir):
    return collect_by_area(queries.seasonal_regression_fit(spark, data_dir))


@pytest.fixture(scope="module")
def chosen_models(spark, data_dir):
    return collect_by_area(queries.auto_sarimax(spark, data_dir))


def assert_valid_models(models, arimas, regressions, data_dir, min_improved_fraction):
    features_pdf = run_sql(COMPLETE_FEATURES, data_dir).to_pandas()
    assert models.keys() == regressions.keys()
    for (area_id, row), arima in zip(models.items(), arimas, strict=True):
        assert [row[w] is None for w in REGRESSOR_BY_WEIGHT_COLUMN] == [
            regressions[area_id][w] is None for w in REGRESSOR_BY_WEIGHT_COLUMN
        ]
        for name, sign in zip(sarima.TERMS, (-1, 1, -1, 1), strict=True):
            assert max_inverse_root_modulus(getattr(arima, name), sign) < 1
        adjusted_target = subtract_regressor_effects(
            features_pdf,
            area_id,
            {name: row[w] for w, name in REGRESSOR_BY_WEIGHT_COLUMN.items()},
        )
        assert row.sigma2 == pytest.approx(
            np.mean(arima.shocks(adjusted_target) ** 2), rel=1e-9
        )
    improved = [
        row.sigma2 < regressions[area_id].sigma2 for area_id, row in models.items()
    ]
    assert np.mean(improved) >= min_improved_fraction


def test_fixed_order_fit_improves_on_regression_baseline(spark, data_dir, regressions):
    models = collect_by_area(queries.sarimax_fit(spark, data_dir))
    arimas = [
        Arima(12, 0, [row.ar_1], [row.ma_1], [], [row.seasonal_ma_1], row.intercept)
        for row in models.values()
    ]
    assert_valid_models(models, arimas, regressions, data_dir, 0.8)


def test_search_audit_is_consistent_with_selected_models(
    spark, data_dir, chosen_models
):
    audit_pdf = queries.sarimax_search_audit(spark, data_dir).toArrow().to_pandas()
    order_cols = [f"{name}_order" for name in sarima.TERMS]
    assert (audit_pdf.aic.isna() == audit_pdf.failure.notna()).all()
    assert not audit_pdf.duplicated(["area_id", *order_cols, "has_intercept"]).any()
    assert (audit_pdf[audit_pdf.attempt_no == 1][order_cols] == [1, 1, 0, 1]).all(
        axis=None
    )
    for area_id, model in chosen_models.items():
        attempts_pdf = audit_pdf[audit_pdf.area_id == area_id]
        if model.aic is not None:
            (best,) = attempts_pdf[attempts_pdf.is_chosen].to_dict("records")
            assert best["aic"] == model.aic == attempts_pdf.aic.min()
            assert [best[name] for name in order_cols] == [
                len(model[name]) for name in sarima.TERMS
            ]


def test_stepwise_search_only_tries_neighbours_of_a_previous_best_order(
    spark, data_dir
):
    audit_pdf = queries.sarimax_search_audit(spark, data_dir).toArrow().to_pandas()
    spec_cols = [*(f"{name}_order" for name in sarima.TERMS), "has_intercept"]
    for _, attempts_pdf in audit_pdf.sort_values("attempt_no").groupby("area_id"):
        orders, aics = (
            attempts_pdf[spec_cols].to_numpy(int),
            attempts_pdf.aic.fillna(math.inf).to_numpy(),
        )
        best_indices = [aics[:count].argmin() for count in range(1, len(aics))]
        for count, order in enumerate(orders[1:], 1):
            step_sizes = np.maximum.reduceat(
                np.abs(orders[best_indices[:count]] - order), [0, 2, 4], axis=1
            )
            assert 1 in step_sizes.sum(axis=1)
    assert set(audit_pdf.failure.dropna()) <= {"too_few_rows", "no_variation"}
