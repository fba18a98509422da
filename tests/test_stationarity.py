"""Check unit-root tests and least squares against NumPy regressions and theoretical values."""

import math
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql.functions import col

from panelcast.functions.statistics import least_squares, normal_cdf, unit_root_p_value
from panelcast.queries.levels_sql import PROCESSED_LEVELS
from panelcast.queries.stationarity import adf_test, stationarity_by_transform
from tests.builders import collect_column
from tests.comparison import run_sql


def fit_adf_regression(y, lag, start):
    """Fit from row ``start`` onward and return the lagged-level slope, its t-statistic and AIC."""
    times = range(start, len(y))
    x = np.array([[1, y[t - 1], *np.diff(y[t - lag - 1 : t])] for t in times])
    diffs = np.array([y[t] - y[t - 1] for t in times])
    x_pinv = np.linalg.pinv(x)
    rss = np.sum((diffs - x @ x_pinv @ diffs) ** 2)
    slope = x_pinv[1] @ diffs
    std_error = math.sqrt(rss / (len(x) - lag - 2) * x_pinv[1] @ x_pinv[1])
    return slope, slope / std_error, len(x) * math.log(rss / len(x)) + 2 * lag


def get_finite_values(pdf, area_id, column):
    values = pdf[pdf.area_id == area_id].sort_values("month_start")[column].to_numpy()
    return values[np.isfinite(values)]


def evaluate_column_function(spark, function, values):
    df = spark.createDataFrame([(float(value),) for value in values], "x double")
    return collect_column(df.withColumn("y", function(col("x"))), "y", "x")


def test_normal_cdf_is_accurate(spark):
    points = np.linspace(-12, 12, 97)
    expected = list(map(NormalDist().cdf, points))
    assert evaluate_column_function(spark, normal_cdf, points) == pytest.approx(
        expected, abs=1e-14
    )


def test_p_values_match_the_published_critical_values(spark):
    p_values = evaluate_column_function(
        spark, unit_root_p_value, [-19, -3.43035, -2.86154, -2.56677, 2.8]
    )
    assert p_values == pytest.approx([0, 0.01, 0.05, 0.10, 1], abs=2e-4)


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_adf_matches_per_lag_reference_regressions(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    rates_pdf = run_sql("FROM area_rates", input_dir).to_pandas()
    results = {row.area_id: row for row in adf_test(spark, input_dir).collect()}
    series = {
        area_id: get_finite_values(rates_pdf, area_id, "inflation")
        for area_id in set(rates_pdf.area_id)
    }
    assert set(results) == {area_id for area_id, y in series.items() if len(y) > 10}
    for area_id, row in results.items():
        y = series[area_id]
        if np.ptp(y) == 0:
            assert tuple(row) == (area_id, len(y), *[None] * 5)
            continue
        max_lag = min(math.ceil(12 * (len(y) / 100) ** 0.25), len(y) // 2 - 2)
        lag = np.argmin(
            [fit_adf_regression(y, k, max_lag + 1)[2] for k in range(max_lag + 1)]
        )
        assert (row.n_values, row.used_lag, row.n_obs) == (
            len(y),
            lag,
            len(y) - lag - 1,
        )
        assert row.statistic == pytest.approx(
            fit_adf_regression(y, lag, lag + 1)[1], rel=1e-7
        )
        assert row.is_stationary == (row.p_value <= 0.05)


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_each_transform_matches_reference_regression(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    processed_pdf = run_sql(PROCESSED_LEVELS, input_dir).to_pandas()
    results = stationarity_by_transform(spark, input_dir).collect()
    counts = processed_pdf.groupby("area_id")[
        ["cpi", "mom_growth", "yoy_growth"]
    ].count()
    assert len(results) == (counts > 10).to_numpy().sum()
    for row in results:
        y = get_finite_values(processed_pdf, row.area_id, row.transform_name)
        expected = (
            fit_adf_regression(y, 0, 1)[:2] if np.ptp(y[:-1]) > 0 else (None, None)
        )
        assert (row.n_values, row.slope, row.statistic) == pytest.approx(
            (len(y), *expected)
        )


def test_least_squares_handles_constant_collinear_and_null_predictors(spark):
    a, b, noise = np.random.default_rng(6).normal(size=(3, 40))
    y = 1 + 2 * a - b + noise
    near_constant = np.diff(np.arange(41) * 0.1)
    predictors = [
        *np.array([a, np.ones(40), 3 * a + 1, near_constant, b]).tolist(),
        [None] * 40,
    ]
    schema = "y array<double>, x array<array<double>>"
    df = spark.createDataFrame([(y.tolist(), predictors)], schema)
    (fit,) = df.select(least_squares(col("y"), col("x"))).first()
    (intercept, slope_a, slope_b), (rss,), *_ = np.linalg.lstsq(
        np.array([np.ones(40), a, b]).T, y
    )
    assert fit.slopes == pytest.approx([slope_a, None, 0, 0, slope_b, None])
    assert (fit.intercept, fit.sigma2) == pytest.approx((intercept, rss / 40))
