"""Tests for error metrics on worked examples, and for approximate aggregates against exact ones."""

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, lit, sin

from panelcast.operators import metrics, observations
from panelcast.queries.accuracy import approx_error_quantiles
from panelcast.queries.accuracy_sql import FORECAST_ERRORS
from panelcast.queries.dashboard import approx_inflation_quantiles
from panelcast.queries.ingestion import approx_feed_coverage
from tests.builders import month, collect_row_set
from tests.comparison import run_sql


def compute_metrics(spark, pairs):
    return metrics.score(
        spark.createDataFrame(pairs, "actual double, forecast double"), []
    ).first()


def assert_near_rank(values, estimate, quantile, tolerance):
    ranks = np.flatnonzero(np.sort(values) == estimate) + 1
    assert np.abs(ranks - quantile * len(values)).min() <= tolerance * len(values) + 1


def test_zero_actuals_are_excluded_only_from_mape(spark):
    result = compute_metrics(spark, [(2.0, 1.0), (0.0, 1.0), (-4.0, -2.0), (5.0, 5.0)])
    assert tuple(result) == pytest.approx((1, 1.224745, 33.333333))
    assert tuple(compute_metrics(spark, [(0.0, 3.0)])) == (3, 3, None)


def test_rounding_never_puts_rmse_below_mae(spark):
    groups_df = spark.range(3000).select(floor(col("id") / 3).alias("group"))
    pairs_df = groups_df.withColumns(
        {"actual": col("group") / 70, "forecast": lit(0.0)}
    )
    assert metrics.score(pairs_df, ["group"]).where("rmse < mae").isEmpty()


def test_best_model_flag_includes_ties_and_excludes_nulls(spark):
    schema = "area_id int, model_name string, mae double, rmse double, mape double"
    scores = [(1, "a", 1.0, 2.0, None), (1, "b", 1.0 + 1e-12, 3.0, 9.0)]
    best_df = metrics.flag_best_models(
        spark.createDataFrame(scores, schema), ["area_id"]
    ).where("is_best")
    expected = {("a", "mae"), ("b", "mae"), ("a", "rmse"), ("b", "mape")}
    assert collect_row_set(best_df, "model_name", "metric_name") == expected


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_inflation_quantiles_are_within_rank_tolerance(spark, folder):
    rates_pdf = run_sql("FROM area_rates WHERE isfinite(inflation)", folder).to_pandas()
    inflation_by_month = dict(list(rates_pdf.groupby("month_start").inflation))
    rows = approx_inflation_quantiles(spark, folder).collect()
    assert {row.month_start: row.n_areas for row in rows} == {
        m: len(v) for m, v in inflation_by_month.items()
    }
    for row in rows:
        for estimate, quantile in zip(row[2:], (0.1, 0.5, 0.9), strict=True):
            assert_near_rank(
                inflation_by_month[row.month_start], estimate, quantile, 0.01
            )


def test_error_quantiles_are_within_rank_tolerance(spark, folder):
    errors_pdf = run_sql(FORECAST_ERRORS, folder).to_pandas()
    groups = dict(
        list(errors_pdf.groupby(["model_name", "months_ahead"]).forecast_error)
    )
    rows = approx_error_quantiles(spark, folder).collect()
    assert {row[:2]: row.n_pairs for row in rows} == {
        key: len(v) for key, v in groups.items()
    }
    for row in rows:
        for estimate, quantile in zip(row[3:], (0.025, 0.5, 0.975), strict=True):
            assert_near_rank(groups[row[:2]], estimate, quantile, 0.002)


def test_quantiles_stay_accurate_beyond_sketch_capacity(spark):
    values_df = spark.range(300_000).select(sin("id").alias("value"))
    (estimate,) = values_df.agg(
        *metrics.approximate_quantiles(col("value"), {"low": 0.025})
    ).first()
    assert_near_rank(values_df.toArrow()["value"].to_numpy(), estimate, 0.025, 0.002)


def test_approx_feed_coverage_is_close_to_exact_counts(spark, folder):
    exact_pdf = run_sql(
        """SELECT year(obs_date) AS obs_year, count(*) AS n, count(DISTINCT series_id) AS series,
                  count(DISTINCT (series_id, obs_date)) AS points
           FROM api_observations WHERE isfinite(obs_value) GROUP BY 1 ORDER BY 1""",
        folder,
    ).to_pandas()
    estimated = np.array(sorted(approx_feed_coverage(spark, folder).collect()))
    np.testing.assert_array_equal(estimated[:, :2], exact_pdf[["obs_year", "n"]])
    np.testing.assert_allclose(
        estimated[:, 2:], exact_pdf[["series", "points"]], rtol=0.05
    )


def test_large_distinct_count_estimate_ignores_duplicates_and_row_order(spark):
    feed_df = spark.range(200_000).toDF("series_id")
    feed_df = feed_df.withColumns({"obs_date": lit(month(0)), "obs_value": lit(1.0)})
    baseline, with_duplicates = (
        observations.estimate_yearly_coverage(df).first()[2:]
        for df in (feed_df.coalesce(1), feed_df.union(feed_df).repartition(5))
    )
    assert baseline == with_duplicates == pytest.approx((200_000, 200_000), rel=0.05)
