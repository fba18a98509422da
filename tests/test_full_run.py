"""End-to-end CLI tests for the full pipeline and its individual steps."""

import logging

import numpy as np
import pytest

from panelcast.cli import main
from panelcast.queries.dashboard import result_availability
from panelcast.queries.features_sql import (
    COMPLETE_FEATURES,
    FEATURES_FROM_LEVELS,
    FEATURES_FROM_SOURCES,
)
from panelcast.queries.levels_sql import INDICATOR_SPANS, PROCESSED_LEVELS
from panelcast.sources.results import load_issued_results, load_run_results
from panelcast.sources.tables import read_table
from tests.builders import collect_column, month, make_rates, collect_row_set
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def output_dir(spark, tiny_dir, tmp_path_factory):
    run_dir = str(tmp_path_factory.mktemp("full-run"))
    main(["run", "--input", tiny_dir, "--output", run_dir, "--run-id", "first"])
    return run_dir


@pytest.fixture(scope="module")
def modelled(tiny_dir):
    """Return the feature row count for each area with enough rows to be modelled."""
    features_pdf = run_sql(FEATURES_FROM_SOURCES, tiny_dir).to_pandas()
    counts = features_pdf.area_id.value_counts()
    return counts[counts >= 36]


def test_charts_are_built_from_saved_results(spark, output_dir, tmp_path, modelled):
    main(["charts", "--input", output_dir, "--output", str(tmp_path)])

    def count_rows(table_name, condition="true"):
        return (
            spark.read.csv(str(tmp_path / table_name), header=True)
            .where(condition)
            .count()
        )

    assert load_run_results(spark, output_dir).missing == ()
    assert count_rows("forecast_chart") == len(modelled) * 2 * (36 + 1 + 12)
    assert count_rows("band_outlines") == len(modelled) * 2 * 24
    assert count_rows("best_models", "is_best = 'true'") >= len(modelled) * 2
    assert count_rows("history_chart", "indicator_name = 'yoy_growth'") > modelled.sum()


def test_charts_can_be_filtered_by_model_and_indicator(spark, output_dir, tmp_path):
    filter_args = ["--models", "trees", "--indicators", "oil_price"]
    main(["charts", "--input", output_dir, "--output", str(tmp_path), *filter_args])

    def read_distinct_values(table_name, column):
        return collect_row_set(
            spark.read.csv(str(tmp_path / table_name), header=True), column
        )

    assert read_distinct_values("history_chart", "indicator_name") == {("oil_price",)}
    assert read_distinct_values("forecast_chart", "model_name") == {("trees",)}
    assert read_distinct_values("band_outlines", "model_name") == {("trees",)}


def test_forecasts_a_single_area_from_csv_files(spark, tmp_path):
    """Prices rise by 4% a year. The policy rate ends first, so the forecast starts after it."""
    series = {
        "cpi": 100 * 1.04 ** (np.arange(90) / 12),
        "policy_rate": [5, 6, 6, 7, 5] * 15,
    }
    area_dir = tmp_path / "files" / "1"
    area_dir.mkdir(parents=True)
    for name, values in series.items():
        lines = [f"{month(i)},{value}" for i, value in enumerate(values)]
        (area_dir / f"{name}.csv").write_text("\n".join(["Date,Value", *lines]))
    path_args = ["--input", str(area_dir.parent), "--output", str(tmp_path / "output")]
    main(["run-csv", *path_args, "--horizon", "15", "--share", "0.5"])
    results = load_run_results(spark, str(tmp_path / "output"))
    assert collect_column(results.forecasts, "month_start") == [
        month(i) for i in range(75, 90)
    ]
    for name in ("sarima_forecast", "trees_forecast"):
        assert collect_column(results.forecasts, name) == pytest.approx([4] * 15)
    assert collect_row_set(results.metrics, "n_train", "n_test") == {(25, 26)}


def test_horizon_share_and_alpha_options_are_passed_to_models(spark, tmp_path):
    noise = np.random.default_rng(0).normal(size=72)
    make_rates(spark, {1: noise}).write.parquet(str(tmp_path / "area_rates.parquet"))

    def run_and_read(command, table_name):
        main(
            [
                *command.split(),
                "--input",
                str(tmp_path),
                "--output",
                str(tmp_path / "out"),
            ]
        )
        return spark.read.csv(
            str(tmp_path / "out" / table_name), header=True, inferSchema=True
        )

    def get_interval_widths(command):
        intervals_df = run_and_read(command, "forecasts").selectExpr(
            "*", "sarima_upper - sarima_lower AS width"
        )
        return np.array(collect_column(intervals_df, "width"))

    widths_50 = get_interval_widths("forecast --horizon 3 --alpha 0.5")
    widths_95 = get_interval_widths("reforecast --horizon 4")
    assert (len(widths_50), len(widths_95)) == (3, 4)
    assert widths_50 / 0.674490 == pytest.approx(widths_95[:3] / 1.959964)
    assert collect_row_set(
        run_and_read("holdout --share 0.5", "metrics"), "n_train", "n_test"
    ) == {(30, 30)}
    folds_df = run_and_read("backtest --share 0.9 --horizon 4", "backtest")
    assert collect_row_set(folds_df, "n_train", "n_test") == {(54, 4), (58, 2)}


@pytest.mark.parametrize(
    "option", ["--horizon=0", "--share=1", "--alpha=nan", "--models=trees"]
)
def test_rejects_invalid_options(option):
    with pytest.raises(SystemExit):
        main(["run", "--input", "in", "--output", "out", option])


@pytest.mark.parametrize(
    ("job", "written", "statement"),
    [
        ("preprocess", "processed", PROCESSED_LEVELS),
        ("features", "features", COMPLETE_FEATURES),
        ("prepare-levels", "features", FEATURES_FROM_LEVELS),
        ("query levels.ragged_edges", "ragged_edges", INDICATOR_SPANS),
    ],
    ids=["preprocess", "features", "prepare-levels", "query"],
)
def test_standalone_step_matches_reference_sql(
    spark, tiny_dir, tmp_path, job, written, statement
):
    main([*job.split(), "--input", tiny_dir, "--output", str(tmp_path)])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / written)), run_sql(statement, tiny_dir)
    )


def test_missing_forecasts_and_metrics_are_reported(spark, tmp_path, caplog):
    make_rates(spark, {1: [2.0]}).write.parquet(str(tmp_path / "area_rates.parquet"))
    with caplog.at_level(logging.WARNING):
        results = load_issued_results(spark, str(tmp_path))
    assert results.missing == ("forecasts", "metrics")
    assert results.forecasts.isEmpty()
    assert "no forecasts table" in caplog.text
    availability_df = result_availability(spark, str(tmp_path))
    assert collect_row_set(availability_df, "n_overtaken", "area_status") == {
        (0, "no_forecast")
    }


def test_missing_history_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="history"):
        load_run_results(spark, str(tmp_path))
