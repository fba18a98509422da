"""Tests for building the four panels of a dashboard page from saved tables."""

import datetime as dt
import math
import shutil

import pytest

from panelcast.plans import dashboard
from panelcast.plans.run import Run
from panelcast.sources.results import load_saved_results
from panelcast.sources.storage import FINISHED_MARKER
from tests.builders import month, collect_row_set, table

RATES = [
    (1, month(0), 2.0, 5.0, 7.0, None),
    (1, month(1), 4.0, math.inf, 8.0, None),
    (2, month(0), math.nan, math.nan, 9.0, None),
]
OLD_RUN = (1, dt.datetime(2020, 1, 5), month(1), 1, 3.0, 2.0, 4.0, 6.0, 5.0, 7.0)
NEW_RUN = (1, dt.datetime(2020, 2, 5), month(2), 1, 4.5, 4.0, 5.0, 1.0, 0.0, 2.0)


@pytest.fixture(scope="module")
def saved(spark, tmp_path_factory):
    results_dir = tmp_path_factory.mktemp("saved")
    forecasts_df = table(
        spark, "issued_forecasts", [OLD_RUN, OLD_RUN, NEW_RUN, NEW_RUN]
    )
    dashboard.save_results(
        Run(spark, str(results_dir)), table(spark, "area_rates", RATES), forecasts_df
    )
    return results_dir


@pytest.fixture(scope="module")
def usual(spark, saved):
    return collect_row_set(
        dashboard.build_page(
            Run(spark, str(saved)), load_saved_results(spark, str(saved))
        )
    )


def test_default_page_shows_policy_rate_and_sarima(spark, saved, usual):
    assert usual == {
        (1, "history", "inflation", 1, month(0), 2.0, None, None, None),
        (1, "history", "inflation", 2, month(1), 4.0, None, None, None),
        (2, "history", "inflation", 1, month(0), None, None, None, None),
        (1, "indicator", "policy_rate", 1, month(0), 5.0, None, None, None),
        (1, "indicator", "policy_rate", 2, month(1), None, None, None, None),
        (1, "metrics", "sarima_mae", 1, None, 1.0, None, None, True),
        (1, "metrics", "sarima_rmse", 1, None, 1.0, None, None, True),
        (1, "metrics", "sarima_mape", 1, None, 25.0, None, None, True),
        (1, "metrics", "trees_mae", 1, None, 2.0, None, None, False),
        (1, "metrics", "trees_rmse", 1, None, 2.0, None, None, False),
        (1, "metrics", "trees_mape", 1, None, 50.0, None, None, False),
        (1, "forecast", "sarima_history", 1, month(0), 2.0, None, None, None),
        (1, "forecast", "sarima_history", 2, month(1), 4.0, None, None, None),
        (1, "forecast", "sarima_anchor", 1, month(1), 4.0, None, None, None),
        (1, "forecast", "sarima_forecast", 1, month(2), 4.5, 4.0, 5.0, None),
    }
    assert collect_row_set(
        spark.read.parquet(str(saved / "unavailable_indicator"))
    ) == {(2, "policy_rate")}


@pytest.mark.parametrize(
    ("choice", "panel"),
    [({"indicator": "oil_change"}, "indicator"), ({"model": "trees"}, "forecast")],
)
def test_selection_changes_only_its_own_panel(spark, run, saved, usual, choice, panel):
    page_rows = collect_row_set(
        dashboard.build_page(run, load_saved_results(spark, str(saved)), **choice)
    )
    assert {row[1] for row in page_rows ^ usual} == {panel}


def copy_with_missing_success_marker(saved, target_dir, incomplete_table):
    """Copy the saved tables, omitting the success marker of ``incomplete_table``."""
    for table_name in ("history", "forecasts", "metrics"):
        ignore = (
            shutil.ignore_patterns(f"{FINISHED_MARKER}*")
            if table_name == incomplete_table
            else None
        )
        shutil.copytree(saved / table_name, target_dir / table_name, ignore=ignore)
    return str(target_dir)


@pytest.mark.parametrize(
    ("name", "panel"), [("forecasts", "forecast"), ("metrics", "metrics")]
)
def test_incomplete_table_leaves_its_panel_empty(
    spark, run, saved, usual, tmp_path, name, panel
):
    results = load_saved_results(
        spark, copy_with_missing_success_marker(saved, tmp_path, name)
    )
    assert collect_row_set(dashboard.build_page(run, results)) == {
        row for row in usual if row[1] != panel
    }
    assert collect_row_set(spark.read.parquet(run.path("missing_tables"))) == {(name,)}


def test_incomplete_history_table_raises(spark, saved, tmp_path):
    with pytest.raises(FileNotFoundError, match="history"):
        load_saved_results(
            spark, copy_with_missing_success_marker(saved, tmp_path, "history")
        )


@pytest.mark.parametrize("choice", [{"indicator": "inflation"}, {"model": "average"}])
def test_rejects_unknown_indicator_or_model(spark, run, saved, choice):
    with pytest.raises(ValueError, match="Choose one of"):
        dashboard.build_page(run, load_saved_results(spark, str(saved)), **choice)
