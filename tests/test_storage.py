"""Tests for table storage layouts, upserts and recovery from failed writes."""

import datetime as dt
import math
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from panelcast.plans import refresh
from panelcast.plans.run import Run
from panelcast.sources import storage
from panelcast.sources.formats import CSV, LabelPartitionedFormat, sort_by_time
from panelcast.sources.results import load_run_results
from panelcast.sources.tables import read_table
from panelcast.spec import AREA_DATES
from tests.builders import month, collect_row_set, table
from tests.comparison import assert_same_rows


def inject_failure(df):
    """Return ``df`` with a filter that fails the job when it is evaluated."""
    return df.filter(raise_error(lit("stopped for the test")).isNull())


def test_csv_preserves_precision_and_date_order(spark, tmp_path):
    values = (0.1 + 0.2, 5e-324, math.inf, -math.inf)
    keys = [
        (1, month(0)),
        (1, month(0)),
        (1, month(5)),
        (1, None),
        (2, dt.date(1, 1, 1)),
    ]
    rows = [(*key, *values) for key in keys]
    levels_df = table(
        spark, "area_levels", [(3, None, math.nan, None, None, None), *rows[::-1]]
    )
    for _ in range(2):
        CSV.write(sort_by_time(levels_df, AREA_DATES), str(tmp_path))
    files = [path.read_text().splitlines() for path in sorted(tmp_path.glob("*.csv"))]
    assert {lines[0] for lines in files} == {",".join(levels_df.columns)}
    csv_rows = [line.split(",") for lines in files for line in lines[1:]]
    assert [row[:2] for row in csv_rows[:-1]] == [
        [str(area_id), str(date or "")] for area_id, date in keys
    ]
    assert csv_rows[-1] == ["3", *[""] * 5]
    reloaded_df = CSV.read(spark, str(tmp_path), levels_df.schema)
    assert collect_row_set(reloaded_df) == {*rows, (3, *[None] * 5)}


def test_partition_labels_round_trip_and_stale_partitions_are_removed(spark, tmp_path):
    labels = ["A/B", "a/b", " Énergie ", "007", "x=1%20", 'a,"b"\nc', "", "..", "_x"]
    for batch in (["old"], labels):
        df = spark.createDataFrame(
            [(1, label) for label in batch], "n int, series_label string"
        )
        LabelPartitionedFormat(CSV).write(df, str(tmp_path))
    reloaded_df = LabelPartitionedFormat(CSV).read(spark, str(tmp_path), df.schema)
    assert collect_row_set(reloaded_df) == {
        (1, label, label.lower()) for label in labels
    }
    assert len(list(tmp_path.glob("folder_name=*"))) == len(labels) - 1
    raw_df = spark.read.csv(str(tmp_path), header=True, multiLine=True, escape='"')
    assert collect_row_set(raw_df.fillna(""), "folder_name") == collect_row_set(
        reloaded_df, "folder_name"
    )


def test_label_unsupported_by_locale_raises(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "takes_any_name", lambda *_: False)
    with pytest.raises(
        PySparkException, match="UTF-8 locale to write the folder énergie"
    ):
        LabelPartitionedFormat(CSV).write(
            spark.sql("SELECT 1 AS n, 'Énergie' AS series_label"), str(tmp_path)
        )


def test_incomplete_table_is_reported_missing(spark, run):
    run.table("processed", spark.range(1).toDF("area_id"))
    with pytest.raises(PySparkException, match="stopped for the test"):
        run.table("forecasts", inject_failure(spark.range(1)), CSV)
    CSV.write(spark.range(1), run.path("metrics"))
    assert load_run_results(spark, run.folder).missing == ("forecasts", "metrics")


def test_restart_reuses_completed_tables_and_recomputes_the_rest(spark, run):
    def run_job(run, value, *, fail=False):
        df = spark.range(value, value + 1)
        first_df = run.table("first", df)
        staged_tables = run.stage(whole=df, broken=inject_failure(df) if fail else df)
        tables = [first_df, *staged_tables.values(), run.table("last", df)]
        return [table_df.first().id for table_df in tables]

    with pytest.raises(PySparkException, match="stopped for the test"):
        run_job(run, 1, fail=True)
    assert run_job(Run(spark, run.folder, run.run_id), 2) == [1, 1, 2, 2]
    assert run_job(Run(spark, run.folder, run.run_id), 3) == [1, 1, 2, 2]
    assert run_job(Run(spark, run.folder), 4) == [4, 4, 4, 4]
    assert run_job(Run(spark, run.folder, run.run_id), 5) == [5, 5, 5, 5]


def test_rejects_run_id_containing_a_path(spark):
    with pytest.raises(ValueError, match="run id"):
        Run(spark, "anywhere", "../other")


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_DIR_KEY):
        storage.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={storage.CHECKPOINT_DIR_KEY: "/shared"}
    )
    assert storage.get_checkpoint_dir(configured_session) == "/shared"


def test_upsert_is_independent_of_batch_order(spark, awkward_dir, tmp_path):
    feed_df = read_table(spark, awkward_dir, "api_observations")
    bulk_table, incremental_table = (
        refresh.observation_table(spark, str(tmp_path / name)) for name in "ab"
    )
    refresh.upsert_fetches(bulk_table, feed_df)
    for batch_df in reversed(refresh.split_by_year(feed_df, "fetched_at")):
        refresh.upsert_fetches(incremental_table, batch_df)
    assert_same_rows(incremental_table.read(), bulk_table.read())


def test_incremental_growth_refresh_matches_full_recompute(
    spark, awkward_dir, tmp_path
):
    feed_df = read_table(spark, awkward_dir, "api_observations")
    earlier_df, recent_df = refresh.split_at_last_month(feed_df, "fetched_at")
    growth_table = refresh.growth_table(spark, str(tmp_path))
    refresh.store_growth(growth_table, earlier_df)
    assert not refresh.refresh_growth(growth_table, recent_df).isEmpty()
    assert refresh.refresh_growth(growth_table, recent_df).isEmpty()
    assert_same_rows(
        growth_table.read().drop("version"), refresh.compute_yoy_growth(feed_df)
    )


def test_newer_forecast_run_fully_replaces_older_run(spark, tmp_path):
    def make_forecasts(day, months):
        return [
            (1, dt.datetime(2020, 1, day), month(i), i, *[float(day)] * 6)
            for i in months
        ]

    forecast_table = refresh.forecast_table(spark, str(tmp_path))
    for rows in (
        make_forecasts(1, [1, 2, 3]),
        make_forecasts(2, [2]),
        make_forecasts(1, [1, 2, 3]),
        make_forecasts(2, [2]),
    ):
        refresh.publish_runs(forecast_table, table(spark, "issued_forecasts", rows))
    assert collect_row_set(forecast_table.read(), "month_start", "trees_forecast") == {
        (month(2), 2.0)
    }
    assert forecast_table.read().count() == 1
