"""Tests for physical plan structure and partition balance under key skew."""

import datetime as dt
import re

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    greatest,
    lag,
    lit,
    spark_partition_id,
)

from panelcast.operators import observations
from panelcast.operators.skew import salted_join, with_previous_row
from panelcast.operators.tasks import repartition_series
from panelcast.queries import (
    features,
    ingestion,
    panels,
    sarima,
)
from panelcast.sources.formats import sort_by_time
from panelcast.spec import AREA_DATES
from tests.builders import month, table
from tests.comparison import assert_same_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def like_a_cluster(spark):
    """Use 16 shuffle partitions and disable AQE partition coalescing and auto-broadcast joins."""
    settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_settings.items():
        spark.conf.set(name, value)


def max_partition_fraction(df):
    counts = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)


def test_features_use_one_window_and_push_down_key_filter(spark, tiny_dir, plan_of):
    plan = plan_of(features.build_features(spark, tiny_dir).filter("area_id = 7"))
    assert plan.count("Window ") == 1
    assert "EqualTo(area_id,7)" in plan


def test_source_fallback_scans_feed_once(spark, tiny_dir, plan_of):
    assert plan_of(ingestion.source_fallback(spark, tiny_dir)).count("FileScan ") == 2


@pytest.mark.usefixtures("like_a_cluster")
def test_single_event_type_with_long_gap_spans_many_partitions(spark, tmp_path):
    events = [("view", dt.datetime(year, 1, 1), 1.0) for year in (2020, 2024)]
    table(spark, "events", events).write.parquet(str(tmp_path / "events.parquet"))
    assert (
        max_partition_fraction(panels.event_hourly_features(spark, str(tmp_path)))
        < 0.15
    )


def test_small_series_are_spread_across_partitions(spark):
    series_df = spark.range(2000).toDF("area_id").groupBy("area_id").count()
    assert max_partition_fraction(repartition_series(series_df, ["area_id"])) < 0.2


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_spreads_hot_key_across_partitions(spark, how):
    skewed_df = spark.range(6000).withColumn("key", greatest(col("id") - 3000, lit(0)))
    lookup_df = spark.range(2000).select(
        col("id").alias("key"), (col("id") * 2).alias("payload")
    )
    joined_df = salted_join(skewed_df, lookup_df, "key", how)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
    assert max_partition_fraction(joined_df) < 0.15


@pytest.mark.usefixtures("like_a_cluster")
def test_previous_row_matches_lag_across_buckets(spark):
    df = spark.range(4000).select(
        greatest(floor(col("id") / 10) - 200, lit(0)).alias("key"),
        (col("id") * col("id")).alias("time"),
    )
    actual_df = with_previous_row(
        df, ["key"], "time", floor(col("time") / 6000), ["time"]
    )
    previous_time = lag("time").over(Window.partitionBy("key").orderBy("time"))
    expected_df = df.withColumn("previous", previous_time)
    assert_same_rows(
        actual_df.withColumn("previous", col("previous.time")), expected_df
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_revisions_of_hot_key_are_spread_across_partitions(spark):
    feed_df = spark.range(20_000).select(
        lit(1).alias("series_id"),
        lit(month(0)).alias("obs_date"),
        col("id").cast("double").alias("obs_value"),
        expr("TIMESTAMP_NTZ '2024-01-01' + id * INTERVAL 10 MINUTES").alias(
            "fetched_at"
        ),
    )
    revisions_df = observations.detect_revisions(feed_df)
    assert revisions_df.count() == 19_999
    assert max_partition_fraction(revisions_df) < 0.2


@pytest.mark.usefixtures("like_a_cluster")
def test_large_series_is_sorted_across_many_partitions(spark):
    df = spark.range(8000).withColumns({"area_id": lit(1), "obs_date": lit(month(0))})
    assert max_partition_fraction(sort_by_time(df, AREA_DATES)) < 0.15
