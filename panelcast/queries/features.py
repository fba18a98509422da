"""Queries for feature engineering and train/test splits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, inline, when

from panelcast.functions import arrays
from panelcast.operators import features, history, selection, splits
from panelcast.plans import prepare
from panelcast.plans.ingest import Sources
from panelcast.plans.run import Run
from panelcast.sources.tables import read_with_file_schema
from panelcast.spec import AREA_MONTHS, INFLATION, MIN_ROWS_TO_MODEL


def read_area_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``area_rates`` table. The target column is required; regressors are optional."""
    return features.resolve_columns(
        read_with_file_schema(spark, data_dir, "area_rates")
    )


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 21 model features without same-month leakage, keeping only complete rows."""
    return features.build_training_features(
        read_with_file_schema(spark, data_dir, "area_rates")
    )


def prepare_from_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion, preprocessing and feature engineering on the raw sources in one job."""
    run = Run.in_new_folder(spark, "prepare")
    return prepare.features_from_sources(run, Sources.read(spark, data_dir))


def features_all_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build model features for every month, including incomplete rows."""
    features_df = features.add_features(
        read_with_file_schema(spark, data_dir, "area_rates")
    )
    return features_df.select("area_id", "month_start", "inflation", *INFLATION.inputs)


def area_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each area's regressors and whether it has enough history for testing and modelling."""
    return features.check_readiness(
        read_with_file_schema(spark, data_dir, "area_rates")
    )


def feature_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's first five complete rows and its complete row count, as a smoke check."""
    preview_df = selection.first_rows(build_features(spark, data_dir), AREA_MONTHS, 5)
    preview_cols = ("month_start", "inflation", "lag_1", "lag_12", "mean_12", "std_12")
    return preview_df.select(
        "area_id", "row_no", *preview_cols, col("n_rows").alias("n_complete")
    )


def min_history_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finite inflation values for areas with enough history for a stationarity test."""
    inflation_df = read_area_rates(spark, data_dir).select(
        "area_id", "month_start", "inflation"
    )
    return selection.filter_by_min_count(inflation_df, AREA_MONTHS, "inflation")


def last_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rates for each area's latest reported month."""
    return selection.last_observation(read_area_rates(spark, data_dir), AREA_MONTHS)


def next_step_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build model features for the month after each area's last complete row."""
    return features.next_step_features(build_features(spark, data_dir))


def future_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each area's last regressor values over the next twelve months."""
    series_df = history.collect_history(
        build_features(spark, data_dir), AREA_MONTHS, INFLATION.regressors
    )
    origin = arrays.last(col("history"))["month_start"].alias("origin_month")
    future_df = history.with_horizon(series_df).select(
        "area_id", origin, inline("future")
    )
    time_cols = ("months_ahead", "origin_month", "month_start")
    return future_df.select("area_id", *time_cols, *INFLATION.regressors)


def chrono_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the first 80% of each area's complete rows as train and the rest as test."""
    split_df = splits.chronological(build_features(spark, data_dir), AREA_MONTHS)
    row_no = col("row_no").cast("bigint")
    return split_df.select("area_id", "month_start", "inflation", row_no, "split_name")


def pooled_cutoff_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each area's split at a shared cutoff date, which prevents leakage across areas."""
    features_df = build_features(spark, data_dir)
    month = col("month_start")
    is_training = month <= col("cutoff_month")
    return (
        features_df.withColumn(
            "cutoff_month", splits.common_cutoff(features_df, AREA_MONTHS).scalar()
        )
        .groupBy("area_id", "cutoff_month")
        .agg(
            count_if(is_training).alias("n_train"),
            count_if(~is_training).alias("n_test"),
            F.max(when(is_training, month)).alias("last_train_month"),
            F.min(when(~is_training, month)).alias("first_test_month"),
        )
    )


def walk_forward_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expanding-window and rolling-window backtest folds for each area."""
    series_df = history.collect_history(
        build_features(spark, data_dir), AREA_MONTHS, [], MIN_ROWS_TO_MODEL
    )
    return splits.fold_ranges(splits.walk_forward(series_df), AREA_MONTHS)
