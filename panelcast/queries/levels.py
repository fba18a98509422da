"""Data quality, resampling and growth rate queries on merged indicator levels."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import quality, views
from panelcast.operators.growth import INDICATOR_GROWTH, add_growth
from panelcast.operators.resample import forward_fill
from panelcast.plans import prepare
from panelcast.plans.run import Run
from panelcast.sources.formats import CSV, sort_by_time
from panelcast.sources.tables import read_table
from panelcast.spec import AREA_DATES, LEVELS


def _read_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "area_levels")


def preprocess_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the processed table: levels resampled to monthly frequency, with growth rates."""
    return prepare.preprocess(
        Run.in_new_folder(spark, "preprocess"), _read_levels(spark, data_dir)
    )


def table_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the levels to CSV in date order and read them back without loss of precision."""
    sorted_df = sort_by_time(_read_levels(spark, data_dir), AREA_DATES)
    return Run.in_new_folder(spark, "handover").table("levels", sorted_df, CSV)


def validate_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each area can be resampled, and quarantine undated and conflicting rows."""
    levels_df = _read_levels(spark, data_dir)
    run = Run.in_new_folder(spark, "validation")
    run.table("quarantine", quality.quarantined_rows(levels_df, AREA_DATES, LEVELS))
    return quality.validation_report(levels_df, AREA_DATES, LEVELS)


def resample_ffill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's latest row as of every month start."""
    monthly_df = prepare.monthly_grid(_read_levels(spark, data_dir))
    return monthly_df.withColumnRenamed("obs_date", "source_date")


def pad_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing levels with the last non-null value in each column."""
    valid_df = quality.accepted_rows(_read_levels(spark, data_dir), AREA_DATES, LEVELS)
    return forward_fill(valid_df, AREA_DATES, LEVELS)


def growth_unpadded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute growth without forward-filling nulls, to avoid spurious rates after a series ends."""
    growth_df = add_growth(
        prepare.monthly_grid(_read_levels(spark, data_dir)), pad=False
    )
    return growth_df.select("area_id", "month_start", *INDICATOR_GROWTH, "policy_rate")


def ragged_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each indicator's date range and gaps, and whether it limits the forecast origin."""
    return quality.ragged_edges(_read_levels(spark, data_dir), AREA_DATES, LEVELS)


def indicator_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot monthly and yearly inflation and the exogenous indicators for the history charts."""
    return views.unpivot_indicators(
        prepare.processed_levels(_read_levels(spark, data_dir))
    )
