"""Queries for stationarity testing and differencing order selection."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import stationarity
from panelcast.plans.prepare import processed_levels
from panelcast.sources.tables import read_table
from panelcast.spec import AREA_MONTHS


def adf_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the augmented Dickey-Fuller test on each area's inflation and flag stationary series."""
    rates_df = read_table(spark, data_dir, "area_rates")
    return stationarity.augmented_dickey_fuller(rates_df, AREA_MONTHS, "inflation")


def stationarity_by_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare unit-root test results for the price level and its monthly and yearly growth."""
    processed_df = processed_levels(read_table(spark, data_dir, "area_levels"))
    transform_cols = ("cpi", "mom_growth", "yoy_growth")
    return stationarity.dickey_fuller_by_column(
        processed_df, AREA_MONTHS, transform_cols
    )


def select_differencing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each area's non-seasonal differencing order for seasonally differenced inflation."""
    rates_df = read_table(spark, data_dir, "area_rates")
    return stationarity.select_differencing(rates_df, AREA_MONTHS, "inflation")
