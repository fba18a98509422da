"""Queries that incrementally update stored tables from new fetches and forecast runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from panelcast.operators import catalog, observations
from panelcast.plans import refresh
from panelcast.sources.storage import make_unique_folder
from panelcast.sources.tables import read_table
from panelcast.spec import PRICE_INDEX_LABEL


def upsert_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed in yearly batches and return the current observations.

    The oldest batch is replayed at the end to simulate a retry, which leaves the table unchanged.
    """
    table = refresh.observation_table(spark, make_unique_folder(spark, "observations"))
    yearly_batches = refresh.split_by_year(
        read_table(spark, data_dir, "api_observations"), "fetched_at"
    )
    for batch_df in [*yearly_batches, *yearly_batches[:1]]:
        refresh.upsert_fetches(table, batch_df)
    return table.read()


def observation_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return values revised between consecutive fetches, which explain why reruns differ."""
    return observations.detect_revisions(
        read_table(spark, data_dir, "api_observations")
    )


def refresh_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest month's fetches and return the months whose stored inflation changed."""
    catalog_df = read_table(spark, data_dir, "series_catalog")
    price_index_df = catalog_df.filter(col("series_label") == PRICE_INDEX_LABEL)
    feed_df = read_table(spark, data_dir, "api_observations")
    earlier_df, recent_df = refresh.split_at_last_month(feed_df, "fetched_at")
    table = refresh.growth_table(spark, make_unique_folder(spark, "growth"))
    refresh.store_growth(
        table, observations.get_values_for_series(earlier_df, price_index_df)
    )
    changed_df = refresh.refresh_growth(
        table, observations.get_values_for_series(recent_df, price_index_df)
    )
    per_area_df = catalog.label_series(price_index_df, catalog.pack_series(changed_df))
    return per_area_df.select("area_id", inline("observations"))


def publish_latest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest month's runs over the earlier ones and return the current forecasts."""
    table = refresh.forecast_table(
        spark, make_unique_folder(spark, "current-forecasts")
    )
    issued_df = read_table(spark, data_dir, "issued_forecasts")
    for batch_df in refresh.split_at_last_month(issued_df, "issued_at"):
        refresh.publish_runs(table, batch_df)
    return table.read()
