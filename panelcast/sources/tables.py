"""Schemas and readers for the input tables, each stored as ``<name>.parquet`` in one folder."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.sources import storage

SCHEMAS = {
    "series_catalog": "area_id bigint, series_label string, series_id bigint",
    "api_observations": """
        series_id bigint, obs_date date, obs_value double, fetched_at timestamp_ntz""",
    "series_files": """
        file_id bigint, series_id bigint, fetched_from string, landed_at timestamp_ntz,
        csv_text string""",
    "supplement_files": "file_id bigint, area_id bigint, file_name string, csv_text string",
    "area_levels": """
        area_id bigint, obs_date date,
        cpi double, policy_rate double, oil_price double, fx_rate double""",
    "area_rates": """
        area_id bigint, month_start date,
        inflation double, policy_rate double, oil_change double, fx_change double""",
    "issued_forecasts": """
        area_id bigint, issued_at timestamp_ntz, month_start date, months_ahead int,
        sarima_forecast double, sarima_lower double, sarima_upper double,
        trees_forecast double, trees_lower double, trees_upper double""",
    "sarima_models": """
        area_id bigint, diff_order int, ar array<double>, ma array<double>,
        seasonal_ar array<double>, seasonal_ma array<double>, intercept double,
        weights struct<policy_rate: double, oil_change: double, fx_change: double>,
        sigma2 double""",
    "tree_nodes": """
        area_id bigint, tree_no int, node_no int,
        feature string, threshold double, leaf_value double""",
    "orders": """
        o_custkey bigint, o_orderpriority string, o_orderdate timestamp_ntz,
        o_totalprice double""",
    "lineitem": """
        l_suppkey bigint, l_shipdate timestamp_ntz,
        l_quantity double, l_extendedprice double, l_discount double, l_tax double""",
    "events": "event_type string, ts timestamp_ntz, value double",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. Columns missing from the files are null."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_with_file_schema(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with the schema inferred from its files, for schema validation."""
    return spark.read.parquet(table_path(data_dir, name))


def read_or_empty(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an optional input table, returning an empty DataFrame if it does not exist."""
    if storage.exists(spark, table_path(data_dir, name)):
        return read_table(spark, data_dir, name)
    return spark.createDataFrame([], SCHEMAS[name])
