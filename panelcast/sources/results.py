"""Load saved results for a dashboard, which can plot history before any model has run."""

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelcast.operators.growth import MODEL_COLUMNS
from panelcast.sources import storage
from panelcast.sources.formats import CSV, PARQUET, TableFormat
from panelcast.sources.tables import SCHEMAS, table_path

logger = logging.getLogger(__name__)

_PROCESSED_SCHEMA = """
    area_id bigint, month_start date, cpi double, policy_rate double, oil_price double,
    fx_rate double, mom_growth double, yoy_growth double, oil_growth double, fx_growth double"""
_FORECASTS_SCHEMA = """
    area_id bigint, months_ahead int, month_start date,
    sarima_forecast double, sarima_lower double, sarima_upper double,
    trees_forecast double, trees_lower double, trees_upper double"""
_METRICS_SCHEMA = """
    area_id bigint, model_name string, regressor_mode string, n_train bigint, n_test bigint,
    mae double, rmse double, mape double"""
_ISSUED_METRICS_SCHEMA = """
    area_id bigint, model_name string, n_pairs bigint, n_zero_actuals bigint,
    mae double, rmse double, mape double"""


@dataclass(frozen=True)
class Results:
    """Inflation and regressor history, wide-format forecasts, and metrics.

    Tables listed in ``missing`` are empty DataFrames.
    """

    history: DataFrame
    forecasts: DataFrame
    metrics: DataFrame
    missing: tuple[str, ...]


def load_run_results(spark: SparkSession, output_dir: str) -> Results:
    """Load the output of a full run. Partially written tables are treated as missing."""
    results = _load_results(
        spark,
        storage.is_finished,
        history=(f"{output_dir}/processed", PARQUET, _PROCESSED_SCHEMA),
        forecasts=(f"{output_dir}/forecasts", CSV, _FORECASTS_SCHEMA),
        metrics=(f"{output_dir}/metrics", CSV, _METRICS_SCHEMA),
    )
    rate_columns = {
        alias: results.history[source] for source, alias in MODEL_COLUMNS.items()
    }
    return replace(results, history=results.history.withColumns(rate_columns))


def load_saved_results(spark: SparkSession, output_dir: str) -> Results:
    """Load the reported rates, latest issued forecasts and metrics saved for a dashboard.

    Partially written tables are treated as missing.
    """
    return _load_results(
        spark,
        storage.is_finished,
        history=(f"{output_dir}/history", PARQUET, SCHEMAS["area_rates"]),
        forecasts=(f"{output_dir}/forecasts", PARQUET, SCHEMAS["issued_forecasts"]),
        metrics=(f"{output_dir}/metrics", CSV, _ISSUED_METRICS_SCHEMA),
    )


def load_issued_results(spark: SparkSession, data_dir: str) -> Results:
    """Load the reported rates and all issued forecast runs from the input directory."""
    return _load_results(
        spark,
        storage.exists,
        history=(table_path(data_dir, "area_rates"), PARQUET, SCHEMAS["area_rates"]),
        forecasts=(
            table_path(data_dir, "issued_forecasts"),
            PARQUET,
            SCHEMAS["issued_forecasts"],
        ),
        metrics=(f"{data_dir}/metrics", CSV, _METRICS_SCHEMA),
    )


def _load_results(
    spark: SparkSession,
    is_ready: Callable[[SparkSession, str], bool],
    **table_specs: tuple[str, TableFormat, str],
) -> Results:
    tables, missing = {}, []
    for name, (path, table_format, schema) in table_specs.items():
        if is_ready(spark, path):
            tables[name] = table_format.read(spark, path, StructType.fromDDL(schema))
        elif name == "history":
            raise FileNotFoundError(f"There is no history table at {path}")
        else:
            logger.warning("There is no %s table at %s", name, path)
            tables[name] = spark.createDataFrame([], schema)
            missing.append(name)
    return Results(**tables, missing=tuple(missing))
