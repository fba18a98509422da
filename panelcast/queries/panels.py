"""Queries that apply the resampling, growth and feature steps to orders, shipments and events."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, trunc, try_divide, when

from panelcast.functions.calendar import HOURLY, MONTHLY
from panelcast.functions.numeric import (
    all_of,
    finite_or_null,
    is_finite,
    percent_change,
)
from panelcast.operators.features import add_features, build_training_features
from panelcast.operators.growth import MODEL_COLUMNS, add_growth
from panelcast.operators.resample import resample, resample_in_blocks, downsample_events
from panelcast.operators.selection import filter_by_min_count
from panelcast.sources.tables import read_table
from panelcast.spec import FeatureSpec, Panel


def _month_of(timestamp_col: str) -> Column:
    return trunc(col(timestamp_col).cast("date"), "month")


def _aggregate_monthly_prices(orders_df: DataFrame, key: str) -> DataFrame:
    return (
        orders_df.dropna(subset=[key, "o_orderdate"])
        .filter(is_finite("o_totalprice"))
        .groupBy(key, _month_of("o_orderdate").alias("observed_month"))
        .agg(count("*").alias("n_orders"), avg("o_totalprice").alias("mean_price"))
    )


def order_price_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year change in mean order price by order priority and month."""
    panel = Panel(keys=("o_orderpriority",))
    prices_df = _aggregate_monthly_prices(
        read_table(spark, data_dir, "orders"), *panel.keys
    )
    is_observed = col("observed_month") == col("month_start")
    resampled_df = (
        resample(prices_df, panel, "observed_month")
        .withColumn("n_orders", when(is_observed, col("n_orders")).otherwise(0))
        .drop("observed_month")
    )
    return add_growth(
        resampled_df, panel, {"yoy_growth": ("mean_price", 12)}, pad=False
    )


def customer_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill sparse orders into monthly series for customers with enough observed months."""
    panel = Panel(keys=("o_custkey",))
    prices_df = _aggregate_monthly_prices(
        read_table(spark, data_dir, "orders"), *panel.keys
    )
    age_months = MONTHLY.index(col("month_start")) - MONTHLY.index(
        col("observed_month")
    )
    eligible_df = filter_by_min_count(
        prices_df, panel.by("observed_month"), "mean_price"
    )
    resampled_df = resample(eligible_df, panel, "observed_month")
    monthly_df = resampled_df.select(
        *panel.keys, "month_start", "mean_price", age_months.alias("months_carried")
    )
    return add_growth(monthly_df, panel, {"mom_growth": ("mean_price", 1)}, pad=False)


def supplier_price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build model features for each supplier, using shipment metrics in place of the indicators."""
    panel = Panel(keys=("l_suppkey",))
    numeric_cols = ("l_quantity", "l_extendedprice", "l_discount", "l_tax")
    level_exprs = {
        "cpi": try_divide(F.sum("l_extendedprice"), F.sum("l_quantity")),
        "policy_rate": avg("l_discount") * 100,
        "oil_price": avg("l_quantity"),
        "fx_rate": avg("l_tax") + 1,
    }
    monthly_df = (
        read_table(spark, data_dir, "lineitem")
        .dropna(subset=["l_suppkey", "l_shipdate"])
        .filter(all_of(map(is_finite, numeric_cols)))
        .groupBy("l_suppkey", _month_of("l_shipdate").alias("ship_month"))
        .agg(*[finite_or_null(expr).alias(name) for name, expr in level_exprs.items()])
    )
    growth_df = add_growth(resample(monthly_df, panel, "ship_month"), panel, pad=True)
    rates_df = growth_df.withColumnsRenamed(MODEL_COLUMNS)
    return build_training_features(rates_df, FeatureSpec(panel))


def event_hourly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly lags, growth and rolling statistics per event type, with daily seasonality.

    There are few event types and many hours, so each type is partitioned into weekly blocks.
    """
    panel = Panel(keys=("event_type",), time="hour_start", step=HOURLY)
    block_panel = replace(panel, keys=(*panel.keys, "block"))
    spec = FeatureSpec(
        block_panel, target="level_value", regressors=(), lags=(1, 24), windows=(24,)
    )
    events_df = (
        read_table(spark, data_dir, "events")
        .dropna(subset=["event_type", "ts"])
        .select("event_type", "ts", finite_or_null("value").alias(spec.target))
    )
    downsampled_df = downsample_events(events_df, panel, "ts", spec.target)
    resampled_df = resample_in_blocks(
        downsampled_df, panel, "ts", 7 * HOURLY.season, overlap=spec.memory
    )
    features_df = add_features(resampled_df, spec).filter(~col("is_overlap"))
    return features_df.select(
        "event_type",
        "hour_start",
        "level_value",
        "lag_1",
        "lag_24",
        percent_change(col("level_value"), col("lag_24")).alias("growth_24"),
        "mean_24",
        "std_24",
        *spec.calendar_inputs,
    )
