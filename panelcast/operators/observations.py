"""Operators for the data service's feed, where any fetch may repeat, revise or withdraw a value.

The number of fetches per series is unbounded, so every operator first reduces the feed with a
partial aggregation whose grouping key includes the date.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    dayofmonth,
    max_by,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    to_date,
    trunc,
    when,
    xxhash64,
    year,
)

from panelcast.functions.numeric import finite_or_null, is_finite
from panelcast.operators.skew import with_previous_row

_OBSERVATION_KEYS = ("series_id", "obs_date")
_OLD_AFTER_DAYS = 365
# A sketch keeps the 2^14 smallest hashes: exact up to that count, within about 1% above it.
_SKETCH_BITS = 14


def observation_struct(fetched_at_col: str = "fetched_at") -> Column:
    """Build a struct whose maximum is the latest fetch, with ties broken by the largest value."""
    return struct(
        col(fetched_at_col).alias("fetched_at"),
        finite_or_null("obs_value").alias("obs_value"),
    )


def filter_month_starts(feed: DataFrame) -> DataFrame:
    """Keep rows dated on the first day of a month."""
    return feed.filter(dayofmonth("obs_date") == 1)


def get_latest_observations(feed: DataFrame) -> DataFrame:
    """Return the latest :func:`observation_struct` per series and date as ``latest``."""
    return feed.groupBy(*_OBSERVATION_KEYS).agg(
        F.max(observation_struct()).alias("latest")
    )


def get_current_values(feed: DataFrame) -> DataFrame:
    """Return the last fetched value per series and date. Withdrawn values stay null."""
    return get_latest_observations(feed).select(
        *_OBSERVATION_KEYS, "latest.obs_value", "latest.fetched_at"
    )


def get_year_end_values(feed: DataFrame) -> DataFrame:
    """Return the last fetched value per series, date and ``fetch_year``."""
    fetch_year = year("fetched_at").alias("fetch_year")
    yearly = feed.groupBy(*_OBSERVATION_KEYS, fetch_year).agg(
        F.max(observation_struct()).alias("latest")
    )
    return yearly.select(
        *_OBSERVATION_KEYS, "fetch_year", "latest.obs_value", "latest.fetched_at"
    )


def get_values_for_series(feed: DataFrame, requested_series: DataFrame) -> DataFrame:
    """Return the current values of ``requested_series`` as a feed without superseded rows.

    Deduplicates before the join, since joining first would send every fetch of a series to one task.
    """
    series_ids = requested_series.select("series_id").distinct()
    return get_current_values(feed).join(series_ids, "series_id", "left_semi")


def get_values_with_fetch_range(feed: DataFrame) -> DataFrame:
    """Return the current values with the first and last fetch time of each series and date."""
    fetched_at = col("fetched_at")
    spans = feed.withColumns(
        {"first_fetched_at": fetched_at, "last_fetched_at": fetched_at}
    )
    return combine_spans(spans)


def combine_spans(spans: DataFrame) -> DataFrame:
    """Merge batches of :func:`get_values_with_fetch_range` output to one row per series and date."""
    combined = spans.groupBy(*_OBSERVATION_KEYS).agg(
        F.max(observation_struct("last_fetched_at")).alias("latest"),
        F.min("first_fetched_at").alias("first_fetched_at"),
    )
    last_fetched_at = col("latest.fetched_at").alias("last_fetched_at")
    return combined.select(
        *_OBSERVATION_KEYS, "latest.obs_value", "first_fetched_at", last_fetched_at
    )


def detect_revisions(feed: DataFrame) -> DataFrame:
    """Return changes between consecutive fetches, labeled ``filled``, ``revised`` or ``withdrawn``."""
    fetches = feed.groupBy(*_OBSERVATION_KEYS, "fetched_at").agg(
        F.max(finite_or_null("obs_value")).alias("value")
    )
    lagged = with_previous_row(
        fetches,
        _OBSERVATION_KEYS,
        "fetched_at",
        to_date("fetched_at"),
        ["fetched_at", "value"],
    )
    old, new = col("previous.value"), col("value")
    change_kind = (
        when(old.isNull(), "filled")
        .when(new.isNull(), "withdrawn")
        .otherwise("revised")
    )
    return lagged.filter(col("previous").isNotNull() & ~old.eqNullSafe(new)).select(
        *_OBSERVATION_KEYS,
        "fetched_at",
        col("previous.fetched_at").alias("previous_fetched_at"),
        old.alias("old_value"),
        new.alias("new_value"),
        change_kind.alias("change_kind"),
    )


def summarize_by_month(values: DataFrame) -> DataFrame:
    """Compute the monthly mean and last non-null value from :func:`get_current_values` output."""
    date_with_value = when(col("obs_value").isNotNull(), col("obs_date"))
    return values.groupBy(
        "series_id", trunc("obs_date", "month").alias("month_start")
    ).agg(
        count("*").alias("n_dates"),
        count("obs_value").alias("n_values"),
        avg("obs_value").alias("mean_value"),
        max_by("obs_value", date_with_value).alias("last_value"),
    )


def aggregate_daily_activity(feed: DataFrame) -> DataFrame:
    """Count rows, missing values and old observations per fetch day. Supports streaming input."""
    is_old = datediff("fetch_day", "obs_date") > _OLD_AFTER_DAYS
    return (
        feed.withColumn("fetch_day", col("fetched_at").cast("date"))
        .groupBy("fetch_day")
        .agg(
            count("*").alias("n_rows"),
            count_if(finite_or_null("obs_value").isNull()).alias("n_missing"),
            count_if(is_old).alias("n_old"),
            F.max("obs_date").alias("newest_date"),
        )
    )


def estimate_yearly_coverage(feed: DataFrame) -> DataFrame:
    """Estimate distinct series and observation counts per year; only sketches are shuffled."""

    def approx_distinct(*columns: str) -> Column:
        return theta_sketch_estimate(theta_sketch_agg(xxhash64(*columns), _SKETCH_BITS))

    return (
        feed.filter(is_finite("obs_value"))
        .groupBy(year("obs_date").alias("obs_year"))
        .agg(
            count("*").alias("n_rows"),
            approx_distinct("series_id").alias("approx_series"),
            approx_distinct(*_OBSERVATION_KEYS).alias("approx_points"),
        )
    )
