"""Incremental updates to stored tables as new fetches and forecast runs arrive."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_ym_interval, struct, trunc

from panelcast.functions.calendar import MONTHLY
from panelcast.functions.numeric import percent_change
from panelcast.operators import observations, runs
from panelcast.sources.merge_table import DEFAULT_BUCKETS, MergeTable, newest_version
from panelcast.sources.storage import materialize
from panelcast.sources.tables import SCHEMAS

_SERIES_KEYS = ["series_id"]
_OBSERVATION_KEYS = ["series_id", "obs_date"]
_OBSERVATIONS_SCHEMA = """
    series_id bigint, obs_date date, obs_value double,
    first_fetched_at timestamp_ntz, last_fetched_at timestamp_ntz"""
_GROWTH_SCHEMA = """
    series_id bigint, obs_date date, obs_value double, fetched_at timestamp_ntz,
    yoy_growth double, version bigint"""
_CHANGE_TOLERANCE = 1e-9


def observation_table(
    spark: SparkSession, path: str, n_buckets: int = DEFAULT_BUCKETS
) -> MergeTable:
    """Return the table of current values per series and date, used by :func:`upsert_fetches`."""
    return MergeTable(
        spark,
        path,
        _OBSERVATIONS_SCHEMA,
        observations.combine_spans,
        _SERIES_KEYS,
        n_buckets,
    )


def upsert_fetches(table: MergeTable, fetches: DataFrame) -> None:
    """Upsert fetches by series and date. Replaying an old batch never overwrites a newer value."""
    table.merge(observations.get_values_with_fetch_range(fetches))


def forecast_table(
    spark: SparkSession, path: str, n_buckets: int = DEFAULT_BUCKETS
) -> MergeTable:
    """Return the table of each area's latest run, used by :func:`publish_runs`."""
    schema = SCHEMAS["issued_forecasts"]
    return MergeTable(spark, path, schema, runs.newest_runs, ["area_id"], n_buckets)


def publish_runs(table: MergeTable, issued: DataFrame) -> None:
    """Merge in each area's latest run, atomically replacing any older stored run in full."""
    table.merge(runs.newest_runs(issued))


def growth_table(
    spark: SparkSession, path: str, n_buckets: int = DEFAULT_BUCKETS
) -> MergeTable:
    """Return the table of month-start values and YoY growth, used by :func:`refresh_growth`."""
    return MergeTable(
        spark,
        path,
        _GROWTH_SCHEMA,
        newest_version(_OBSERVATION_KEYS),
        _SERIES_KEYS,
        n_buckets,
    )


def compute_yoy_growth(feed: DataFrame) -> DataFrame:
    """Return the current month-start values with their year-over-year growth."""
    month_window = Window.partitionBy("series_id").orderBy(
        MONTHLY.index(col("obs_date"))
    )
    prior_year_value = F.max("obs_value").over(
        month_window.rangeBetween(-MONTHLY.season, -MONTHLY.season)
    )
    values = observations.get_current_values(observations.filter_month_starts(feed))
    return values.withColumn(
        "yoy_growth", percent_change(col("obs_value"), prior_year_value)
    )


def store_growth(table: MergeTable, feed: DataFrame) -> None:
    """Rebuild the entire growth table from all fetches to date."""
    table.replace(compute_yoy_growth(feed).withColumn("version", _next_version(table)))


def refresh_growth(table: MergeTable, fetches: DataFrame) -> DataFrame:
    """Merge new fetches and return ``old_growth`` and ``new_growth`` for months where they differ.

    Only the fetched series are recomputed and only their changed rows are written, but the
    resulting table matches a full rebuild.
    """
    stored = table.read(touched_by=fetches)
    value_cols = ["obs_value", "fetched_at", "yoy_growth"]
    before = stored.select(*_OBSERVATION_KEYS, struct(*value_cols).alias("before"))
    recomputed = compute_yoy_growth(
        stored.select(*fetches.columns).unionByName(fetches)
    )
    is_changed = ~struct(*value_cols).eqNullSafe(col("before"))
    changes = materialize(
        recomputed.join(before, _OBSERVATION_KEYS, "left").filter(is_changed), "changes"
    )
    table.merge(changes.drop("before").withColumn("version", _next_version(table)))

    old = col("before.yoy_growth")
    new = col("yoy_growth")
    growth_changes = changes.filter(
        (old.isNull() != new.isNull()) | (F.abs(new - old) > _CHANGE_TOLERANCE)
    )
    return growth_changes.select(
        "series_id",
        col("obs_date").alias("month_start"),
        old.alias("old_growth"),
        new.alias("new_growth"),
    )


def _next_version(table: MergeTable) -> Column:
    return lit(table.next_version()).cast("bigint")


def split_at_last_month(df: DataFrame, time_col: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows before and rows within the latest calendar month of ``time_col``."""
    (last_month,) = df.agg(trunc(F.max(time_col).cast("date"), "month")).first()
    is_last_month = col(time_col) >= lit(last_month).cast("timestamp_ntz")
    return df.filter(~is_last_month), df.filter(is_last_month)


def split_by_year(df: DataFrame, time_col: str) -> list[DataFrame]:
    """Split by calendar year of ``time_col``, oldest first, using range filters that allow pushdown."""
    year_starts = (
        df.select(trunc(col(time_col).cast("date"), "year")).distinct().collect()
    )

    def is_in_year(start: Column) -> Column:
        return (col(time_col) >= start) & (
            col(time_col) < start + make_ym_interval(lit(1))
        )

    sorted_starts = [
        lit(start).cast("timestamp_ntz") for (start,) in sorted(year_starts)
    ]
    return [df.filter(is_in_year(start)) for start in sorted_starts]
