"""Chart-ready views that can be plotted without further transformation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    concat,
    count,
    explode,
    isnotnull,
    last,
    lit,
    map_entries,
    posexplode,
    row_number,
    struct,
    when,
)

from panelcast.functions import arrays
from panelcast.functions.numeric import finite_or_null
from panelcast.operators import forecasts, runs
from panelcast.operators.growth import INDICATOR_GROWTH
from panelcast.operators.selection import last_rows, number_rows
from panelcast.spec import AREA_MONTHS, INDICATORS, MODEL_NAMES, Panel

# Maps each column of the processed table to the chart that displays it.
CHARTS = {
    "yoy_growth": "inflation",
    "mom_growth": "inflation",
    "policy_rate": "indicators",
    "oil_price": "indicators",
    "fx_rate": "indicators",
}
CONTEXT_MONTHS = 36

_PATH_PANEL = Panel(keys=("area_id", "issued_at", "model_name"))
_BAND_PANEL = Panel(keys=("area_id", "model_name"))


def unpivot_indicators(
    processed: DataFrame, charts: Mapping[str, str] = CHARTS
) -> DataFrame:
    """Unpivot the ``charts`` columns, keeping nulls as gaps but dropping an area's all-null columns."""
    flags = {
        f"_has_{name}": count(name).over(AREA_MONTHS.whole()) > 0 for name in charts
    }
    indicator_rows = (
        {
            "indicator_name": lit(name),
            "chart_name": lit(chart),
            "indicator_value": col(name),
            "is_available": col(f"_has_{name}"),
        }
        for name, chart in charts.items()
    )
    unpivoted = processed.withColumns(flags).select(
        "area_id", "month_start", arrays.explode_rows(indicator_rows)
    )
    return unpivoted.filter("is_available").drop("is_available")


def unpivot_processed(processed: DataFrame) -> DataFrame:
    """Unpivot processed sources to one row per area, month and available column, keeping nulls.

    ``column_kind`` distinguishes a merged ``level`` from a ``growth`` rate, since they may share a
    name. Areas without a price index are excluded.
    """

    def entry_if_present(level: str, name: str, column: str) -> Column:
        entry = arrays.record({"key": lit(name), "value": col(column)})
        return when(col(f"has_{level}"), entry)

    rates = [
        entry_if_present(level, name, name)
        for name, (level, _) in INDICATOR_GROWTH.items()
    ]
    levels = [
        entry_if_present(level, label, level) for label, level in INDICATORS.items()
    ]
    # Avoid lambda functions: they disable whole-stage codegen, and this step emits the job's most rows.
    entries = concat(array(*rates, *levels), map_entries("other_values"))
    exploded = processed.filter("has_cpi").select(
        "*", posexplode(entries).alias("place", "cell")
    )
    return exploded.filter(isnotnull("cell")).select(
        "area_id",
        "month_start",
        when(col("place") < len(rates), "growth")
        .otherwise("level")
        .alias("column_kind"),
        col("cell.key").alias("column_name"),
        col("cell.value").alias("cell_value"),
    )


def unpivot_models(
    current_runs: DataFrame, models: Sequence[str] = MODEL_NAMES
) -> DataFrame:
    """Unpivot the forecasts and bounds of ``models`` from a wide table with one run per area."""
    columns = ["area_id", "model_name", "month_start", *forecasts.FORECAST_COLUMNS]
    return forecasts.to_long(current_runs, models).select(*columns)


def forecast_chart(
    history: DataFrame,
    current_runs: DataFrame,
    models: Sequence[str] = MODEL_NAMES,
    context_months: int = CONTEXT_MONTHS,
) -> DataFrame:
    """Build the recent ``history``, ``anchor`` and ``forecast`` rows for each area and model.

    The anchor repeats the last history row. ``current_runs`` is a wide table with one run per area.
    Only areas present in both tables are included.
    """
    is_last = col("recency") == 1
    row_kinds = when(is_last, lit(["history", "anchor"])).otherwise(lit(["history"]))
    runs_with_history = current_runs.join(
        history.select("area_id").distinct(), "area_id", "left_semi"
    )
    history_points = (
        last_rows(history, AREA_MONTHS, context_months)
        .join(current_runs, "area_id", "left_semi")
        .withColumn("model_name", explode(lit(list(models))))
        .select(
            "area_id",
            "model_name",
            explode(row_kinds).alias("row_kind"),
            "month_start",
            finite_or_null("inflation").alias("point_value"),
        )
    )
    forecast_points = (
        unpivot_models(runs_with_history, models)
        .withColumnRenamed("forecast", "point_value")
        .withColumn("row_kind", lit("forecast"))
    )
    return history_points.unionByName(forecast_points, allowMissingColumns=True)


def build_forecast_paths(issued: DataFrame, rates: DataFrame) -> DataFrame:
    """Build the forecast path for each run and model, with the last preceding actual as point 0."""
    points = runs.unpivot_forecasts(issued).select(
        *_PATH_PANEL.keys,
        row_number().over(_PATH_PANEL.in_order()).alias("point_no"),
        lit("forecast").alias("row_kind"),
        "month_start",
        col("forecast").alias("point_value"),
    )
    path_starts = points.filter(col("point_no") == 1).select(
        *_PATH_PANEL.keys, "month_start"
    )
    anchors = path_starts.join(
        _join_previous_actual(path_starts, rates), ["area_id", "month_start"]
    ).select(
        *_PATH_PANEL.keys,
        lit(0).alias("point_no"),
        lit("actual").alias("row_kind"),
        "anchor.month_start",
        col("anchor.actual").alias("point_value"),
    )
    return points.unionByName(anchors)


def _join_previous_actual(path_starts: DataFrame, rates: DataFrame) -> DataFrame:
    """As-of join each start month to the latest earlier actual, using a single window.

    Start months sort just before an actual of the same month, which excludes exact matches.
    """
    start_months = path_starts.select("area_id", "month_start").distinct()
    actuals = runs.select_actuals(rates).withColumn(
        "anchor", struct("month_start", "actual")
    )
    as_of_window = (
        Window.partitionBy("area_id")
        .orderBy("month_start", asc_nulls_first("actual"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        start_months.unionByName(actuals, allowMissingColumns=True)
        .withColumn("anchor", last("anchor", ignorenulls=True).over(as_of_window))
        .filter(col("actual").isNull() & col("anchor").isNotNull())
        .select("area_id", "month_start", "anchor")
    )


def build_band_polygons(
    current_runs: DataFrame, models: Sequence[str] = MODEL_NAMES
) -> DataFrame:
    """Build each band's polygon vertices: upper bounds in time order, then lower bounds reversed."""
    intervals = unpivot_models(current_runs, models).dropna(
        subset=["lower_bound", "upper_bound"]
    )
    bands = number_rows(intervals, _BAND_PANEL)
    vertex_numbers = {
        "upper": col("row_no"),
        "lower": col("n_rows") * 2 + 1 - col("row_no"),
    }
    vertices = (
        {
            "vertex_no": vertex_no.cast("int"),
            "edge_name": lit(edge),
            "month_start": col("month_start"),
            "bound_value": col(f"{edge}_bound"),
        }
        for edge, vertex_no in vertex_numbers.items()
    )
    return bands.select(*_BAND_PANEL.keys, arrays.explode_rows(vertices))
