"""A four-panel dashboard page built entirely from saved tables."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, count, explode, lit, row_number

from panelcast.functions import arrays
from panelcast.functions.numeric import finite_or_null, finite_columns
from panelcast.operators import metrics, runs, views
from panelcast.plans.run import Output, Run
from panelcast.sources.formats import CSV
from panelcast.sources.results import Results
from panelcast.spec import AREA_MONTHS, INFLATION, MODEL_NAMES, Panel

DEFAULT_INDICATOR = "policy_rate"
DEFAULT_MODEL = "sarima"

_LINE_PANEL = Panel(keys=("area_id", "row_kind"))


def save_results(run: Run, rates: DataFrame, issued: DataFrame) -> None:
    """Write ``history``, each area's latest run as ``forecasts``, and ``metrics`` for all runs."""
    run.stage(
        history=rates,
        forecasts=runs.newest_runs(issued),
        metrics=Output(runs.compute_metrics(issued, rates), CSV),
    )


def build_page(
    run: Run,
    results: Results,
    indicator: str = DEFAULT_INDICATOR,
    model: str = DEFAULT_MODEL,
) -> DataFrame:
    """Build the data points for each area's panels, numbered per series in month order.

    - ``history``: monthly inflation.
    - ``indicator``: the selected regressor, if the area has any values for it.
    - ``metrics``: each metric for both models, with ``is_best``.
    - ``forecast``: recent history followed by the selected model's forecast and prediction interval.

    Non-finite values become null, and nulls are kept as gaps. Areas without the indicator are
    reported in ``unavailable_indicator``. A missing table leaves only its own panel empty, and is
    reported in ``missing_tables``.
    """
    for choice, allowed in (indicator, INFLATION.regressors), (model, MODEL_NAMES):
        if choice not in allowed:
            raise ValueError(f"Choose one of {', '.join(allowed)}, not {choice}")
    history = results.history.withColumns(finite_columns(["inflation", indicator]))
    counts = history.groupBy("area_id").agg(count(indicator).alias("n_values"))
    unavailable = counts.filter("n_values = 0").select(
        "area_id", lit(indicator).alias("indicator")
    )
    missing_tables = explode(lit(list(results.missing)).cast("array<string>")).alias(
        "table_name"
    )
    run.stage(
        unavailable_indicator=unavailable,
        missing_tables=run.spark.range(1).select(missing_tables),
    )
    panels = (
        _build_monthly_panels(history, indicator),
        _build_forecast_panel(history, results.forecasts, model),
        _build_metrics_panel(results.metrics),
    )
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), panels)


def _build_monthly_panels(history: DataFrame, indicator: str) -> DataFrame:
    """Build the history and indicator panels in a single window pass."""
    numbered = history.withColumns(
        {
            "month_no": row_number().over(AREA_MONTHS.in_order()),
            "has_indicator": count(indicator).over(AREA_MONTHS.whole()) > 0,
        }
    )
    points = (
        {
            "panel_name": lit(panel),
            "series_name": lit(name),
            "point_no": col("month_no"),
            "month_start": col("month_start"),
            "point_value": col(name),
        }
        for panel, name in (("history", "inflation"), ("indicator", indicator))
    )
    panels = numbered.select("area_id", "has_indicator", arrays.explode_rows(points))
    return panels.filter("has_indicator OR panel_name = 'history'").drop(
        "has_indicator"
    )


def _build_forecast_panel(
    history: DataFrame, current_runs: DataFrame, model: str
) -> DataFrame:
    return views.forecast_chart(history, current_runs, [model]).select(
        "area_id",
        lit("forecast").alias("panel_name"),
        concat_ws("_", "model_name", "row_kind").alias("series_name"),
        row_number().over(_LINE_PANEL.in_order()).alias("point_no"),
        "month_start",
        *[
            finite_or_null(name).alias(name)
            for name in ("point_value", "lower_bound", "upper_bound")
        ],
    )


def _build_metrics_panel(scores: DataFrame) -> DataFrame:
    return metrics.flag_best_models(scores, ["area_id"]).select(
        "area_id",
        lit("metrics").alias("panel_name"),
        concat_ws("_", "model_name", "metric_name").alias("series_name"),
        lit(1).alias("point_no"),
        finite_or_null("metric_value").alias("point_value"),
        "is_best",
    )
