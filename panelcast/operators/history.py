"""Model input format: one row per series, with its periods collected into arrays.

``history`` holds one struct per usable period, in time order and with missing periods omitted.
``future`` holds one struct per period to forecast. A panel has one row per series and period, so
the calendar bounds the size of both arrays. This layout makes fold splitting an array slice and
the join between models and series one-to-one.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    explode,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from panelcast.functions import arrays
from panelcast.operators.skew import get_parallelism
from panelcast.spec import HORIZON, INFLATION, MIN_ROWS_TO_MODEL, FeatureSpec, Panel

# Modes for future regressors: use the actual values, or carry the last values forward.
ACTUAL = "actual"
CARRY = "carry"


def collect_history(
    df: DataFrame, panel: Panel, value_cols: Sequence[str], min_rows: int = 1
) -> DataFrame:
    """Collect ``value_cols`` into a ``history`` array per series with at least ``min_rows`` rows."""
    periods = sort_array(collect_list(struct(panel.time, *value_cols)))
    collected = df.groupBy(*panel.keys).agg(periods.alias("history"))
    return collected.filter(size("history") >= min_rows)


def collect_measures(features: DataFrame, spec: FeatureSpec = INFLATION) -> DataFrame:
    """Collect the target and regressors of each series that is long enough to model."""
    return collect_history(features, spec.panel, spec.measures, MIN_ROWS_TO_MODEL)


def collect_features(
    features: DataFrame,
    spec: FeatureSpec = INFLATION,
    min_rows: int = MIN_ROWS_TO_MODEL,
) -> DataFrame:
    """Collect the same columns as :func:`collect_measures`, plus the tree model inputs."""
    return collect_history(
        features, spec.panel, [*spec.measures, *spec.inputs], min_rows
    )


def collect_for_fitting(
    features: DataFrame, spec: FeatureSpec = INFLATION
) -> DataFrame:
    """Run :func:`collect_features` and distribute the series across all cores in one shuffle."""
    hashed = features.withColumn("_turn", xxhash64(*spec.panel.keys))
    repartitioned = hashed.repartition(get_parallelism(features.sparkSession), "_turn")
    hashed_panel = replace(spec.panel, keys=("_turn", *spec.panel.keys))
    return collect_features(repartitioned, replace(spec, panel=hashed_panel)).drop(
        "_turn"
    )


def values(name: str, periods_col: str = "history") -> Column:
    """Extract one field from every period as an array."""
    return col(periods_col)[name]


def select_fields(names: Sequence[str]) -> Column:
    """Return the ``history`` array with only the given struct fields."""
    return arrays_zip(*[values(name).alias(name) for name in names])


def to_field_arrays(names: Sequence[str], periods_col: str = "history") -> Column:
    """Extract numeric fields from every period as a nested array, one inner array per field."""
    return array(*[values(name, periods_col) for name in names]).cast(
        "array<array<double>>"
    )


def _future_period_fields(
    spec: FeatureSpec, steps_ahead: Column, regressors: Column
) -> dict[str, Column]:
    origin = arrays.last(col("history"))[spec.panel.time]
    return {
        "months_ahead": steps_ahead,
        spec.panel.time: spec.panel.step.shift(origin, steps_ahead),
        **{name: regressors[name] for name in spec.regressors},
    }


def with_horizon(
    series: DataFrame, spec: FeatureSpec = INFLATION, horizon: int = HORIZON
) -> DataFrame:
    """Add the next ``horizon`` periods as ``future``, carrying the last regressor values forward."""
    origin = arrays.last(col("history"))
    steps = sequence(lit(1), lit(horizon), lit(1))
    future = transform(
        steps, lambda step: arrays.record(_future_period_fields(spec, step, origin))
    )
    return series.withColumn("future", future)


def with_holdout_horizon(
    series: DataFrame, modes: Sequence[str], spec: FeatureSpec = INFLATION
) -> DataFrame:
    """Convert ``holdout`` to a ``future`` array, with one row per ``regressor_mode`` in ``modes``.

    Future periods follow the history without gaps and are matched to holdout rows by position. The
    holdout target and its original time are passed through as ``actual`` and ``actual_at``, which
    models never read.
    """
    if unknown := set(modes) - {ACTUAL, CARRY}:
        raise ValueError(f"Unknown regressor modes: {sorted(unknown)}")

    def build_period(row: Column, index: Column) -> Column:
        is_carry_mode = col("regressor_mode") == CARRY
        regressors = when(is_carry_mode, arrays.last(col("history"))).otherwise(row)
        actual_fields = {"actual": row[spec.target], "actual_at": row[spec.panel.time]}
        return arrays.record(
            {**_future_period_fields(spec, index + 1, regressors), **actual_fields}
        )

    return (
        series.withColumn("regressor_mode", explode(lit(list(modes))))
        .withColumn("future", transform("holdout", build_period))
        .drop("holdout")
    )


def explode_periods(
    series: DataFrame, periods_col: str, aligned_cols: Sequence[str] = ()
) -> DataFrame:
    """Explode ``periods_col`` zipped with the ``aligned_cols`` arrays, and flatten its fields."""
    other_cols = [
        name for name in series.columns if name not in (periods_col, *aligned_cols)
    ]
    exploded = series.select(
        *other_cols, inline(arrays_zip(periods_col, *aligned_cols))
    )
    return exploded.select(*other_cols, f"{periods_col}.*", *aligned_cols)
