"""Boosted regression trees on packed series, with one model per series or one shared model.

Each model is held in the struct column ``trees``, whose arrays have one element per node. It is
stored as a table with one row per node, with features referenced by name.
"""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    col,
    collect_list,
    element_at,
    get,
    greatest,
    inline,
    lit,
    transform,
    when,
)

from panelcast.functions import arrays
from panelcast.functions.numeric import finite_or_null
from panelcast.kernels import boosting
from panelcast.kernels.boosting import Boosting
from panelcast.kernels.forest import (
    LEAF,
    Forest,
    forecast_recursively,
    make_rowwise_predictor,
)
from panelcast.operators import forecasts, history
from panelcast.operators.tasks import map_series, map_series_batched
from panelcast.spec import INFLATION, FeatureSpec

DEFAULT_BOOSTING = Boosting()

_NODE_FIELDS = ("tree_no", "node_no", "input_no", "threshold", "leaf_value")
_MODEL_TYPE = """struct<
    tree_no: array<int>, node_no: array<int>, input_no: array<int>,
    threshold: array<double>, leaf_value: array<double>>"""
_FORECAST_SCHEMA = "forecast array<double>, residual_std double"


def fit(
    series: DataFrame,
    spec: FeatureSpec = INFLATION,
    settings: Boosting = DEFAULT_BOOSTING,
) -> DataFrame:
    """Train a ``trees`` model on each series' history. Training is deterministic."""

    def train(inputs: list, labels: list) -> list[dict]:
        return [{"trees": nodes} for nodes in _train_models(inputs, labels, settings)]

    return map_series_batched(
        series, train, _training_set(spec), returns=f"trees {_MODEL_TYPE}"
    )


def fit_and_forecast(
    series: DataFrame,
    spec: FeatureSpec = INFLATION,
    settings: Boosting = DEFAULT_BOOSTING,
    *,
    points_only: bool = False,
) -> DataFrame:
    """Train as in :func:`fit` and forecast in the same pass.

    Replaces ``history`` with the columns that :func:`forecast_rows` needs. With ``points_only``,
    no interval is computed and the models are not returned from the training task.
    """

    def train_and_forecast(
        recent: list, known: list, inputs: list, labels: list
    ) -> Iterator[dict]:
        node_tables = _train_models(inputs, labels, settings)
        forests = [Forest.from_nodes(**table) for table in node_tables]
        for i, path in enumerate(
            forecast_recursively(make_rowwise_predictor(forests), spec, recent, known)
        ):
            if points_only:
                yield {"forecast": path}
            else:
                in_sample = _predict_in_sample(forests[i], inputs[i], labels[i])
                yield {"forecast": path, "trees": node_tables[i], **in_sample}

    arguments = {**_forecast_args(spec), **_training_set(spec)}
    output_schema = (
        _FORECAST_SCHEMA if points_only else f"{_FORECAST_SCHEMA}, trees {_MODEL_TYPE}"
    )
    return map_series_batched(
        series, train_and_forecast, arguments, output_schema, drop=["history"]
    )


def fitted_values(
    series: DataFrame,
    spec: FeatureSpec = INFLATION,
    settings: Boosting = DEFAULT_BOOSTING,
) -> DataFrame:
    """Train new models and return each period's target, ``fitted`` value and ``residual_std``."""

    def train_and_predict(inputs: list, labels: list) -> Iterator[dict]:
        forests = (
            Forest.from_nodes(**table)
            for table in _train_models(inputs, labels, settings)
        )
        return map(_predict_in_sample, forests, inputs, labels)

    fitted = map_series_batched(
        series.withColumn(
            "periods", history.select_fields([spec.panel.time, spec.target])
        ),
        train_and_predict,
        _training_set(spec),
        returns="fitted array<double>, residual_std double",
        drop=["history"],
    )
    return history.explode_periods(fitted, "periods", ["fitted"])


def from_table(nodes: DataFrame, spec: FeatureSpec = INFLATION) -> DataFrame:
    """Aggregate stored nodes into one row per model. Tree count and depth bound the row size."""
    position = col("place")
    node = {
        "tree_no": col("tree_no"),
        "node_no": col("node_no"),
        "input_no": when(position.isNull(), LEAF).otherwise(
            greatest(position - 1, lit(0))
        ),
        # A split on an unknown feature gets a null threshold, so every row goes to the right child.
        "threshold": when(position > 0, finite_or_null("threshold")),
        "leaf_value": finite_or_null("leaf_value"),
    }
    valid_node = when(col("node_no") > 0, arrays.record(node))
    model = arrays.record({name: col("nodes")[name] for name in _NODE_FIELDS})
    feature_position = array_position(lit(spec.inputs), col("feature")).cast("int")
    return (
        nodes.withColumn("place", feature_position)
        .groupBy(*spec.panel.keys)
        .agg(collect_list(valid_node).alias("nodes"))
        .select(*spec.panel.keys, model.alias("trees"))
    )


def to_table(series: DataFrame, spec: FeatureSpec = INFLATION) -> DataFrame:
    """Explode the fitted models into one row per node, as :func:`from_table` expects."""
    keys = spec.panel.keys
    nodes = series.select(*keys, "trees.*").select(
        *keys, inline(arrays_zip(*_NODE_FIELDS))
    )
    feature = get(lit(spec.inputs), col("input_no")).alias("feature")
    return nodes.select(*keys, "tree_no", "node_no", feature, "threshold", "leaf_value")


def join_models(
    series: DataFrame, nodes: DataFrame, spec: FeatureSpec = INFLATION
) -> DataFrame:
    """Join stored models to their series."""
    return series.join(from_table(nodes, spec), list(spec.panel.keys))


def predict(
    series: DataFrame, output_fields: Sequence[str], spec: FeatureSpec = INFLATION
) -> DataFrame:
    """Return one row per historical period, with its ``output_fields`` and ``prediction``."""

    def predict_series(nodes: dict, inputs: list) -> dict:
        return {
            "prediction": Forest.from_nodes(**nodes).predict(np.column_stack(inputs))
        }

    predicted = map_series(
        series.withColumn(
            "periods", history.select_fields([spec.panel.time, *output_fields])
        ),
        predict_series,
        {"nodes": col("trees"), "inputs": history.to_field_arrays(spec.inputs)},
        returns="prediction array<double>",
        drop=["history", "trees"],
    )
    return history.explode_periods(predicted, "periods", ["prediction"])


def residuals(series: DataFrame, spec: FeatureSpec = INFLATION) -> DataFrame:
    """Return one row per historical period, with its target, ``prediction`` and ``residual``."""
    predicted = predict(series, [spec.target], spec)
    return predicted.withColumn("residual", col(spec.target) - col("prediction"))


def forecast(
    series: DataFrame,
    spec: FeatureSpec = INFLATION,
    *,
    band: bool = True,
    shared: Forest | None = None,
) -> DataFrame:
    """Forecast one row per ``future`` period, feeding each prediction back into the features.

    Every series needs ``spec.memory`` periods of history and uses its own model, unless a
    ``shared`` one is given. With ``band``, a prediction interval is estimated from the model's
    residuals on the history. These are in-sample, so it is narrower than a true 95% interval.
    """

    def forecast_batch(
        recent: list, known: list, nodes: Sequence = (), **training_data: list
    ) -> Iterator[dict]:
        forests = [Forest.from_nodes(**table) for table in nodes]
        paths = forecast_recursively(
            make_rowwise_predictor(forests) if forests else shared.predict,
            spec,
            recent,
            known,
        )
        for i, path in enumerate(paths):
            result = {"forecast": path}
            if band:
                model = forests[i] if forests else shared
                result |= _predict_in_sample(
                    model, training_data["inputs"][i], training_data["labels"][i]
                )
            yield result

    arguments = {
        **_forecast_args(spec),
        **({"nodes": col("trees")} if shared is None else {}),
        **(_training_set(spec) if band else {}),
    }
    with_forecasts = map_series_batched(
        series, forecast_batch, arguments, _FORECAST_SCHEMA, ["history", "trees"]
    )
    return forecast_rows(with_forecasts, spec).drop("error_std")


def forecast_rows(series: DataFrame, spec: FeatureSpec = INFLATION) -> DataFrame:
    """Explode the output of :func:`fit_and_forecast` into the rows that :func:`forecast` returns.

    They also include ``error_std``, the population standard deviation of the training residuals.
    """
    point_forecasts = history.explode_periods(
        series.drop("trees"), "future", ["forecast"]
    ).drop(*spec.regressors)
    with_intervals = forecasts.add_residual_interval(point_forecasts, "residual_std")
    return with_intervals.withColumnRenamed("residual_std", "error_std")


def _train_models(inputs: list, labels: list, settings: Boosting) -> list[dict]:
    return list(boosting.fit([np.array(rows) for rows in inputs], labels, settings))


def _predict_in_sample(model: Forest, inputs: list, labels: np.ndarray) -> dict:
    fitted = model.predict(np.column_stack(inputs))
    # Scaling by a power of two is exact, and avoids overflow when squaring large residuals.
    _, exponent = np.frexp(np.abs(labels - fitted).max())
    residual_std = np.ldexp(np.std(np.ldexp(labels - fitted, -exponent)), exponent)
    return {"fitted": fitted, "residual_std": residual_std}


def _forecast_args(spec: FeatureSpec) -> dict[str, Column]:
    recent = F.slice(history.values(spec.target), -spec.memory, spec.memory)
    return {"recent": recent, "known": _known_inputs(spec)}


def _training_set(spec: FeatureSpec) -> dict[str, Column]:
    return {
        "inputs": history.to_field_arrays(spec.inputs),
        "labels": history.values(spec.target),
    }


def _known_inputs(spec: FeatureSpec) -> Column:
    """Return each future period's exogenous inputs: regressor lags and calendar features."""

    def build_inputs(period: Column, index: Column) -> Column:
        def get_lagged_value(name: str, lag: int) -> Column:
            future_row = get("future", index - lag)
            history_row = element_at("history", index - lag)
            return when(index >= lag, future_row[name]).otherwise(history_row[name])

        lags = [
            get_lagged_value(name, lag)
            for name in spec.regressors
            for lag in spec.regressor_lags
        ]
        return array(*lags, *spec.panel.step.cycle(period[spec.panel.time]))

    return transform("future", build_inputs)
