"""Regression with seasonal ARIMA errors, one model per packed series.

Each model is stored in the struct column ``sarima``: ``diff_order``, the four AR and MA coefficient
arrays, ``intercept``, a struct of regression ``weights`` (null for unused regressors), and the
innovation variance ``sigma2``. The regression, differencing order selection and prediction
intervals are Spark expressions; only the recursions and their optimisation run in NumPy.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_repeat,
    coalesce,
    col,
    concat,
    forall,
    lit,
    nullif,
    size,
    sqrt,
    struct,
    transform,
    when,
)

from panelcast.functions import arrays
from panelcast.functions.numeric import all_of, finite_or_null, is_finite, sum_of
from panelcast.functions.statistics import least_squares, normal_quantile
from panelcast.kernels.arima import Arima
from panelcast.kernels.arima_fit import MAX_LENGTHS, Attempt, Order, Sample, estimate
from panelcast.kernels.arima_search import NO_TERMS, Tried, best_order, stepwise_search
from panelcast.operators import forecasts, history
from panelcast.operators.stationarity import choose_differencing
from panelcast.operators.tasks import map_series, map_series_batched
from panelcast.spec import ALPHA, INFLATION, FeatureSpec

TERMS = ("ar", "ma", "seasonal_ar", "seasonal_ma")
MODEL_FIELDS = ("diff_order", *TERMS, "intercept", "weights", "sigma2")

_CANDIDATES_TYPE = """array<struct<
    ar_order: int, ma_order: int, seasonal_ar_order: int, seasonal_ma_order: int,
    has_intercept: boolean, aic: double, failure: string, is_chosen: boolean>>"""
_FORECAST_SCHEMA = "path array<double>, variance_factor array<double>"
# Fits in a batch iterate together until the slowest converges, and an iteration over a few fits
# costs nearly as much as one over dozens. Larger batches amortize those final iterations.
_SERIES_PER_BATCH = 1024

# The AR and MA orders, the coefficients, and extra output columns.
_FitResult = tuple[Sequence[int], np.ndarray, dict]


def seasonal_regression(series: DataFrame, spec: FeatureSpec = INFLATION) -> DataFrame:
    """Add ``regression``, a least squares fit on the seasonally differenced target and regressors.

    This is the simplest model of the family, used to initialize estimation and as its fallback.
    """
    season = spec.panel.step.season
    seasonal_diffs = transform(
        history.to_field_arrays(spec.measures), lambda x: arrays.differences(x, season)
    )
    regression = arrays.let(
        seasonal_diffs,
        lambda diffs: least_squares(diffs[0], arrays.drop_first(diffs, 1)),
    )
    return series.withColumn("regression", regression)


def make_order_template(orders: Sequence[int], diff_order: int = 0) -> Column:
    """Build a template for :func:`fit` with the given order for each of the four ``TERMS``."""
    if any(not 0 <= n <= limit for n, limit in zip(orders, MAX_LENGTHS, strict=True)):
        raise ValueError(
            f"A model can have at most {MAX_LENGTHS} terms, not {tuple(orders)}"
        )
    zeros = {
        name: array_repeat(lit(0.0), n) for name, n in zip(TERMS, orders, strict=True)
    }
    trend_fields = {
        "diff_order": lit(diff_order),
        "has_intercept": lit(diff_order == 0),
    }
    return arrays.record({**zeros, **trend_fields})


def template_from_model(model: Column) -> Column:
    """Build a template that warm-starts :func:`fit` from a model's order and coefficients."""
    fields = {name: model[name] for name in (*TERMS, "diff_order")}
    return arrays.record({**fields, "has_intercept": model["intercept"] != 0})


def fit(
    series: DataFrame,
    template: Column,
    spec: FeatureSpec = INFLATION,
    *,
    ahead: bool = False,
) -> DataFrame:
    """Fit a ``sarima`` model of the template's order; ``is_fallback`` flags failed fits.

    With ``ahead``, also forecast in the same pass, replacing ``history`` with the columns that
    :func:`forecast_rows` needs.
    """

    def fit_templates(
        samples: list[Sample], templates: list[dict]
    ) -> Iterator[_FitResult]:
        attempts = list(map(_build_attempt, samples, templates))
        for (sample, order, _), result in zip(
            attempts, estimate(attempts), strict=True
        ):
            coefficients = sample.start if result.failure else result.coefficients
            yield order.lengths, coefficients, {"is_fallback": bool(result.failure)}

    arguments = {
        "samples": _sample_args(template["diff_order"], spec),
        "templates": template,
    }
    return _estimate(
        series, fit_templates, arguments, "is_fallback boolean", spec, ahead
    )


def search_orders(
    series: DataFrame, spec: FeatureSpec = INFLATION, *, ahead: bool = False
) -> DataFrame:
    """Select and fit each series' order; adds ``sarima`` and the evaluated ``candidates``.

    If every candidate fails, the series falls back to its seasonal regression, with no AR or MA
    terms. See :func:`fit` for ``ahead``.
    """

    def select_orders(samples: list[Sample]) -> Iterator[_FitResult]:
        for results in stepwise_search(samples):
            best = best_order(results)
            orders = NO_TERMS if results[best].failure else best.lengths
            yield orders, results[best].coefficients, {
                "candidates": list(_iter_candidate_rows(results, best))
            }

    slopes = [col("regression.slopes")[i] for i in range(len(spec.regressors))]
    differencing = choose_differencing(
        _net_of_regressors(slopes, spec), spec.panel.step.season
    )
    arguments = {"samples": _sample_args(differencing["diff_order"], spec)}
    return _estimate(
        series, select_orders, arguments, f"candidates {_CANDIDATES_TYPE}", spec, ahead
    )


def get_fallback_series(
    search_results: DataFrame, spec: FeatureSpec = INFLATION
) -> DataFrame:
    """Return the series where every :func:`search_orders` fit failed, with the first ``failure``."""
    failed = search_results.filter(~array_contains("candidates.is_chosen", True))
    return failed.select(
        *spec.panel.keys, col("candidates")[0]["failure"].alias("failure")
    )


def join_models(
    series: DataFrame, models: DataFrame, spec: FeatureSpec = INFLATION
) -> DataFrame:
    """Join stored models to their series and filter each history to its usable periods.

    A period is usable if its target and every regressor the model uses are finite. Malformed models
    are dropped, as are series that would be empty after differencing.
    """
    weights = [coalesce(col("weights")[name], lit(0.0)) for name in spec.regressors]
    params = concat(*TERMS, array("intercept", "sigma2", *weights))
    is_valid = forall(params, lambda x: finite_or_null(x).isNotNull()) & (
        col("diff_order") >= 0
    )
    valid_models = models.filter(is_valid).select(
        *spec.panel.keys, struct(*MODEL_FIELDS).alias("sarima")
    )

    def is_usable(period: Column) -> Column:
        pairs = zip(_weights(spec), spec.regressors, strict=True)
        has_regressors = all_of(
            weight.isNull() | is_finite(period[name]) for weight, name in pairs
        )
        return is_finite(period[spec.target]) & has_regressors

    return (
        series.join(valid_models, list(spec.panel.keys))
        .withColumn("history", F.filter("history", is_usable))
        .filter(n_differenced(spec) > 0)
    )


def to_table(series: DataFrame, spec: FeatureSpec = INFLATION) -> DataFrame:
    """Flatten the fitted models into the schema that :func:`join_models` expects."""
    return series.select(*spec.panel.keys, "sarima.*")


def n_differenced(spec: FeatureSpec = INFLATION) -> Column:
    """Return the number of observations left in the history after differencing."""
    return (
        size("history").cast("bigint")
        - spec.panel.step.season
        - col("sarima.diff_order")
    )


def residuals(series: DataFrame, spec: FeatureSpec = INFLATION) -> DataFrame:
    """Return each differenced period's one-step ``fitted`` value and residual (``shock``)."""

    def compute_residuals(model: dict, net: np.ndarray) -> dict:
        return {"shock": Arima(**model).shocks(net)}

    periods = history.select_fields([spec.panel.time, spec.target])
    n_dropped = col("sarima.diff_order") + spec.panel.step.season
    with_residuals = map_series(
        series.withColumn("periods", arrays.drop_first(periods, n_dropped)),
        compute_residuals,
        _forecast_args(spec),
        returns="shock array<double>",
        drop=["history", "sarima"],
    )
    rows = history.explode_periods(with_residuals, "periods", ["shock"])
    return rows.withColumn("fitted", col(spec.target) - col("shock"))


def likelihood(series: DataFrame, spec: FeatureSpec = INFLATION) -> DataFrame:
    """Compute each model's exact ``log_likelihood`` and ``aic``; null if it is not stationary."""

    def compute_log_likelihood(model: dict, net: np.ndarray, sigma2: float) -> dict:
        return {"log_likelihood": Arima(**model).log_likelihood(net, sigma2)}

    model = col("sarima")
    extra_params = array(
        model["sigma2"], nullif(model["intercept"], lit(0.0)), *_weights(spec)
    )
    n_params = size(
        concat(*[model[name] for name in TERMS], array_compact(extra_params))
    )
    scored = map_series(
        series.withColumns({"n_obs": n_differenced(spec), "n_params": n_params}),
        compute_log_likelihood,
        {**_forecast_args(spec), "sigma2": model["sigma2"]},
        returns="log_likelihood double",
        drop=["history", "sarima"],
    )
    return scored.withColumn("aic", (col("n_params") - col("log_likelihood")) * 2)


def forecast(
    series: DataFrame, spec: FeatureSpec = INFLATION, alpha: float = ALPHA
) -> DataFrame:
    """Return one row per ``future`` period, with its forecast and ``1 - alpha`` interval."""
    with_forecasts = map_series(
        series,
        lambda model, net, horizon: _forecast_path(Arima(**model), net, horizon),
        {**_forecast_args(spec), "horizon": size("future")},
        returns=_FORECAST_SCHEMA,
        drop=["history", "candidates"],
    )
    return forecast_rows(with_forecasts, spec, alpha).drop("error_std")


def forecast_rows(
    series: DataFrame, spec: FeatureSpec = INFLATION, alpha: float = ALPHA
) -> DataFrame:
    """Explode series fitted with ``ahead=True`` into the rows that :func:`forecast` returns.

    The output also includes ``error_std``, the forecast's standard error.
    """
    effects = transform(
        "future", lambda period: _regressor_effect(period, _weights(spec), spec)
    )
    sigma = sqrt(when(col("sarima.sigma2") >= 0, col("sarima.sigma2")))
    with_effects = series.withColumns({"effect": effects, "sigma": sigma})
    array_cols = ["path", "effect", "variance_factor"]
    periods = history.explode_periods(
        with_effects.drop("sarima", "candidates", "is_fallback"), "future", array_cols
    )
    point_forecasts = periods.withColumns(
        {
            "forecast": col("path") + col("effect"),
            "error_std": col("sigma") * sqrt("variance_factor"),
        }
    )
    half_width = col("error_std") * normal_quantile(1 - alpha / 2)
    return forecasts.add_interval(point_forecasts, half_width).drop(
        "sigma", *array_cols, *spec.regressors
    )


def _estimate(
    series: DataFrame,
    solver: Callable[..., Iterator[_FitResult]],
    arguments: dict[str, Column],
    extra_schema: str,
    spec: FeatureSpec,
    ahead: bool,
) -> DataFrame:
    def fit_batch(
        samples: list[dict], horizons: Sequence = (), **solver_kwargs: list
    ) -> Iterator[dict]:
        batch = [Sample(**sample) for sample in samples]
        for i, (orders, coefficients, extra_fields) in enumerate(
            solver(batch, **solver_kwargs)
        ):
            arima, weights, sigma2 = batch[i].model(orders, coefficients)
            weights_by_regressor = dict(zip(spec.regressors, weights, strict=True))
            if ahead:
                extra_fields |= _forecast_path(
                    arima, batch[i].net(coefficients), horizons[i]
                )
            yield {
                "sarima": {
                    **vars(arima),
                    "weights": weights_by_regressor,
                    "sigma2": sigma2,
                },
                **extra_fields,
            }

    output_fields = [f"sarima {_model_type(spec)}", extra_schema]
    drop_cols = ["regression", "sarima", "is_fallback", "candidates"]
    if ahead:
        arguments = {**arguments, "horizons": size("future")}
        output_fields.append(_FORECAST_SCHEMA)
        drop_cols.append("history")
    with_regression = seasonal_regression(series, spec)
    return map_series_batched(
        with_regression,
        fit_batch,
        arguments,
        ", ".join(output_fields),
        drop_cols,
        _SERIES_PER_BATCH,
    )


def _forecast_path(arima: Arima, net: np.ndarray, horizon: int) -> dict:
    path, variance_factor = arima.forecast(net, horizon)
    return {"path": path, "variance_factor": variance_factor}


def _weights(spec: FeatureSpec) -> list[Column]:
    return [col("sarima.weights")[name] for name in spec.regressors]


def _regressor_effect(
    period: Column, weights: Sequence[Column], spec: FeatureSpec
) -> Column:
    pairs = zip(weights, spec.regressors, strict=True)
    return sum_of(coalesce(weight * period[name], lit(0.0)) for weight, name in pairs)


def _net_of_regressors(weights: Sequence[Column], spec: FeatureSpec) -> Column:
    return transform(
        "history", lambda row: row[spec.target] - _regressor_effect(row, weights, spec)
    )


def _forecast_args(spec: FeatureSpec) -> dict[str, Column]:
    fields = {name: col("sarima")[name] for name in ("diff_order", *TERMS, "intercept")}
    return {
        "model": arrays.record({"season": lit(spec.panel.step.season), **fields}),
        "net": _net_of_regressors(_weights(spec), spec),
    }


def _sample_args(diff_order: Column, spec: FeatureSpec) -> Column:
    """Build a struct of the constructor arguments for :class:`Sample`."""
    return arrays.record(
        {
            "season": lit(spec.panel.step.season),
            "diff_order": diff_order,
            "target": history.values(spec.target),
            "regressors": history.to_field_arrays(spec.regressors),
            "regression": col("regression"),
        }
    )


def _model_type(spec: FeatureSpec) -> str:
    terms = ", ".join(f"{name}: array<double>" for name in TERMS)
    # Parquet cannot store a struct without fields.
    weights = ", ".join(f"`{name}`: double" for name in spec.regressors or ["unused"])
    return f"""struct<
        diff_order: int, {terms}, intercept: double, weights: struct<{weights}>, sigma2: double>"""


def _build_attempt(sample: Sample, template: dict) -> Attempt:
    terms = [template[name] for name in TERMS]
    order = Order(tuple(map(len, terms)), template["has_intercept"])
    return Attempt(sample, order, sample.start_at(terms))


def _iter_candidate_rows(results: Tried, best: Order) -> Iterator[tuple]:
    for candidate, result in results.items():
        aic, is_chosen = (
            (None, False) if result.failure else (result.aic, candidate == best)
        )
        yield (
            *candidate.lengths,
            candidate.has_intercept,
            aic,
            result.failure,
            is_chosen,
        )
