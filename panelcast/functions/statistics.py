"""Test statistics and least squares as column expressions."""

from collections.abc import Sequence
from functools import reduce
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_min,
    array_repeat,
    concat,
    exp,
    floor,
    greatest,
    lit,
    sequence,
    size,
    transform,
    try_divide,
    when,
    zip_with,
)

from panelcast.functions import arrays
from panelcast.functions.arrays import let, record

# Hart's (1968) rational approximation of the normal tail; coefficients in ascending degree.
_TAIL_NUMERATOR = (
    220.206867912376,
    221.213596169931,
    112.079291497871,
    33.912866078383,
    6.37396220353165,
    0.700383064443688,
    0.0352624965998911,
)
_TAIL_DENOMINATOR = (
    440.413735824752,
    793.826512519948,
    637.333633378831,
    296.564248779674,
    86.7807322029461,
    16.064177579207,
    1.75566716318264,
    0.0883883476483184,
)

# MacKinnon's (1994) p-value surface for a Dickey-Fuller regression with a constant: the valid range
# of the statistic, the cutoff between the two polynomials, and their coefficients.
_TAU_MIN = -18.83
_TAU_SWITCH = -1.61
_TAU_MAX = 2.74
_TAU_SMALL_P = (2.1659, 1.4412, 0.038269)
_TAU_LARGE_P = (1.7339, 0.93202, -0.12745, -0.010368)

# A predictor is collinear if earlier predictors explain all but this fraction of its variance.
_COLLINEARITY_TOLERANCE = 1e-12
# Relative differences below this tolerance are treated as floating-point rounding error.
_ROUNDING_TOLERANCE = 1e-11


def _evaluate_polynomial(x: Column, coefficients: Sequence[float]) -> Column:
    *lower_coefs, leading_coef = coefficients
    return reduce(
        lambda acc, coef: acc * x + coef, reversed(lower_coefs), lit(leading_coef)
    )


def normal_cdf(x: Column) -> Column:
    """Compute the standard normal CDF, with an absolute error within 1e-14."""
    abs_x = F.abs(x)
    ratio = _evaluate_polynomial(abs_x, _TAIL_NUMERATOR) / _evaluate_polynomial(
        abs_x, _TAIL_DENOMINATOR
    )
    tail = exp(abs_x * abs_x * -0.5) * ratio
    return when(x > 0, 1 - tail).otherwise(tail)


def normal_quantile(probability: float) -> float:
    """Return the standard normal quantile, rounded to the nine decimals published intervals use."""
    return round(NormalDist().inv_cdf(probability), 9)


def unit_root_p_value(tau: Column) -> Column:
    """Compute the p-value of a Dickey-Fuller t-statistic from a regression with a constant."""
    z_small_p = _evaluate_polynomial(tau, _TAU_SMALL_P)
    z_large_p = _evaluate_polynomial(tau, _TAU_LARGE_P)
    p_value = let(when(tau <= _TAU_SWITCH, z_small_p).otherwise(z_large_p), normal_cdf)
    return when(tau < _TAU_MIN, 0.0).when(tau > _TAU_MAX, 1.0).otherwise(p_value)


def kpss_statistic(values: Column) -> Column:
    """Compute the KPSS level-stationarity statistic of an array; null if it has zero variance."""

    def compute_statistic(residuals: Column) -> Column:
        variance = let(
            _long_run_variance(residuals), lambda value: when(value >= 1e-18, value)
        )
        return _squared_running_sums(residuals) / (F.pow(size(residuals), 2) * variance)

    return let(arrays.centred(values), compute_statistic)


def _squared_running_sums(residuals: Column) -> Column:
    def accumulate(acc: Column, residual: Column) -> Column:
        cumsum = acc["level"] + residual
        return record({"level": cumsum, "squares": acc["squares"] + cumsum * cumsum})

    initial = record({"level": lit(0.0), "squares": lit(0.0)})
    return aggregate(residuals, initial, accumulate)["squares"]


def _long_run_variance(residuals: Column) -> Column:
    """Sum the Bartlett-weighted autocovariances up to Schwert's short lag length."""
    n_obs = size(residuals)
    max_lag = floor(F.pow(n_obs / 100, 0.25) * 4).cast("int")

    def sum_weighted_products(lag: Column) -> Column:
        products = transform(
            arrays.drop_first(residuals, lag), lambda x, i: x * residuals[i]
        )
        weight = when(lag == 0, 1.0).otherwise((1 - lag / (max_lag + 1)) * 2)
        return weight * arrays.array_sum(products)

    terms = transform(sequence(lit(0), max_lag), sum_weighted_products)
    return try_divide(arrays.array_sum(terms), n_obs)


def least_squares(response: Column, predictors: Column) -> Column:
    """Fit an OLS regression of a response array on an intercept and an array of predictor arrays.

    Returns a struct of ``intercept``, ``slopes`` and ``sigma2``, the mean squared residual. A
    constant or all-null predictor gets a null slope. A predictor that is collinear with the
    intercept and earlier predictors gets a slope of 0.
    """
    return let(response, lambda y: let(predictors, lambda xs: _regress(y, xs)))


def _regress(response: Column, predictors: Column) -> Column:
    n_predictors = size(predictors)
    zeros = array_repeat(lit(0.0), size(response))
    masked_predictors = transform(
        predictors, lambda x: when(_has_variance(x), x).otherwise(zeros)
    )
    variables = transform(concat(masked_predictors, array(response)), arrays.centred)
    products = let(variables, _cross_products)

    def extract_estimates(solved: Column) -> Column:
        slopes = transform(
            predictors,
            lambda x, i: when(arrays.has_distinct_values(x), solved[i][n_predictors]),
        )
        effects = array_compact(
            zip_with(slopes, predictors, lambda b, x: b * arrays.mean(x))
        )
        rss = greatest(solved[n_predictors][n_predictors], lit(0.0))
        return record(
            {
                "intercept": arrays.mean(response) - arrays.array_sum(effects),
                "slopes": slopes,
                "sigma2": try_divide(rss, size(response)),
            }
        )

    return let(let(products, _gauss_jordan_eliminate), extract_estimates)


def _has_variance(values: Column) -> Column:
    """Check whether the values vary beyond rounding error, which alone would give a huge slope."""
    max_value = array_max(values)
    return max_value - array_min(values) > F.abs(max_value) * _ROUNDING_TOLERANCE


def _cross_products(variables: Column) -> Column:
    """Build the Gram matrix by computing its upper triangle and mirroring it."""

    def compute_upper_row(left: Column, i: Column) -> Column:
        return transform(
            arrays.drop_first(variables, i), lambda right: arrays.dot(left, right)
        )

    def symmetrize(upper: Column) -> Column:
        def build_row(upper_row: Column, i: Column) -> Column:
            return concat(
                transform(arrays.head(upper, i), lambda row, j: row[i - j]), upper_row
            )

        return transform(upper, build_row)

    return let(transform(variables, compute_upper_row), symmetrize)


def _gauss_jordan_eliminate(products: Column) -> Column:
    """Run Gauss-Jordan elimination on all but the last column, which then holds the solution."""

    def pivot_on(matrix: Column, k: Column) -> Column:
        pivot = matrix[k][k]
        inverse = when(
            pivot > products[k][k] * _COLLINEARITY_TOLERANCE, 1 / pivot
        ).otherwise(0.0)

        def reduce_row(row: Column, i: Column) -> Column:
            def reduce_entry(entry: Column, pivot_row_entry: Column) -> Column:
                return when(i == k, entry * inverse).otherwise(
                    entry - row[k] * inverse * pivot_row_entry
                )

            return zip_with(row, matrix[k], reduce_entry)

        return transform(matrix, reduce_row)

    pivot_indices = transform(arrays.drop_first(products, 1), lambda _, i: i)
    return aggregate(pivot_indices, products.cast("array<array<double>>"), pivot_on)
