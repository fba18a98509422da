"""DuckDB reference SQL for the closed-form and stored seasonal models."""

from panelcast.queries.common_sql import months_after
from panelcast.queries.features_sql import (
    FINITE_RATES,
    MEASURES,
    MODELLED_FEATURES,
    REGRESSORS,
)

REGRESSOR_EFFECT = " + ".join(
    f"coalesce(weights.{name} * {name}, 0)" for name in REGRESSORS
)


def _multiply_polynomials(left: str, right: str) -> str:
    """Build SQL for the coefficients of the product of two polynomials, in ascending degree."""
    terms = f"[{left}[i] * {right}[k - i + 1] FOR i IN range(1, k + 1)]"
    return f"[list_sum({terms}) FOR k IN range(1, len({left}) + len({right}))]"


def _lag_polynomial(coeffs: str, step: int, sign: str) -> str:
    lag_coeff = f"if(j % {step} = 0, {sign}{coeffs}[j // {step}], 0)"
    return (
        f"list_prepend(1, [{lag_coeff} FOR j IN range(1, {step} * len({coeffs}) + 1)])"
    )


def _apply_lag_terms(polynomial: str, history: str) -> str:
    """Build SQL that applies the terms from lag 1 onward to ``history``, a list ending at lag 1."""
    terms = (
        f"[{polynomial}[j + 1] * {history}[-j] FOR j IN range(1, len({polynomial}))]"
    )
    return f"coalesce(list_sum({terms}), 0)"


_VALID_MODELS = f"""
WITH factors AS (
    SELECT area_id, diff_order, intercept, weights, sigma2,
           {_lag_polynomial("ar", 1, "-")} AS plain_ar,
           {_lag_polynomial("seasonal_ar", 12, "-")} AS yearly_ar,
           {_lag_polynomial("ma", 1, "+")} AS plain_ma,
           {_lag_polynomial("seasonal_ma", 12, "+")} AS yearly_ma,
           [[1], [1, -1], [1, -2, 1]][diff_order + 1] AS plain_difference,
           [1, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, -1] AS yearly_difference
    FROM sarima_models
    WHERE diff_order >= 0 AND list_bool_and([
        coalesce(isfinite(x), false)
        FOR x IN ar || ma || seasonal_ar || seasonal_ma || [
            intercept, sigma2, {", ".join(f"coalesce(weights.{name}, 0)" for name in REGRESSORS)}]])
)
SELECT area_id, diff_order, intercept, weights, sigma2,
       {_multiply_polynomials("plain_ar", "yearly_ar")} AS ar_side,
       {_multiply_polynomials("plain_ma", "yearly_ma")} AS ma_side,
       {_multiply_polynomials("plain_difference", "yearly_difference")} AS differencing
FROM factors"""


def _models_with_residuals(rates_sql: str) -> str:
    """Build SQL for each model with lists of its valid history and all its residuals ``e``."""
    has_regressors = " AND ".join(
        f"(weights.{name} IS NULL OR {name} IS NOT NULL)" for name in REGRESSORS
    )
    diff_terms = (
        "[differencing[j] * u[t - j + 1] FOR j IN range(1, len(differencing) + 1)]"
    )
    return f"""
    WITH RECURSIVE models AS ({_VALID_MODELS}), histories AS (
        SELECT area_id, list(month_start ORDER BY month_start) AS months,
               list(inflation ORDER BY month_start) AS targets,
               list(inflation - ({REGRESSOR_EFFECT}) ORDER BY month_start) AS u,
               arg_max({REGRESSOR_EFFECT}, month_start) AS last_effect
        FROM ({rates_sql}) JOIN models USING (area_id)
        WHERE inflation IS NOT NULL AND {has_regressors} GROUP BY area_id
    ), series AS MATERIALIZED (
        SELECT *, [list_sum({diff_terms}) FOR t IN range(13 + diff_order, len(u) + 1)] AS w
        FROM histories JOIN models USING (area_id) WHERE len(u) > 12 + diff_order
    ), shocks AS (
        SELECT area_id, 0 AS n, CAST([] AS DOUBLE[]) AS e FROM series
        UNION ALL
        SELECT area_id, n + 1, list_append(
            e, w[n + 1] + {_apply_lag_terms("ar_side", "seen")} - intercept - {_apply_lag_terms("ma_side", "e")})
        FROM (SELECT *, w[:n] AS seen FROM shocks JOIN series USING (area_id) WHERE n < len(w))
    )
    FROM shocks JOIN series USING (area_id) WHERE n = len(w)"""


def net_forecasts(rates_sql: str, horizons_sql: str) -> str:
    """Build SQL that forecasts each area up to its ``horizon``, excluding regressor effects."""
    return f"""
    WITH RECURSIVE filtered AS MATERIALIZED ({_models_with_residuals(rates_sql)}),
    settings AS MATERIALIZED (
        SELECT area_id, intercept, weights, sigma2, ar_side, ma_side, differencing, last_effect,
               horizon, months[-1] AS origin, {_multiply_polynomials("ar_side", "differencing")} AS level_side
        FROM filtered JOIN ({horizons_sql}) USING (area_id)
    ), steps AS (
        SELECT area_id, 0 AS ahead, u, w, e, CAST([] AS DOUBLE[]) AS psi FROM filtered
        UNION ALL
        SELECT area_id, ahead + 1, list_append(u, next_w - {_apply_lag_terms("differencing", "u")}),
               list_append(w, next_w), list_append(e, 0),
               list_append(psi, coalesce(ma_side[ahead + 1], 0) - {_apply_lag_terms("level_side", "psi")})
        FROM (
            SELECT *, intercept + {_apply_lag_terms("ma_side", "e")} - {_apply_lag_terms("ar_side", "w")}
                          AS next_w
            FROM steps JOIN settings USING (area_id) WHERE ahead < horizon)
    )
    SELECT area_id, ahead, origin, weights, last_effect, u[-1] AS net,
           sqrt(if(sigma2 >= 0, sigma2, NULL) * list_sum([x * x FOR x IN psi])) AS deviation
    FROM steps JOIN settings USING (area_id) WHERE ahead > 0"""


STORED_MODEL_RESIDUALS = f"""
SELECT area_id, month_start, inflation, inflation - shock AS fitted, shock
FROM (SELECT area_id, unnest(months[-n:]) AS month_start, unnest(targets[-n:]) AS inflation,
             unnest(e) AS shock
      FROM ({_models_with_residuals(FINITE_RATES)}))"""

STORED_MODEL_FORECASTS = f"""
SELECT area_id, ahead AS months_ahead, {months_after("origin", "ahead")} AS month_start,
       net + last_effect AS forecast,
       forecast - 1.959963985 * deviation AS lower_bound,
       forecast + 1.959963985 * deviation AS upper_bound
FROM ({net_forecasts(FINITE_RATES, "SELECT area_id, 12 AS horizon FROM sarima_models")})"""

SEASONAL_WALK_FORECASTS = f"""
WITH series AS (
    SELECT area_id, max(month_start) AS origin, list(inflation ORDER BY month_start) AS y
    FROM area_rates WHERE isfinite(inflation) GROUP BY area_id HAVING count(*) >= 13
), steps AS (
    SELECT *, sqrt(list_avg([pow(y[t] - y[t - 12], 2) FOR t IN range(13, len(y) + 1)])) AS sigma,
           CAST(unnest(range(1, 13)) AS INTEGER) AS months_ahead
    FROM series
)
SELECT area_id, months_ahead, {months_after("origin", "months_ahead")} AS month_start,
       y[months_ahead - 13] AS forecast, sigma,
       forecast - 1.959963985 * sigma AS lower_bound, forecast + 1.959963985 * sigma AS upper_bound
FROM steps"""

# Solve by Cramer's rule on the covariances of y and the regressors a, b and c. An excluded
# regressor is treated as all zeros with a variance of 1.
SEASONAL_REGRESSIONS = f"""
WITH changes AS (
    SELECT area_id,
           {", ".join(f"{m} - lag({m}, 12) OVER months AS {v}" for m, v in zip(MEASURES, "yabc"))}
    FROM ({MODELLED_FEATURES}) WINDOW months AS (PARTITION BY area_id ORDER BY month_start)
    QUALIFY row_no > 12
), flagged AS (
    SELECT *, {", ".join(f"min({v}) OVER area < max({v}) OVER area AS use_{v}" for v in "abc")}
    FROM changes WINDOW area AS (PARTITION BY area_id)
), sample AS (
    SELECT * REPLACE (if(use_a, a, 0) AS a, if(use_b, b, 0) AS b, if(use_c, c, 0) AS c) FROM flagged
), moments AS (
    SELECT area_id,
           {", ".join(f"if(bool_or(use_{v}), var_pop({v}), 1) AS s{v}{v}" for v in "abc")},
           {", ".join(f"covar_pop({p}, {q}) AS s{p}{q}" for p, q in "ab ac bc ay by cy".split())}
    FROM sample GROUP BY area_id
), slopes AS (
    SELECT area_id,
           sbb * scc - sbc * sbc AS kaa, saa * scc - sac * sac AS kbb, saa * sbb - sab * sab AS kcc,
           sac * sbc - sab * scc AS kab, sab * sbc - sac * sbb AS kac, sab * sac - saa * sbc AS kbc,
           saa * kaa + sab * kab + sac * kac AS determinant,
           (kaa * say + kab * sby + kac * scy) / determinant AS slope_a,
           (kab * say + kbb * sby + kbc * scy) / determinant AS slope_b,
           (kac * say + kbc * sby + kcc * scy) / determinant AS slope_c
    FROM moments
)
SELECT area_id, count(*) AS n_obs, avg(y - slope_a * a - slope_b * b - slope_c * c) AS intercept,
       max(slope_a) FILTER (use_a) AS policy_weight, max(slope_b) FILTER (use_b) AS oil_weight,
       max(slope_c) FILTER (use_c) AS fx_weight,
       var_pop(y - slope_a * a - slope_b * b - slope_c * c) AS sigma2
FROM sample JOIN slopes USING (area_id) GROUP BY area_id"""
