"""Recursions for a seasonal ARIMA model with fixed coefficients.

With backshift operator B and seasonal period s, a series u is differenced to
``w = (1 - B)^d (1 - B^s) u``, whose innovations (shocks) e satisfy

    (1 - ar(B)) (1 - seasonal_ar(B^s)) w = intercept + (1 + ma(B)) (1 + seasonal_ma(B^s)) e.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

Terms = Sequence[float]


def is_stable(terms: Terms | np.ndarray, radius: float = 1.0) -> np.ndarray:
    """Check whether all inverse roots of ``1 - terms(B)`` lie within ``radius`` (Schur test).

    Coefficients lie along the last axis, so many polynomials can be tested at once.
    """
    terms = np.asarray(terms) / radius ** np.arange(1, np.shape(terms)[-1] + 1)
    stable = np.ones(terms.shape[:-1], bool)
    while terms.shape[-1]:
        stable &= np.abs(terms[..., -1]) < 1 - 1e-12
        terms, last_coef = terms[..., :-1], np.where(
            stable[..., None], terms[..., -1:], 0
        )
        terms = (terms + last_coef * terms[..., ::-1]) / (1 - last_coef * last_coef)
    return stable


def difference(values: np.ndarray, diff_order: int, season: int) -> np.ndarray:
    """Apply one seasonal and ``diff_order`` non-seasonal differences along the last axis."""
    return np.diff(values[..., season:] - values[..., :-season], diff_order)


def _lag_polynomial(
    terms: Terms, seasonal_terms: Terms, season: int, sign: int
) -> np.ndarray:
    seasonal_poly = np.zeros(len(seasonal_terms) * season + 1)
    seasonal_poly[::season] = [1, *np.multiply(sign, seasonal_terms)]
    return np.convolve([1, *np.multiply(sign, terms)], seasonal_poly)


def _solve_recurrence(
    polynomial: np.ndarray, rhs: np.ndarray, history: Terms = ()
) -> np.ndarray:
    """Solve ``polynomial(B) x = rhs`` forward from ``history``, assuming zeros before it."""
    feedback = [
        (-lag, coef) for lag, coef in enumerate(polynomial.tolist()) if lag and coef
    ]
    x = [0.0] * len(polynomial) + list(history)
    for value in rhs.tolist():
        for offset, coef in feedback:
            value -= coef * x[offset]
        x.append(value)
    return np.array(x[len(x) - len(rhs) :])


def _pad_to_length(values: np.ndarray, length: int) -> np.ndarray:
    return np.concatenate([values, np.zeros(length)])[:length]


@dataclass(frozen=True)
class Arima:
    """A seasonal ARIMA model of a series with the effect of exogenous regressors removed."""

    season: int
    diff_order: int
    ar: Terms = ()
    ma: Terms = ()
    seasonal_ar: Terms = ()
    seasonal_ma: Terms = ()
    intercept: float = 0.0

    def _left(self) -> np.ndarray:
        return _lag_polynomial(self.ar, self.seasonal_ar, self.season, -1)

    def _right(self) -> np.ndarray:
        return _lag_polynomial(self.ma, self.seasonal_ma, self.season, 1)

    def shocks(self, values: np.ndarray) -> np.ndarray:
        """Return one innovation per differenced value, assuming zero presample values for both."""
        w = difference(values, self.diff_order, self.season)
        return _solve_recurrence(
            self._right(), np.convolve(self._left(), w)[: len(w)] - self.intercept
        )

    def forecast(
        self, values: np.ndarray, horizon: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return point forecasts, and their error variances in units of the innovation variance."""
        ar_poly, ma_poly = self._left(), self._right()
        diff_poly = _lag_polynomial((), [1], self.season, -1)
        for _ in range(self.diff_order):
            diff_poly = np.convolve(diff_poly, [1, -1])
        w = difference(values, self.diff_order, self.season)
        ma_effects = _pad_to_length(
            np.convolve(ma_poly, self.shocks(values))[len(w) :], horizon
        )
        w_forecast = _solve_recurrence(ar_poly, ma_effects + self.intercept, w.tolist())
        impulse_response = _solve_recurrence(
            diff_poly, _solve_recurrence(ar_poly, _pad_to_length(ma_poly, horizon))
        )
        return _solve_recurrence(diff_poly, w_forecast, values.tolist()), np.cumsum(
            impulse_response**2
        )

    def log_likelihood(self, values: np.ndarray, sigma2: float) -> float | None:
        """Compute the exact Gaussian log-likelihood of the differenced values.

        Uses the Durbin-Levinson recursion to predict each value from all earlier ones. Returns None
        unless the model is stationary and ``sigma2`` is positive.
        """
        if not (sigma2 > 0 and is_stable(self.ar) and is_stable(self.seasonal_ar)):
            return None
        w = (
            difference(values, self.diff_order, self.season)
            - self.intercept / self._left().sum()
        )
        autocov = sigma2 * self._autocovariances(len(w))
        coefs = np.zeros(len(w))
        errors = w.copy()
        variances = np.full(len(w), autocov[0])
        for t in range(1, len(w)):
            prev_coefs = coefs[: t - 1]
            pacf = (autocov[t] - prev_coefs @ autocov[t - 1 : 0 : -1]) / variances[
                t - 1
            ]
            prev_coefs -= pacf * prev_coefs[::-1]
            coefs[t - 1] = pacf
            variances[t] = variances[t - 1] * (1 - pacf * pacf)
            errors[t] -= coefs[:t] @ w[t - 1 :: -1]
        return -0.5 * np.sum(np.log(2 * math.pi * variances) + errors**2 / variances)

    def _autocovariances(self, n_lags: int) -> np.ndarray:
        """Compute autocovariances for unit innovation variance.

        Solves a linear system for the initial lags and computes the rest recursively.
        """
        ar_poly, ma_poly = self._left(), self._right()
        size = len(ar_poly)
        rhs = np.convolve(ma_poly, _solve_recurrence(ar_poly, ma_poly)[::-1])[
            len(ma_poly) - 1 :
        ]
        rhs = _pad_to_length(rhs, max(n_lags, size))
        lags = np.arange(size)
        system = np.zeros((size, size))
        np.add.at(
            system,
            (lags[:, None], np.abs(lags[:, None] - lags)),
            np.tile(ar_poly, (size, 1)),
        )
        initial = np.linalg.solve(system, rhs[:size])
        return np.concatenate(
            [initial, _solve_recurrence(ar_poly, rhs[size:], initial.tolist())]
        )[:n_lags]
