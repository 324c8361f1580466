"""Seasonal price model: `trend * (1 + yearly + rate_effect)` plus noise.

Based on Taylor and Letham, "Forecasting at Scale" (2018). The trend is piecewise linear, with a Laplace prior that
shrinks most changepoint deltas to zero, and yearly seasonality is a Fourier series. `fit` turns a series into a
struct of coefficients and is the only step that runs Python; `predict` evaluates that struct with Spark expressions.
"""

import math
from dataclasses import dataclass
from itertools import batched
from statistics import NormalDist
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    pandas_udf,
    transform,
    unix_date,
    when,
)

from pricelens.functions.statistics import CONSTANT_TOLERANCE

# Days are counted from 1970-01-01. At each changepoint in `bend_days`, the trend's slope changes by the matching entry
# in `bends`, in pesos per day; the first entry is the initial slope. `floor` is the trend's lower bound. `amplitudes`
# and `phases` describe the yearly harmonics, in order. `noise` is the residual standard deviation. After `last_day`,
# the variance is multiplied by a polynomial in the forecast horizon (in days) whose coefficients are `doubt`.
MODEL_FIELDS = {
    "level": "double",
    "bend_days": "array<double>",
    "bends": "array<double>",
    "floor": "double",
    "amplitudes": "array<double>",
    "phases": "array<double>",
    "rate_mean": "double",
    "rate_slope": "double",
    "last_day": "double",
    "noise": "double",
    "doubt": "array<double>",
}

_RADIANS_PER_DAY = 2 * math.pi / 365.25
_LINE_PRIOR_SCALE = 5.0
_MIN_NOISE = 1e-3
_MIN_CHANGEPOINT_DELTA = 1e-4
# A declining trend is floored at this fraction of the minimum observed price.
_FLOOR_SHARE = 0.1
_SERIES_PER_SOLVE = 64
# The solver uses a few kilobytes per point, so long series are fitted in smaller batches or individually.
_POINTS_PER_SOLVE = 8192


@dataclass(frozen=True)
class ModelSettings:
    """Model hyperparameters. Prior scales apply to prices divided by their maximum, with time scaled to [0, 1].

    Monthly prices identify five yearly harmonics and do not constrain the days between observations. The prior scale
    of the n-th harmonic is divided by n, so a model fitted on mid-month prices stays valid on the first of the month.
    A series has converged once a step changes none of its weights by more than `tolerance`.
    """

    changepoint_scale: float = 0.3
    changepoints: int = 25
    changepoint_range: float = 0.8
    yearly_order: int = 5
    effect_scale: float = 0.1
    tolerance: float = 1e-6


DEFAULT_SETTINGS = ModelSettings()


def fit(points: Column, settings: ModelSettings = DEFAULT_SETTINGS) -> Column:
    """Fit a model to a date-sorted array of two or more `(ds, y, rate)`. A null or constant rate has no effect."""

    @pandas_udf(", ".join(f"{name} {dtype}" for name, dtype in MODEL_FIELDS.items()))
    def fit_models(
        days: pd.Series, prices: pd.Series, rates: pd.Series
    ) -> pd.DataFrame:
        models = {}
        # Batch series of equal length. This needs no padding, so series cannot affect each other.
        for length, indices in days.groupby(days.map(len)).indices.items():
            for batch in batched(
                indices, max(min(_SERIES_PER_SOLVE, _POINTS_PER_SOLVE // length), 1)
            ):
                arrays = (
                    np.stack(column.to_numpy()[list(batch)]).astype(float)
                    for column in (days, prices, rates)
                )
                fitted = fit_batch(*arrays, settings)
                models.update(zip(batch, zip(*(fitted[name] for name in MODEL_FIELDS))))
        return pd.DataFrame(
            [models[i] for i in range(len(days))], columns=list(MODEL_FIELDS)
        )

    return fit_models(
        transform(points["ds"], lambda day: unix_date(day)), points["y"], points["rate"]
    )


def fit_batch(
    days: np.ndarray, prices: np.ndarray, rates: np.ndarray, settings: ModelSettings
) -> dict:
    """Fit a batch of equal-length series, one per row, and return their `MODEL_FIELDS`."""
    length = days.shape[1]
    span = days[:, -1:] - days[:, :1]
    y_scale = np.abs(prices).max(axis=1, keepdims=True).clip(np.finfo(float).tiny)
    rates = np.nan_to_num(rates)
    rate_mean = rates.mean(axis=1, keepdims=True)
    rate_std = np.where(
        np.ptp(rates, axis=1) > CONSTANT_TOLERANCE, rates.std(axis=1, ddof=1), np.inf
    )[:, None]

    n_candidates = max(int(length * settings.changepoint_range) - 1, 0)
    n_changepoints = min(settings.changepoints, n_candidates)
    changepoint_days = days[
        :, np.linspace(0, n_candidates, n_changepoints + 1).round().astype(int)
    ]
    hinge_features = (days[:, :, None] - changepoint_days[:, None, :]).clip(0) / span[
        :, :, None
    ]
    harmonics = np.arange(1, settings.yearly_order + 1)
    angles = days[:, :, None] * harmonics * _RADIANS_PER_DAY

    effect_scales = settings.effect_scale / np.r_[harmonics, harmonics, 1]
    prior_scales = np.r_[
        _LINE_PRIOR_SCALE,
        _LINE_PRIOR_SCALE,
        np.full(n_changepoints, np.inf),
        effect_scales,
    ]
    posterior = _Posterior(
        y=prices / y_scale,
        trend_terms=np.dstack([np.ones_like(days), hinge_features]),
        effect_terms=np.dstack(
            [np.sin(angles), np.cos(angles), (rates - rate_mean) / rate_std]
        ),
        variance=(np.diff(prices / y_scale).var(axis=1, keepdims=True) / 2).clip(
            _MIN_NOISE**2
        ),
        normal=prior_scales**-2.0,
        laplace=np.isinf(prior_scales) / settings.changepoint_scale,
    )
    weights = _find_posterior_mode(posterior, settings.tolerance)
    variance, variance_coeffs = _estimate_uncertainty(posterior, weights)
    level, deltas, sines, cosines, rate_slope = np.split(
        weights, [1, n_changepoints + 2, -1 - len(harmonics), -1], axis=1
    )
    return {
        "level": (level * y_scale).ravel(),
        "bend_days": changepoint_days,
        "bends": deltas * y_scale / span,
        "floor": np.minimum(prices, prices * _FLOOR_SHARE).min(axis=1),
        "amplitudes": np.hypot(sines, cosines),
        "phases": np.arctan2(cosines, sines),
        "rate_mean": rate_mean.ravel(),
        "rate_slope": (rate_slope / rate_std).ravel(),
        "last_day": days[:, -1],
        "noise": (np.sqrt(variance) * y_scale).ravel(),
        "doubt": variance_coeffs / variance / span ** np.arange(4),
    }


class _Posterior(NamedTuple):
    """Posterior for a batch of series. The first four fields have one row per series; the priors are shared.

    `variance` balances the priors against the likelihood and is estimated from first differences of the prices. A
    residual-based estimate would shrink with the residuals until the trend of a short series interpolated every price.
    """

    y: np.ndarray
    trend_terms: np.ndarray
    effect_terms: np.ndarray
    variance: np.ndarray
    normal: np.ndarray
    laplace: np.ndarray

    def only(self, mask: np.ndarray) -> Self:
        return _Posterior(
            *(field[mask] for field in self[:4]), self.normal, self.laplace
        )

    def factors(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the trend and its multiplier, `1 + effects`."""
        trend_weights, effect_weights = np.split(
            weights, [self.trend_terms.shape[2]], axis=1
        )
        return _times(self.trend_terms, trend_weights), 1 + _times(
            self.effect_terms, effect_weights
        )

    def linearised(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the residuals and the Jacobian of the fitted prices with respect to the weights."""
        trend, effects = self.factors(weights)
        jacobian = np.dstack(
            [
                self.trend_terms * effects[:, :, None],
                self.effect_terms * trend[:, :, None],
            ]
        )
        return self.y - trend * effects, jacobian

    def loss(self, weights: np.ndarray) -> np.ndarray:
        penalty = self.normal * weights**2 / 2 + self.laplace * np.hypot(
            weights, _MIN_CHANGEPOINT_DELTA
        )
        squared_loss = np.square(self.y - np.multiply(*self.factors(weights))) / 2
        return squared_loss.sum(axis=1) + (self.variance * penalty).sum(axis=1)

    def curvature(self, jacobian: np.ndarray, l1_curvature: np.ndarray) -> np.ndarray:
        """Return the Gauss-Newton Hessian of the loss, given the second derivatives of the Laplace prior's L1 terms."""
        hessian = jacobian.mT @ jacobian
        diagonal = np.arange(len(self.normal))
        hessian[:, diagonal, diagonal] += self.variance * (
            self.normal + self.laplace * l1_curvature
        )
        return hessian


def _times(matrices: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return (matrices @ vectors[:, :, None])[:, :, 0]


def _find_posterior_mode(posterior: _Posterior, tolerance: float) -> np.ndarray:
    """Find the maximum a posteriori (MAP) weights using Gauss-Newton with a backtracking line search.

    The signs of the changepoint deltas are dual variables (Chan, Golub and Mulet, 1999), which takes a dozen steps
    where iterative reweighting takes hundreds. Converged series are dropped from the batch so no other can affect them.
    """
    solution = np.zeros((len(posterior.y), len(posterior.normal)))
    solution[:, 0] = posterior.y.mean(axis=1)
    active_rows = np.arange(len(solution))
    signs = np.zeros_like(solution)
    while len(active_rows):
        weights = solution[active_rows]
        residuals, jacobian = posterior.linearised(weights)
        smooth_abs = np.hypot(weights, _MIN_CHANGEPOINT_DELTA)
        l1_curvature = (1 - signs * weights / smooth_abs) / smooth_abs
        prior_gradient = (
            posterior.variance
            * weights
            * (posterior.normal + posterior.laplace / smooth_abs)
        )
        neg_gradient = _times(jacobian.mT, residuals) - prior_gradient
        step = np.linalg.solve(
            posterior.curvature(jacobian, l1_curvature), neg_gradient[:, :, None]
        )[:, :, 0]
        signs = np.clip(
            weights / smooth_abs + l1_curvature * step,
            0.1 * signs - 0.9,
            0.1 * signs + 0.9,
        )

        loss = posterior.loss(weights)
        while (
            overshot := (posterior.loss(weights + step) > loss)
            & (np.abs(step).max(axis=1) > tolerance)
        ).any():
            step[overshot] /= 2
        solution[active_rows] += step
        unconverged = (np.abs(step).max(axis=1) > tolerance) & (
            posterior.loss(solution[active_rows]) < loss
        )
        if not unconverged.all():
            active_rows = active_rows[unconverged]
            signs = signs[unconverged]
            posterior = posterior.only(unconverged)
    return solution


def _estimate_uncertainty(
    posterior: _Posterior, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the residual variance and the coefficients of the forecast variance as a polynomial in the horizon.

    Forecast error comes from the next shock, estimation error in the level, slope and effects, and future changepoints.
    Shocks are autocorrelated and partly absorbed by the piecewise trend, so they are measured against a linear trend.
    """
    residuals, jacobian = posterior.linearised(weights)
    _, length, n_trend = posterior.trend_terms.shape
    inv_hessian = np.linalg.inv(
        posterior.curvature(jacobian, 1 / np.hypot(weights, _MIN_CHANGEPOINT_DELTA))
    )
    influence = inv_hessian @ jacobian.mT
    effective_dof = np.einsum("swp,spw->sw", influence, jacobian)

    def estimate_variance(errors: np.ndarray, model_dof: np.ndarray) -> np.ndarray:
        """Estimate the variance with two fewer degrees of freedom, as in Student's t, to allow for estimation error."""
        return (np.square(errors).sum(axis=1) / (length - model_dof - 2).clip(1)).clip(
            _MIN_NOISE**2
        )

    linear_terms = jacobian[:, :, :2]
    shocks = posterior.y - _times(
        linear_terms, _times(np.linalg.pinv(linear_terms), posterior.y)
    )
    raw_autocorr = (shocks[:, 1:] * shocks[:, :-1]).sum(axis=1) / np.square(shocks).sum(
        axis=1
    ).clip(_MIN_NOISE**2)
    # Detrending biases the autocorrelation downward (Marriott and Pope, 1954) and absorbs part of any persistent shock.
    autocorr = (raw_autocorr + (2 + 4 * raw_autocorr) / length).clip(0, 0.99)
    linear_dof = (2 * (1 + autocorr) / (1 - autocorr)).clip(max=length / 2)
    shock_var = estimate_variance(
        shocks, linear_dof + effective_dof[:, n_trend:].sum(axis=1)
    )
    cov = _shock_covariance(influence, autocorr) * shock_var[:, None, None]

    last_terms = posterior.trend_terms[:, -1]
    level_and_slope = np.dstack(
        [last_terms, np.broadcast_to(np.arange(n_trend) > 0, last_terms.shape)]
    )
    end_cov = level_and_slope.mT @ cov[:, :n_trend, :n_trend] @ level_and_slope
    effect_var = (
        (
            jacobian[:, :, n_trend:]
            @ cov[:, n_trend:, n_trend:]
            * jacobian[:, :, n_trend:]
        )
        .sum(axis=2)
        .mean(axis=1)
    )
    # The prior shrinks the fitted changepoint deltas, so their expected squares include their posterior variance.
    delta_var = (
        np.square(weights) + posterior.variance * inv_hessian.diagonal(0, 1, 2)
    )[:, 2:n_trend].sum(axis=1)
    variance_coeffs = np.column_stack(
        [
            shock_var + effect_var + end_cov[:, 0, 0],
            2 * end_cov[:, 0, 1],
            end_cov[:, 1, 1],
            delta_var / 3,
        ]
    )
    # Shocks are proportional to the price, so scale up the forecast variance of a series that has risen.
    trend, _ = posterior.factors(weights)
    growth_factor = (
        trend[:, -1:] ** 2
        / np.square(trend).mean(axis=1, keepdims=True).clip(_MIN_NOISE**2)
    ).clip(1)
    return (
        estimate_variance(residuals, effective_dof.sum(axis=1))[:, None],
        variance_coeffs * growth_factor,
    )


def _shock_covariance(influence: np.ndarray, autocorr: np.ndarray) -> np.ndarray:
    """Return the covariance of the weights under unit-variance AR(1) shocks with correlation `autocorr ** n` at lag n.

    Each shock is the decayed previous shock plus an independent innovation. Accumulating each innovation's effect on
    the weights in reverse takes memory linear in the series length; the full correlation matrix would be quadratic.
    """
    response = influence.copy()
    for t in reversed(range(response.shape[2] - 1)):
        response[:, :, t] += autocorr[:, None] * response[:, :, t + 1]
    response[:, :, 1:] *= np.sqrt(1 - autocorr**2)[:, None, None]
    return response @ response.mT


def predict(df: DataFrame, interval_width: float = 0.95) -> DataFrame:
    """Add the three model components, `yhat` and a prediction interval to rows of `model`, `ds` and `rate`."""
    harmonic_sql = (
        f"amplitude * sin(_day * (n + 1) * {_RADIANS_PER_DAY!r}D + model.phases[n])"
    )
    variance_factor_sql = " + ".join(
        f"model.doubt[{power}] * pow(_day - model.last_day, {power})"
        for power in range(4)
    )
    components = {
        "trend": "greatest(model.floor, aggregate(arrays_zip(model.bend_days, model.bends), model.level, "
        "(level, bend) -> level + bend.bends * greatest(_day - bend.bend_days, 0)))",
        "yearly": f"aggregate(transform(model.amplitudes, (amplitude, n) -> {harmonic_sql}), 0D, (sum, wave) -> sum + wave)",
        "rate_effect": "coalesce(model.rate_slope * (rate - model.rate_mean), 0)",
        "_deviation": f"model.noise * if(_day > model.last_day, sqrt({variance_factor_sql}), 1)",
    }
    margin = col("_deviation") * NormalDist().inv_cdf((1 + interval_width) / 2)
    lower = greatest(col("yhat") - margin, when(col("yhat") > 0, 0.0))
    return (
        df.withColumn("_day", unix_date("ds"))
        .withColumns({name: expr(formula) for name, formula in components.items()})
        .withColumn("yhat", expr("trend * (1 + yearly + rate_effect)"))
        .withColumns({"yhat_lower": lower, "yhat_upper": col("yhat") + margin})
        .drop("model", "_day", "_deviation")
    )
