"""Linear trend fitting and Hodrick-Prescott smoothing.

The OLS line uses built-in aggregates. The other two fits are recursive and cannot be expressed in SQL, so each series
is collected into an array and an Arrow UDF solves a whole batch of series at once with NumPy.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    arrow_udf,
    col,
    count,
    isnan,
    posexplode,
    regr_intercept,
    regr_slope,
    transform,
    when,
)

from indexpanel.operators.series import (
    Keys,
    collect_series_arrays,
    filter_complete_spans,
    value_at,
)
from indexpanel.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_RHO_LIMIT = 0.99
_RHO_TOLERANCE = 1e-10
_MAX_ITERATIONS = 100
# Below this residual sum of squares the fit is effectively exact, and the residual autocorrelation is only noise.
_RESIDUAL_TOLERANCE = 1e-12


def least_squares_line(first_period: int, last_period: int) -> list[Column]:
    """Return the OLS aggregates ``points``, ``intercept`` and ``slope`` for a span, with time 0 at its start."""
    time = col("period") - first_period
    value = when(col("period").between(first_period, last_period), col("value"))
    return [
        count(value).alias("points"),
        regr_intercept(value, time).alias("intercept"),
        regr_slope(value, time).alias("slope"),
    ]


def fit_autocorrelated_line(
    df: DataFrame, keys: Keys, first_period: int, last_period: int
) -> DataFrame:
    """Fit ``rho``, ``intercept`` and ``slope`` by iterated Cochrane-Orcutt to each series with no gaps in the span."""

    @arrow_udf("rho double, intercept double, slope double")
    def fit_batch(levels: pa.Array) -> pa.Array:
        matrix = levels.flatten().to_numpy().reshape(-1, last_period - first_period + 1)
        return pa.StructArray.from_arrays(
            list(_cochrane_orcutt(matrix)), ["rho", "intercept", "slope"]
        )

    return (
        filter_complete_spans(df, keys, first_period, last_period)
        .select(*keys, fit_batch("levels").alias("fit"))
        .select(*keys, "fit.*")
    )


def hodrick_prescott(df: DataFrame, keys: Keys, smoothing: float) -> DataFrame:
    """Apply the Hodrick-Prescott filter to each series with at least three values.

    Returns ``value`` and ``trend`` for every period from the first observation to the last. Gaps have zero weight in
    the fit, so the trend covers them without imputing any values.
    """

    @arrow_udf("array<double>")
    def smooth_batch(values: pa.Array) -> pa.Array:
        lengths = values.value_lengths().to_numpy()
        in_bounds = np.arange(lengths.max(initial=0)) < lengths[:, None]
        padded = np.zeros(in_bounds.shape)
        padded[in_bounds] = values.flatten().to_numpy(zero_copy_only=False)
        trend = _solve_hp_trend(padded.T.copy(), lengths, smoothing).T
        return pa.ListArray.from_arrays(
            np.append(0, lengths.cumsum()), trend[in_bounds]
        )

    observed_indices = array_compact(
        transform("values", lambda value, idx: when(~isnan(value), idx))
    )
    first_idx = array_min("known")
    last_idx = array_max("known")
    return (
        collect_series_arrays(df.filter(col("value").isNotNull()), keys)
        .withColumn("known", observed_indices)
        .filter(F.size("known") >= 3)
        .withColumns(
            {
                "start": col("start") + first_idx,
                "values": F.slice("values", first_idx + 1, last_idx - first_idx + 1),
            }
        )
        .select("*", posexplode(smooth_batch("values")).alias("step", "trend"))
        .withColumn("period", col("start") + col("step"))
        .select(*keys, "period", value_at(col("period")).alias("value"), "trend")
    )


def _fit_ols_by_row(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Regress each row of ``y`` on the same row of ``x`` and return the intercepts and slopes."""
    x_mean, y_mean = x.mean(axis=1), y.mean(axis=1)
    x_centred = x - x_mean[:, None]
    slope = (x_centred * (y - y_mean[:, None])).sum(axis=1) / (x_centred**2).sum(axis=1)
    return y_mean - slope * x_mean, slope


def _cochrane_orcutt(levels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Alternately estimate each row's residual autocorrelation (``rho``) and trend line until ``rho`` converges."""
    time = np.arange(levels.shape[1], dtype=float)[None, :]
    intercept, slope = _fit_ols_by_row(time, levels)
    rho = np.zeros(len(levels))
    active = np.arange(len(levels))
    for _ in range(_MAX_ITERATIONS):
        y = levels[active]
        residuals = y - intercept[active, None] - slope[active, None] * time
        rss = (residuals[:, :-1] ** 2).sum(axis=1)
        new_rho = (residuals[:, 1:] * residuals[:, :-1]).sum(axis=1) / np.where(
            rss < _RESIDUAL_TOLERANCE, np.inf, rss
        )
        new_rho = new_rho.clip(-_RHO_LIMIT, _RHO_LIMIT) + 0.0
        lag_coef = new_rho[:, None]
        constant, slope[active] = _fit_ols_by_row(
            time[:, 1:] - lag_coef * time[:, :-1], y[:, 1:] - lag_coef * y[:, :-1]
        )
        intercept[active] = constant / (1 - new_rho)
        not_converged = np.abs(new_rho - rho[active]) >= _RHO_TOLERANCE
        rho[active] = new_rho
        active = active[not_converged]
        if not active.size:
            break
    return rho, intercept, slope


def _solve_hp_trend(
    values: np.ndarray, lengths: np.ndarray, smoothing: float
) -> np.ndarray:
    """Solve ``(W + smoothing * D'D) trend = W values`` for each column by pentadiagonal Gaussian elimination.

    ``D`` is the second-difference operator, and ``W`` is 0 at NaN and 1 elsewhere. Padding beyond a column's length is
    excluded from ``D``, so it can't affect the trend.
    """
    size = len(values)
    penalty = smoothing * (np.arange(size - 2)[:, None] < lengths - 2)
    diagonal, superdiag1, superdiag2, trend = np.zeros((4, size + 2, len(lengths)))
    diagonal[:size], trend[:size] = ~np.isnan(values), np.nan_to_num(values)
    for offset, squared_coef in enumerate((1, 4, 1)):
        diagonal[offset : offset + size - 2] += squared_coef * penalty
    for offset in (0, 1):
        superdiag1[offset : offset + size - 2] -= 2 * penalty
    superdiag2[: size - 2] = penalty

    for t in range(size):
        multiplier1 = superdiag1[t] / diagonal[t]
        multiplier2 = superdiag2[t] / diagonal[t]
        diagonal[t + 1] -= multiplier1 * superdiag1[t]
        superdiag1[t + 1] -= multiplier1 * superdiag2[t]
        diagonal[t + 2] -= multiplier2 * superdiag2[t]
        trend[t + 1] -= multiplier1 * trend[t]
        trend[t + 2] -= multiplier2 * trend[t]
    for t in reversed(range(size)):
        trend[t] = (
            trend[t] - superdiag1[t] * trend[t + 1] - superdiag2[t] * trend[t + 2]
        ) / diagonal[t]
    return trend[:size]
