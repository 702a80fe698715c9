"""Distributed least squares. Spark aggregates the normal equations, and only that small system is solved on the driver."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    map_from_arrays,
    struct,
    try_element_at,
)

from indexpanel.functions.columns import collection_literal
from indexpanel.operators.series import Keys
from indexpanel.runtime import materialise, register_pickle_by_value

register_pickle_by_value(__name__)

# Eigenvalues of the scaled period equations lie between 0 and 1. Values below this are rounding error and count as zero.
_SINGULAR_TOLERANCE = 1e-12


def fit_linear(df: DataFrame, target: str, features: Sequence[str]) -> Column:
    """Regress ``target`` on non-null ``features`` and an intercept in one pass, and return the prediction column.

    An underdetermined system uses the minimum-norm solution, so empty input predicts zero.
    """
    terms = ["1D", *features]
    moments = df.agg(
        *[
            expr(f"sum({left} * {right})")
            for left in terms
            for right in (*terms, target)
        ]
    ).first()
    equations = np.nan_to_num(np.array(moments, dtype=float)).reshape(len(terms), -1)
    intercept, *weights = np.linalg.lstsq(
        equations[:, :-1], equations[:, -1], rcond=1e-12
    )[0].tolist()
    return sum(
        (col(feature) * weight for feature, weight in zip(features, weights)),
        lit(intercept),
    )


def fit_two_way_effects(
    series: DataFrame, keys: Keys, value_col: str = "value"
) -> tuple[DataFrame, DataFrame]:
    """Fit ``value = series effect + period effect`` to an unbalanced panel of non-null values.

    Returns ``effect`` and ``observations`` per series and per period. The period effects average zero over the
    observations in each connected component of the panel, which is the solution that alternating demeaning converges to.

    Instead of iterating over the data, the series effects are eliminated. That leaves one equation per period, so the
    size of the system depends on the number of periods and not on the number of series.
    """
    collected_df = materialise(
        series.groupBy(*keys).agg(
            collect_list(struct("period", col(value_col).alias("value"))).alias(
                "points"
            )
        )
    )
    equations = (
        collected_df.select("points")
        .mapInArrow(
            _build_period_equations,
            "period int, other int, weight double, target double, observations bigint",
        )
        .groupBy("period", "other")
        .agg(
            *[F.sum(name).alias(name) for name in ("weight", "target", "observations")]
        )
    )
    period_effect = try_element_at(_solve_period_effects(equations.toArrow()), "period")
    points = collected_df.select(*keys, inline("points"))
    observation_count = count("*").alias("observations")
    return (
        points.groupBy(*keys).agg(
            avg(col("value") - period_effect).alias("effect"), observation_count
        ),
        points.groupBy("period")
        .agg(observation_count)
        .select("period", period_effect.alias("effect"), "observations"),
    )


def _build_period_equations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's partial sums of the period equations, with the right-hand side and counts on the diagonal."""
    for batch in batches:
        points = batch["points"].flatten()
        lengths = batch["points"].value_lengths().to_numpy()
        series_idx = np.repeat(np.arange(len(lengths)), lengths)
        periods, period_idx = np.unique(
            points.field("period").to_numpy(), return_inverse=True
        )
        values = points.field("value").to_numpy()

        incidence = np.zeros((len(lengths), len(periods)))
        incidence[series_idx, period_idx] = 1
        counts = np.diag(np.bincount(period_idx))
        weights = counts - incidence.T @ (incidence / lengths[:, None])
        targets = np.diag(
            np.bincount(
                period_idx,
                values - (np.bincount(series_idx, values) / lengths)[series_idx],
            )
        )
        row_periods, col_periods = np.meshgrid(periods, periods, indexing="ij")
        matrices = {
            "period": row_periods,
            "other": col_periods,
            "weight": weights,
            "target": targets,
            "observations": counts,
        }
        yield pa.record_batch(
            {name: matrix.ravel() for name, matrix in matrices.items()}
        )


def _solve_period_effects(equations: pa.Table) -> Column:
    """Solve the equations and return a literal map from period to effect."""
    periods, row_idx = np.unique(equations["period"].to_numpy(), return_inverse=True)
    weights = np.zeros((len(periods), len(periods)))
    weights[row_idx, np.searchsorted(periods, equations["other"].to_numpy())] = (
        equations["weight"].to_numpy()
    )
    scale = np.sqrt(np.bincount(row_idx, equations["observations"].to_numpy()))
    targets = np.bincount(row_idx, equations["target"].to_numpy())
    # The system is singular. After scaling by the counts, its minimum-norm solution is the one that averages zero.
    eigenvalues, eigenvectors = np.linalg.eigh(weights / np.outer(scale, scale))
    is_nonzero = eigenvalues > _SINGULAR_TOLERANCE
    effects = (
        eigenvectors[:, is_nonzero]
        @ ((targets / scale) @ eigenvectors[:, is_nonzero] / eigenvalues[is_nonzero])
        / scale
    )
    return map_from_arrays(
        collection_literal(periods.tolist(), "array<int>"),
        collection_literal(effects.tolist(), "array<double>"),
    )
