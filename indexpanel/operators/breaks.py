"""Change point detection: split a series into constant-mean segments by penalised least squares.

The optimal segmentation is found exactly, by dynamic programming over the number of segments. Each series is collected
into a single row for this, and its length is bounded by the number of calendar periods.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    posexplode,
    sort_array,
    struct,
)

from indexpanel.operators.series import Keys
from indexpanel.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Tolerance for treating two costs as tied, and a variance floor so that constant series still incur a segment penalty.
_TIE, _LEAST_VARIANCE = 1e-9, 1e-6


def segment_means(
    series: DataFrame, keys: Keys, value_col: str, min_size: int, penalty: float
) -> DataFrame:
    """Return one row per segment: 1-based ``segment_no``, ``first`` and ``last`` period, ``points`` and ``mean``.

    ``series`` has one row per ``period`` with a value in ``value_col``; gaps are ignored. Segments have at least
    ``min_size`` points, so shorter series produce no rows. The segmentation minimises the squared deviations from the
    segment means plus ``penalty * log(series length) * series variance`` per segment. Ties are broken by the fewest
    segments, then by the earliest breakpoints.
    """
    if min_size < 1 or penalty < 0:
        raise ValueError(
            "A segment needs at least one figure, and the penalty must not be negative"
        )

    @arrow_udf("array<struct<start: bigint, points: bigint, mean: double>>")
    def find_segments(value_lists: pa.Array) -> pa.Array:
        segments = []
        for values in (value_list.values.to_numpy() for value_list in value_lists):
            spans = pairwise(find_segment_bounds(values, min_size, penalty))
            segments.append(
                [
                    {"start": lo, "points": hi - lo, "mean": values[lo:hi].mean()}
                    for lo, hi in spans
                ]
            )
        return pa.array(segments)

    periods = col("figures.period")
    start = col("segment.start")
    num_points = col("segment.points")
    return (
        series.groupBy(*keys)
        .agg(sort_array(collect_list(struct("period", value_col))).alias("figures"))
        .filter(F.size("figures") >= min_size)
        .select(
            "*",
            posexplode(find_segments(f"figures.{value_col}")).alias("place", "segment"),
        )
        .select(
            *keys,
            (col("place") + 1).alias("segment_no"),
            periods[start].alias("first"),
            periods[start + num_points - 1].alias("last"),
            num_points,
            "segment.mean",
        )
    )


def find_segment_bounds(values: np.ndarray, min_size: int, penalty: float) -> list[int]:
    """Return the start index of each segment in the optimal segmentation, followed by the end of the last one."""
    size = len(values)
    sums, square_sums = (
        np.append(0, np.cumsum((values - values.mean()) ** power)) for power in (1, 2)
    )
    lengths = np.arange(size + 1) - np.arange(size + 1)[:, None]
    squared_errors = (
        square_sums
        - square_sums[:, None]
        - (sums - sums[:, None]) ** 2 / np.maximum(lengths, 1)
    )
    segment_penalty = penalty * np.log(size) * max(values.var(), _LEAST_VARIANCE)
    costs = np.where(lengths >= min_size, squared_errors + segment_penalty, np.inf)

    # suffix_costs[k][i] is the minimum cost of splitting values[i:] into k segments.
    suffix_costs = [np.append(np.full(size, np.inf), 0)]
    for _ in range(size // min_size):
        suffix_costs.append((costs + suffix_costs[-1]).min(axis=1))
    total_costs = np.array([suffix_cost[0] for suffix_cost in suffix_costs])
    num_segments = np.argmax(total_costs <= total_costs.min() + _TIE)

    bounds = [0]
    slack = total_costs.min() + _TIE - total_costs[num_segments]
    for suffix_cost in reversed(suffix_costs[:num_segments]):
        candidate_costs = costs[bounds[-1]] + suffix_cost
        excess = candidate_costs - candidate_costs.min()
        bounds.append(int(np.argmax(excess <= slack)))
        slack -= excess[bounds[-1]]
    return bounds
