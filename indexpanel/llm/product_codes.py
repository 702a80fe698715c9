"""Compress vectors with product quantisation: each subvector is replaced by the index of a codebook centroid.

The codebooks are trained on all vectors with k-means (Lloyd's algorithm), after scaling the components to integers.
The subvectors of each block are indexed once in k-d trees (:mod:`indexpanel.llm.dual_tree`), which are materialised.
Each iteration reads those trees and shuffles only each task's partial sums per centroid.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    flatten,
    forall,
    lit,
    mode,
    transform,
)

from indexpanel.functions.columns import collection_literal
from indexpanel.llm.arrays import coalesce_batches, list_array
from indexpanel.llm.dual_tree import KDTree, assign, squared_norms
from indexpanel.runtime import limit_arrow_batch_size, materialise

# Target size of a block of vectors. Each block gets one k-d tree per subspace.
_BLOCK_BYTES = 8 << 20


@dataclass(frozen=True)
class QuantisationConfig:
    """Use ``parts`` subspaces of ``entries`` centroids each, and convert a component ``x`` to ``floor(scale * x)``."""

    parts: int = 8
    entries: int = 16
    rounds: int = 6
    scale: float = 4096

    def __post_init__(self):
        if min(self.parts, self.entries, self.scale) <= 0 or self.rounds < 0:
            raise ValueError(
                "Parts, entries and scale must be positive, and the rounds not negative"
            )


class Codebooks(NamedTuple):
    """Integer centroids (``entries``) indexed by subspace, centroid and component, for vectors scaled by ``scale``."""

    entries: np.ndarray
    scale: float


def train_codebooks(
    vectors: DataFrame,
    settings: QuantisationConfig = QuantisationConfig(),
    *,
    key: str = "vec_id",
    vector: str = "embedding",
) -> Codebooks:
    """Train one codebook per subspace with k-means, initialised from the vectors with the smallest keys.

    Each iteration assigns every subvector to its nearest centroid (the first on ties) and moves each centroid to the
    floor of its cluster's mean. The centroid of an empty cluster is unchanged. Null keys sort last, equal keys are
    ordered by vector, and duplicate rows all count. Too few vectors yield fewer centroids, and an empty table yields
    none. Other columns are ignored.

    Vectors that are null or have a null or non-finite component are skipped. The dimension is the most common length
    divisible by ``parts`` (the shortest on ties), and vectors of any other length are skipped too. Components large
    enough for squared distances to overflow 64 bits raise an error; use a smaller ``scale`` to avoid it.
    """
    size = F.size("vector")
    valid_df = vectors.select(col(key).alias("key"), col(vector).alias("vector"))
    valid_df = valid_df.filter(
        _is_finite("vector") & (size > 0) & (size % settings.parts == 0)
    )
    dimension = valid_df.agg(mode(size, deterministic=True)).first()[0]
    if dimension is None:
        return Codebooks(np.zeros((settings.parts, 0, 0), np.int64), settings.scale)
    valid_df = valid_df.filter(size == dimension)
    initial_rows = (
        valid_df.orderBy(asc_nulls_last("key"), "vector")
        .limit(settings.entries)
        .toArrow()
    )
    centroids = _to_integer_subvectors(
        initial_rows["vector"].combine_chunks(), settings.parts, settings.scale
    )

    limit_arrow_batch_size(vectors.sparkSession)
    trees_df = materialise(
        valid_df.select("vector").mapInArrow(
            partial(_build_trees, settings), "part bigint, tree binary"
        )
    )
    for _ in range(settings.rounds):
        centroids = _update_centroids(centroids, trees_df)
    return Codebooks(centroids, settings.scale)


def encode_vectors(
    vectors: DataFrame, codebooks: Codebooks, *, vector: str = "embedding"
) -> DataFrame:
    """Add a ``code`` struct: the nearest centroid per subspace (``entries``) and the squared integer ``error``.

    Ties go to the first centroid. Rows are dropped if their vector is null, has a null or non-finite component, or does
    not match the codebooks' dimension. Duplicate rows are preserved. Other columns pass through, but an existing
    ``code`` column is replaced.
    """
    n_subspaces, n_centroids, subvector_dim = codebooks.entries.shape
    valid_df = vectors.filter(
        _is_finite(vector)
        & (F.size(vector) == n_subspaces * subvector_dim)
        & lit(n_centroids > 0)
    )

    @arrow_udf("entries array<bigint>, error bigint")
    def encode(batch: pa.Array) -> pa.Array:
        assignments, errors = [], []
        for subvectors, centroids in zip(
            _to_integer_subvectors(batch, n_subspaces, codebooks.scale),
            codebooks.entries,
        ):
            assignments.append(assign(KDTree.over(subvectors), centroids).entries())
            errors.append(squared_norms(subvectors - centroids[assignments[-1]]))
        codes = list_array(
            np.arange(len(batch) + 1) * n_subspaces,
            np.column_stack(assignments).ravel(),
        )
        return pa.StructArray.from_arrays(
            [codes, reduce(pc.add_checked, errors)], ["entries", "error"]
        )

    limit_arrow_batch_size(vectors.sparkSession)
    return valid_df.withColumn("code", encode(vector))


def decode(entries: Column, codebooks: Codebooks) -> Column:
    """Reconstruct the approximate vector from the centroid indices in ``entries``."""
    centroids = collection_literal(
        (codebooks.entries / codebooks.scale).tolist(), "array<array<array<double>>>"
    )
    return flatten(
        transform(
            entries,
            lambda centroid_index, subspace: centroids[subspace][centroid_index],
        )
    )


def _is_finite(vector: str) -> Column:
    return forall(vector, lambda component: F.abs(component) < math.inf)


def _to_integer_subvectors(
    vectors: pa.Array, n_subspaces: int, scale: float
) -> np.ndarray:
    """Scale the vectors to integers and return them indexed by subspace, vector and component."""
    scaled = np.floor(vectors.flatten().cast(pa.float64()).to_numpy() * scale)
    if np.abs(scaled).max() * len(vectors) >= 2.0**62:
        raise OverflowError("Sums of components exceed 64 bits; use a smaller scale")
    return np.ascontiguousarray(
        scaled.reshape(len(vectors), n_subspaces, -1).swapaxes(0, 1), np.int64
    )


def _build_trees(
    settings: QuantisationConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in coalesce_batches(batches, _BLOCK_BYTES):
        for subspace, subvectors in enumerate(
            _to_integer_subvectors(block["vector"], settings.parts, settings.scale)
        ):
            yield pa.record_batch(
                {"part": [subspace], "tree": [KDTree.over(subvectors).to_bytes()]}
            )


def _update_centroids(entries: np.ndarray, trees_df: DataFrame) -> np.ndarray:
    """Run one k-means iteration. Totals are summed as decimals to avoid overflow on large inputs."""
    partial_sums_df = trees_df.mapInArrow(
        partial(_sum_by_centroid, entries), "cell bigint, total bigint"
    )
    cell_totals = sorted(
        partial_sums_df.groupBy("cell")
        .agg(F.sum(col("total").cast("decimal(38, 0)")))
        .collect()
    )
    totals = np.array([int(total) for _, total in cell_totals], object).reshape(
        *entries.shape[:2], -1
    )
    counts, sums = totals[..., :1], totals[..., 1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), entries).astype(np.int64)


def _sum_by_centroid(
    entries: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for subspace, tree_bytes in zip(
            batch["part"].to_pylist(), batch["tree"].to_pylist()
        ):
            totals = (
                assign(KDTree.from_bytes(tree_bytes), entries[subspace])
                .totals(entries.shape[1])
                .ravel()
            )
            yield pa.record_batch(
                {
                    "cell": subspace * len(totals) + np.arange(len(totals)),
                    "total": totals,
                }
            )
