"""Generate set similarity candidates with the Chosen Path algorithm of Christiani, Pagh and Sivertsen (2018).

Each set is represented by the tokens of its MinHash signature. A run starts with all sets in one bucket. Each bucket
samples ``1 / threshold`` signature positions on average and, for each position, partitions its sets by their token at
that position, so a similar pair is expected to collide in at least one child bucket. Small buckets are compared by
brute force, as are dense buckets whose sets are too similar to separate. The remaining buckets are split recursively.
The number of independent runs is chosen to reach the target recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_xor,
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from indexpanel.llm.arrays import offsets_to_parent_indices, rebatch_by_group
from indexpanel.llm.components import merge_labels
from indexpanel.llm.rows import uniform
from indexpanel.llm.shingles import SIGNATURE_SIZE
from indexpanel.operators.joins import join_summary
from indexpanel.runtime import materialise

# Computing bucket sizes requires a shuffle, so it is only done once per this many splits.
_SPLITS_PER_PASS = 3

# Fraction of the false negative budget allocated to comparing signatures instead of full sets.
_SIGNATURE_MISS_RATE = 0.001

# Number of signature positions used to estimate a bucket's mean pairwise similarity.
_DENSITY_SAMPLE_POSITIONS = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters.

    ``recall`` is the probability of finding a pair whose similarity is exactly ``threshold`` and whose buckets are
    split to ``max_depth``. The miss rate is much lower for more similar pairs, or when splitting stops earlier.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    bucket_size: int = 250
    max_depth: int = 9
    seed: int = 0

    def __post_init__(self):
        if not (0.1 <= self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must be in [0.1, 1] and the recall in (0, 1)"
            )
        if min(self.shingle_words, self.bucket_size, self.max_depth) < 1:
            raise ValueError(
                "The shingle width, bucket size and depth must be positive"
            )

    def least_agreement(self) -> int:
        """Return the minimum number of matching signature tokens, set so that nearly every similar pair passes."""
        return int(
            np.searchsorted(
                np.cumsum(self._agreements()), (1 - self.recall) * _SIGNATURE_MISS_RATE
            )
        )

    def runs(self) -> int:
        """Return the minimum number of independent runs needed to reach the target recall."""
        mismatch_prob = 1 - np.arange(SIGNATURE_SIZE + 1) / SIGNATURE_SIZE
        extra_branch_prob, n_branches = math.modf(1 / self.threshold)
        miss_prob = np.zeros(SIGNATURE_SIZE + 1)
        for _ in range(self.max_depth):
            branch_miss_prob = mismatch_prob + (1 - mismatch_prob) * miss_prob
            miss_prob = branch_miss_prob**n_branches * (
                1 - extra_branch_prob + extra_branch_prob * branch_miss_prob
            )
        miss_prob[: self.least_agreement()] = 1
        match_pmf = self._agreements()
        return next(
            n_runs
            for n_runs in count(1)
            if match_pmf @ miss_prob**n_runs <= 1 - self.recall
        )

    def _agreements(self) -> np.ndarray:
        """Return the binomial PMF of the number of matching tokens for a pair at the threshold."""
        size, prob = SIGNATURE_SIZE, self.threshold
        return np.array(
            [
                math.comb(size, n) * prob**n * (1 - prob) ** (size - n)
                for n in range(size + 1)
            ],
            float,
        )


def find_candidate_clusters(sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Group ``(node, signature)`` rows into clusters of potentially similar sets, returned as ``(node, label)``.

    ``label`` is the cluster's minimum node ID, and a set can belong to several clusters. Within a small bucket, the
    clusters are the connected components of matching signatures. A large bucket that is dense or has reached the
    maximum depth becomes a single cluster. Candidate pairs are never materialised.
    """
    sets = sets.select("node", "signature")
    run_id = explode(sequence(lit(1), lit(config.runs())))
    paths = sets.withColumn("bucket", run_id).withColumn(
        "bucket", xxhash64("bucket", lit(config.seed))
    )
    small_buckets, unsplit_buckets = [], []
    for depth in range(0, config.max_depth, _SPLITS_PER_PASS):
        for _ in range(min(_SPLITS_PER_PASS, config.max_depth - depth)):
            paths = _split_buckets(paths, config.threshold)
        members = materialise(
            _filter_candidate_buckets(
                paths.select("bucket", "node"), config.bucket_size
            )
        )
        small_buckets.append(members.filter(~col("is_large")).select("bucket", "node"))
        large_buckets = members.filter("is_large")
        if depth + _SPLITS_PER_PASS >= config.max_depth or not large_buckets.count():
            unsplit_buckets.append(large_buckets.select("node", "label"))
            break
        large_bucket_sets = materialise(large_buckets.join(sets, "node"))
        dense_buckets = materialise(
            _find_dense_buckets(large_bucket_sets, config.threshold)
        )
        unsplit_buckets.append(
            large_bucket_sets.join(dense_buckets, "bucket", "left_semi").select(
                "node", "label"
            )
        )
        paths = large_bucket_sets.join(dense_buckets, "bucket", "left_anti")

    leaves = reduce(DataFrame.union, small_buckets).join(sets, "node")
    sorted_df = leaves.repartition("bucket").sortWithinPartitions("bucket", "node")
    clusters = sorted_df.mapInArrow(
        partial(_compare_signatures, config.least_agreement()),
        "node bigint, label bigint",
    )
    return reduce(DataFrame.union, unsplit_buckets, clusters).distinct()


def _split_buckets(paths: DataFrame, threshold: float) -> DataFrame:
    """Assign each set to child buckets. Sampling hashes the bucket ID, so it is deterministic across tasks."""
    n_branches = floor(1 / threshold + uniform("bucket")).cast("int")
    branch_hash = xxhash64("bucket", "branch")
    token = col("signature")[pmod(branch_hash, lit(SIGNATURE_SIZE)).cast("int")]
    branched = paths.withColumn("branch", explode(sequence(lit(1), n_branches)))
    return branched.select(
        "node", "signature", xxhash64(branch_hash, token).alias("bucket")
    )


def _filter_candidate_buckets(members: DataFrame, bucket_size: int) -> DataFrame:
    """Drop singleton buckets and deduplicate small buckets with identical members."""
    bucket_stats = members.groupBy("bucket").agg(
        F.count("*").alias("size"),
        F.min("node").alias("label"),
        bit_xor(xxhash64("node")).alias("roster"),
    )
    is_large = col("size") > bucket_size
    candidate_buckets = (
        bucket_stats.filter(col("size") > 1)
        .groupBy(
            "label", "roster", is_large.alias("is_large"), when(is_large, col("bucket"))
        )
        .agg(F.min("bucket").alias("bucket"))
    )
    return join_summary(
        members, candidate_buckets.select("bucket", "label", "is_large"), ["bucket"]
    )


def _find_dense_buckets(members: DataFrame, threshold: float) -> DataFrame:
    """Return the buckets where another pass would remove fewer than half of the candidate pairs.

    Each split retains a fraction ``similarity / threshold`` of the pairs. Mean pairwise similarity is estimated by
    mapping one bit of a signature token to +1 or -1 and squaring its mean over the bucket.
    """
    bit_means = [
        avg(col("signature")[pos].bitwiseAND(1) * 2 - 1)
        for pos in range(_DENSITY_SAMPLE_POSITIONS)
    ]
    similarity = sum(mean**2 for mean in bit_means) / _DENSITY_SAMPLE_POSITIONS
    is_dense = (similarity / threshold) ** _SPLITS_PER_PASS > 0.5
    return (
        members.groupBy("bucket")
        .agg(is_dense.alias("is_dense"))
        .filter("is_dense")
        .select("bucket")
    )


def _compare_signatures(
    least_agreement: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare signatures pairwise within each bucket at increasing row lags, skipping pairs already connected."""
    for rows, offsets in rebatch_by_group(batches, ["bucket"]):
        nodes = rows["node"].to_numpy()
        signatures = rows["signature"].flatten().to_numpy().reshape(-1, SIGNATURE_SIZE)
        bucket_ends = offsets[1:][offsets_to_parent_indices(offsets)]
        labels = active = np.arange(len(nodes))
        for lag in range(1, np.diff(offsets).max()):
            active = active[active + lag < bucket_ends[active]]
            left = active[labels[active] != labels[active + lag]]
            match_counts = (signatures[left] == signatures[left + lag]).sum(
                axis=1, dtype=np.int16
            )
            matched = left[match_counts >= least_agreement]
            labels = merge_labels(labels, matched, matched + lag)
        in_cluster = np.bincount(labels)[labels] > 1
        yield pa.RecordBatch.from_pydict(
            {"node": nodes[in_cluster], "label": nodes[labels[in_cluster]]}
        )
