"""Tests that k-d tree product quantisation matches a brute-force nearest-centroid search."""

import hashlib
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from indexpanel.llm import queries
from indexpanel.llm.dual_tree import KDTree, assign
from indexpanel.llm.product_codes import (
    QuantisationConfig,
    decode,
    encode_vectors,
    train_codebooks,
)
from tests.llm.support import make_df, add_conflicting_columns
from tests.support.brute_force import read
from tests.support.compare import assert_same_rows, collect_rows

EMBEDDINGS_SCHEMA = pa.schema(
    [
        ("vec_id", pa.int64()),
        ("embedding", pa.list_(pa.float32())),
        ("label", pa.int32()),
    ]
)
POINTS_STRATEGY = st.lists(
    st.tuples(st.integers(-4, 4), st.integers(-4, 4)), min_size=1, max_size=60
)


def nearest(subvector: list[int], centroids: list[list[int]]) -> tuple[int, int]:
    return min(
        (sum((x - y) ** 2 for x, y in zip(subvector, centroid)), i)
        for i, centroid in enumerate(centroids)
    )


def brute_force_product_codes(rows: list[tuple]) -> list[tuple]:
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0], row[1]))
    width = len(rows[0][1]) // 8
    codes = [""] * len(rows)
    errors = [0] * len(rows)
    components = []
    for start in range(0, 8 * width, width):
        subvectors = [
            [math.floor(4096 * x) for x in row[1][start : start + width]]
            for row in rows
        ]
        centroids = subvectors[:16]
        for _ in range(6):
            clusters = [[] for _ in centroids]
            for subvector in subvectors:
                clusters[nearest(subvector, centroids)[1]].append(subvector)
            centroids = [
                [sum(xs) // len(cluster) for xs in zip(*cluster)] or previous
                for cluster, previous in zip(clusters, centroids)
            ]
        components += [str(x) for centroid in centroids for x in centroid]
        for i, subvector in enumerate(subvectors):
            distance, centroid_id = nearest(subvector, centroids)
            codes[i] += f"{centroid_id:02x}"
            errors[i] += distance
    error_by_label = Counter()
    digest = hashlib.sha256(",".join(components).encode()).hexdigest()
    for row, error in zip(rows, errors):
        error_by_label[row[2]] += error
    return [
        (row[0], code, error, error_by_label[row[2]], digest)
        for row, code, error in zip(rows, codes, errors)
    ]


@settings(deadline=None, max_examples=300)
@given(POINTS_STRATEGY, POINTS_STRATEGY, st.sampled_from([1, 3, 16]))
def test_assignments_and_sums_are_exact_despite_ties(points, centroids, leaf_size):
    tree = KDTree.from_bytes(KDTree.over(np.array(points), leaf_size).to_bytes())
    actual = assign(tree, np.array(centroids))
    expected = [nearest(point, centroids)[1] for point in points]
    totals = np.zeros((len(centroids), 3), int)
    for point, centroid_id in zip(points, expected):
        totals[centroid_id] += (1, *point)
    assert (
        actual.entries().tolist() == expected
        and actual.totals(len(centroids)).tolist() == totals.tolist()
    )


def test_clustered_points_are_mostly_assigned_at_node_level():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-4000, 4000, (16, 8))
    points = centroids[rng.integers(16, size=20_000)] + rng.integers(
        50, size=(20_000, 8)
    )
    assignment = assign(KDTree.over(points), centroids)
    assert len(assignment.points) < 2000 and len(assignment.nodes) < 500


def test_distances_are_exact_beyond_double_precision_and_raise_on_64_bit_overflow():
    large_coord = 2**30
    assert assign(
        KDTree.over(np.array([[0, 0]])), np.array([[large_coord, 1], [large_coord, 0]])
    ).entries().tolist() == [1]
    with pytest.raises(OverflowError):
        assign(KDTree.over(np.array([[0, 0]])), np.array([[4 * large_coord, 0]]))


@pytest.mark.parametrize(("size", "partitions"), [(3, 1), (300, 1), (300, 7)])
def test_edge_case_rows_match_brute_force_for_any_partitioning(spark, size, partitions):
    rng = np.random.default_rng(1)
    vectors = (rng.integers(-6, 6, (size, 16)) / 8192).tolist()
    rows = [
        (i - 5, vectors[i * (i % 3 > 0)], [None, 1, 2, 2][i % 4]) for i in range(size)
    ]
    rows += [rows[1], (rows[1][0], vectors[2], 7), (None, [1000.0] * 16, None)]
    invalid_vectors = [
        None,
        [],
        [0.0] * 15,
        [0.0] * 24,
        *([value, *[0.0] * 15] for value in (None, math.nan, math.inf, -math.inf)),
    ]
    embeddings = make_df(
        spark,
        [*((-9, vector, 1) for vector in invalid_vectors), *rows],
        EMBEDDINGS_SCHEMA,
    ).repartition(partitions)
    actual = queries.code_report(
        add_conflicting_columns(embeddings, "code", "error", "group", "key", "vector")
    )
    assert_same_rows(actual, brute_force_product_codes(rows))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, [])]])
def test_input_without_vectors_returns_no_rows(spark, rows):
    assert (
        collect_rows(queries.code_report(make_df(spark, rows, EMBEDDINGS_SCHEMA))) == []
    )


def test_reported_error_matches_reconstruction_error(spark):
    vectors = make_df(
        spark,
        enumerate((np.random.default_rng(2).integers(-64, 64, (200, 6)) / 64).tolist()),
        EMBEDDINGS_SCHEMA,
    )
    codebooks = train_codebooks(
        vectors, QuantisationConfig(parts=3, entries=5, rounds=2, scale=64)
    )
    encoded = encode_vectors(vectors, codebooks).withColumn(
        "decoded", decode(col("code.entries"), codebooks)
    )
    for vector, decoded, error in collect_rows(
        encoded, "embedding", "decoded", "code.error"
    ):
        assert sum((64 * (x - y)) ** 2 for x, y in zip(vector, decoded)) == error


def test_matches_brute_force_on_sample_tables(spark, sample_dir):
    rows = [tuple(row.values()) for row in read(sample_dir, "embeddings")]
    assert_same_rows(
        queries.compress_embeddings(spark, sample_dir), brute_force_product_codes(rows)
    )
