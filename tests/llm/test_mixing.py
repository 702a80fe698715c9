"""Tests for per-source mixing targets and the randomised rounding that meets them."""

import math
import struct
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from indexpanel.llm import queries
from indexpanel.llm.mixing import Recipe, mix_sources, plan_mix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_df,
    records,
    add_conflicting_columns,
    split_words,
)
from tests.support.brute_force import read
from tests.support.compare import collect_rows
from tests.support.running import executed_plans


def _compute_targets(sizes: dict, share: float = 1.5) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}, {}
    while True:
        remaining = share * sum(sizes.values()) - sum(capped.values())
        targets = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        if not (
            over_cap := [name for name in targets if targets[name] > 2 * sizes[name]]
        ):
            return capped | targets
        capped |= {name: 2 * sizes[name] for name in over_cap}
        weights = {
            name: weight for name, weight in weights.items() if name not in over_cap
        }


def _assert_meets_targets(plan_rows: list[dict], documents: list[dict]) -> None:
    by_source = defaultdict(list)
    for row, document in zip(
        plan_rows, sorted(documents, key=lambda doc: doc["doc_id"]), strict=True
    ):
        assert (
            row["size"] == len(split_words(document["text"]))
            and 0 <= row["copies"] <= 2
        )
        by_source[document["source"]].append(row)
    sizes = {name: sum(row["size"] for row in rows) for name, rows in by_source.items()}
    for name, target in _compute_targets(sizes).items():
        rows = by_source[name]
        assert all(
            (row["source_size"], row["target"]) == (sizes[name], pytest.approx(target))
            for row in rows
        )
        sampled_size = sum(row["size"] * row["copies"] for row in rows)
        assert abs(sampled_size - target) <= max(row["size"] for row in rows) / 2 + 0.01


def test_deep_tree_is_deterministic_and_within_half_a_document_of_targets(spark):
    rng = np.random.default_rng(0)
    sources = ["hot"] * 6 + ["Z", "a", "é", "￿", "😀", "", "null", None]
    rows = [
        (i, "w " * rng.integers(0, 50), None, sources[rng.integers(14)])
        for i in range(3000)
    ]
    rows += [
        (5000 + i, text, None, "odd")
        for i, text in enumerate([*EDGE_CASE_TEXTS, "w " * 200_000])
    ]
    documents = make_df(spark, [*rows, (9000, None, None, "wordless")])
    config = Recipe((3, 1, 2), total_share=1.5, group_size=5)
    actual = records(plan_mix(documents, config))
    _assert_meets_targets(actual, records(documents))
    assert records(plan_mix(documents.repartition(3), config)) == actual


def _unsigned_xxhash64(*values: bytes) -> int:
    """Return Spark's xxhash64 of the values as an unsigned integer."""
    seed = 42
    for value in values:
        seed = xxhash.xxh64_intdigest(value, seed)
    return seed


def _expected_extra_copies(
    source: str | None, sizes: dict, probability: float, group_size: int
) -> set:
    """Return the keys in one source that get an extra copy under pairwise (pivotal) rounding.

    Uses the same random draws and group assignment as the operator.
    """
    source_key = b"null" if source is None else f"+{source}".encode()
    hashes = {
        key: _unsigned_xxhash64(
            bytes(4), *([] if key is None else [struct.pack("<q", key)])
        )
        for key in sizes
    }
    signed_hashes = {key: value - (value >> 63 << 64) for key, value in hashes.items()}
    capacity = {
        key: size * 10**6 for key, size in sizes.items() if size and probability
    }
    mass = {key: math.floor(capacity[key] * probability + 0.5) for key in capacity}
    groups = {
        key: signed_hashes[key] % math.ceil(len(sizes) / group_size) for key in capacity
    }
    for level in range(1, 9):
        pivots = {}
        for key in sorted(
            groups, key=lambda k: (capacity[k], signed_hashes[k]), reverse=True
        ):
            pivot = pivots.setdefault(groups[key], key)
            if pivot != key:
                gain = min(capacity[pivot] - mass[pivot], mass[key])
                loss = min(mass[pivot], capacity[key] - mass[key])
                draw = (
                    _unsigned_xxhash64(
                        source_key,
                        struct.pack("<q", signed_hashes[key]),
                        struct.pack("<i", level),
                    )
                    >> 11
                ) / 2**53
                delta = gain if draw * (gain + loss) < loss else -loss
                mass[pivot], mass[key] = mass[pivot] + delta, mass[key] - delta
                pivots[groups[key]] = (
                    key if mass[pivot] in (0, capacity[pivot]) else pivot
                )
        groups = {key: group_id // group_size for group_id, key in pivots.items()}
    return {key for key in capacity if 2 * mass[key] >= capacity[key]}


def test_copies_match_reference_pairwise_rounding(spark):
    rng = np.random.default_rng(1)
    texts = [*("w " * size for size in rng.integers(0, 6, 150)), *EDGE_CASE_TEXTS]
    rows = [
        (i or None, text, None, ["a", "a", "a", "b", None][i % 5])
        for i, text in enumerate(texts)
    ]
    sizes, expected = defaultdict(dict), {}
    for key, text, _, source in rows:
        sizes[source][key] = len(split_words(text))
    for source, target in _compute_targets(
        {name: sum(doc_sizes.values()) for name, doc_sizes in sizes.items()}, share=1.1
    ).items():
        base_copies, probability = divmod(target / sum(sizes[source].values()), 1)
        extra_keys = _expected_extra_copies(
            source, sizes[source], probability, group_size=4
        )
        expected |= {key: base_copies + (key in extra_keys) for key in sizes[source]}
    plan = plan_mix(
        make_df(spark, rows), Recipe((3, 1, 2), total_share=1.1, group_size=4)
    )
    assert dict(collect_rows(plan, "doc_id", "copies")) == expected


def test_sampling_probability_is_independent_of_document_length(spark):
    documents = make_df(
        spark, [(i, "w " * (1, 30)[i % 2], None, "only") for i in range(8000)]
    )
    copies = np.array(
        [
            row["copies"]
            for row in records(plan_mix(documents, Recipe([1], total_share=0.3)))
        ]
    )
    assert [copies[::2].mean(), copies[1::2].mean()] == pytest.approx(
        [0.3, 0.3], abs=0.025
    )


def test_mix_repeats_or_drops_rows_and_preserves_columns(spark):
    rows = [(1, "a b", None, "kept")] * 2 + [
        (None, "c d e f", None, None),
        (3, "g " * 8, None, "cut"),
    ]
    documents = add_conflicting_columns(
        make_df(spark, rows), "copies", "unit", "size", "target"
    )
    mixed = mix_sources(documents, Recipe({"kept": 1, None: 5}))
    assert mixed.columns == documents.columns
    assert Counter(collect_rows(mixed, "doc_id", "copies")) == {
        (1, "extra"): 4,
        (None, "extra"): 2,
    }


def test_empty_input_returns_no_rows(spark):
    assert records(plan_mix(make_df(spark, []), queries.MIX_CONFIG)) == []


@pytest.mark.parametrize(
    "mistake",
    [{"weights": []}, {"weights": [1, -1]}, {"weights": [1], "group_size": 1}],
)
def test_invalid_config_raises(mistake):
    with pytest.raises(ValueError):
        Recipe(**mistake)


def test_meets_targets_on_sample_tables_without_python_udfs(spark, sample_dir):
    with executed_plans() as plans:
        actual = records(queries.source_mix(spark, sample_dir))
    _assert_meets_targets(actual, read(sample_dir, "documents"))
    assert all(row["taken"] == row["size"] * row["copies"] for row in actual)
    assert plans and not any(
        keyword in plan for plan in plans for keyword in ("Python", "Arrow", "Pandas")
    )
