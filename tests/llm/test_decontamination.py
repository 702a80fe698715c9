"""Tests that decontamination matches benchmark items within the edit distance limit, with no false positives."""

from unittest.mock import Mock, patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from indexpanel.llm import decontamination, edit_distance, passage_index, queries, sieve
from indexpanel.llm.cgk import RandomWalks
from indexpanel.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    mark_contaminated,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_corpus_df,
    make_df,
    records,
    add_conflicting_columns,
)
from tests.support.brute_force import read
from tests.support.compare import collect_rows
from tests.support.running import configured, executed_plans

BENCHMARK_SCHEMA = pa.schema([("item_id", pa.int64()), ("text", pa.string())])


def min_edit_distance(item: list, text: list) -> int:
    costs = [0] * (len(text) + 1)
    for i, item_word in enumerate(item, 1):
        prev_costs, costs = costs, [i]
        for j, text_word in enumerate(text):
            costs.append(
                min(
                    prev_costs[j] + (item_word != text_word),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return min(costs)


@pytest.fixture
def search(spark):
    def find_matches(
        items: list[str], texts: list[str], max_edit_ratio: float = 0.2
    ) -> dict[tuple[int, int], int]:
        input_dfs = make_corpus_df(spark, texts), make_df(
            spark, enumerate(items), BENCHMARK_SCHEMA
        )
        matches_df = decontamination._find_matches(
            *input_dfs, MatchConfig(max_edit_ratio), "doc_id", "text"
        )
        return {
            (doc_id, item_id): edits
            for doc_id, item_id, edits in collect_rows(
                matches_df, "row.key", "item_id", "edits"
            )
        }

    return find_matches


@settings(deadline=None, max_examples=500)
@given(
    *[st.lists(st.integers(1, 3), min_size=1, max_size=16)] * 2,
    st.integers(0, 8),
    st.sampled_from([1, 3, 99]),
)
def test_bounded_edit_distance_is_exact_for_any_strip_height(
    item, text, max_edits, strip_rows
):
    with patch.object(edit_distance, "STRIP_ROWS", strip_rows):
        actual = edit_distance.bounded_edit_distance(
            np.array(item), np.array(text), max_edits
        )
    assert actual == (
        expected if (expected := min_edit_distance(item, text)) <= max_edits else None
    )


def test_cgk_embedding_maps_shift_to_small_hamming_distance():
    rng = np.random.default_rng(0)
    symbols = rng.integers(1, 1 << 63, 201).astype(np.uint64)
    embeddings = RandomWalks.draw(rng, 50, 200).embed(
        np.array([symbols[:-1], symbols[1:]])
    )
    assert np.median((embeddings[..., 0] != embeddings[..., 1]).mean(axis=0)) < 0.05


@pytest.mark.parametrize("share", [0.1, 0.2, 0.3])
def test_recall_at_max_edit_distance(search, share):
    generator = TextGenerator(0)
    items = [generator.text(generator.randrange(5, 90)) for _ in range(600)]
    edited_items = [
        generator.edited(item, int(len(item.split()) * share)) for item in items
    ]
    texts = [
        f"{generator.text(generator.choice([0, 30]))} {item} {generator.text(generator.choice([0, 30]))}"
        for item in edited_items
    ]
    matches = search(items, texts, share)
    assert sum((i, i) in matches for i in range(len(items))) >= 0.99 * len(items)
    assert all(
        edits == min_edit_distance(items[item_id].split(), texts[doc_id].split())
        for (doc_id, item_id), edits in matches.items()
    )


def test_matches_items_of_any_length_by_full_item_edit_distance(search):
    generator = TextGenerator(4)
    items = [
        "lonely",
        *(
            generator.text(size)
            for size in (2, 3, 4, *[1000] * 10, *[5000] * 10, 30_000)
        ),
    ]
    texts = [
        f"{generator.text(300)} {generator.edited(item, len(item.split()) // 5)} {generator.text(9)}"
        for item in items
    ]
    texts += [" ".join(items[-2].split()[:num_words]) for num_words in (4000, 3999)] + [
        " ".join(items[3].split()[:3])
    ]
    matches = search(items, texts)
    assert matches.pop((len(items), len(items) - 2)) == 1000
    assert sorted(matches) == [(i, i) for i in range(len(items))]


def test_mark_contaminated_matches_brute_force(spark):
    generator = TextGenerator(5)
    items = [generator.text(size) for size in (1, 3, 5, 9, 12, 20, 33, 49, 50, 70)]
    items += [generator.edited(items[-1], 2), f"{items[5]} tie", f"{items[5]} draw"]
    edited_items = [
        generator.edited(item, generator.randrange(len(item.split()) // 3 + 1))
        for item in items * 6
    ]
    texts = [
        f"{generator.text(generator.randrange(90))} {item} {generator.choice(edited_items)}"
        for item in edited_items
    ] + [None, ""]
    expected = []
    for text in texts:
        distances = [
            (min_edit_distance(item.split(), (text or "").split()), item_id)
            for item_id, item in enumerate(items)
        ]
        matches = sorted(
            (edits, item_id)
            for edits, item_id in distances
            if 5 * edits <= len(items[item_id].split())
        )
        expected.append(
            (
                bool(matches),
                len(matches),
                *(matches[0][::-1] if matches else (None, None)),
            )
        )
    result_df = mark_contaminated(
        make_corpus_df(spark, texts), make_df(spark, enumerate(items), BENCHMARK_SCHEMA)
    )
    assert [tuple(row.values())[1:] for row in records(result_df)] == expected


def test_saturated_filters_and_shuffle_join_give_same_matches_in_one_scan(
    spark, search, monkeypatch
):
    generator = TextGenerator(3)
    items = [generator.text(generator.randrange(5, 60)) for _ in range(100)]
    texts = [
        f"{generator.text(9)} {generator.edited(item, len(item.split()) // 5)} {generator.text(9)}"
        for item in items
    ]
    expected = search(items, texts)
    monkeypatch.setattr(sieve, "MOST_CELL_BITS", 1)
    monkeypatch.setattr(decontamination, "BROADCAST_ENTRIES", 0)
    monkeypatch.setattr("indexpanel.operators.joins.BROADCAST_BYTES", -1)
    with configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), executed_plans() as plans:
        assert search(items, texts) == expected
    assert sum("doc_id" in plan for plan in plans) == 1 and not any(
        "Broadcast" in plan for plan in plans
    )


def test_shared_prompt_yields_few_candidates_without_losing_recall(search, monkeypatch):
    generator = TextGenerator(6)
    prompt = generator.text(20)
    items = [
        f"{prompt} {generator.text(generator.randrange(9, 15))}" for _ in range(1000)
    ]
    texts = [generator.edited(item, len(item.split()) // 5) for item in items[:100]]
    texts += [f"{generator.text(20)} {prompt} {generator.text(20)}" for _ in range(20)]
    monkeypatch.setattr(
        decontamination,
        "join_summary",
        join_spy := Mock(wraps=decontamination.join_summary),
    )
    matches = search(items, texts)
    num_candidates = join_spy.call_args.args[0].count()
    assert sum((i, i) in matches for i in range(100)) >= 99

    monkeypatch.setattr(passage_index, "CROWDED_BUCKET", 10**6)
    assert search(items, texts).items() <= matches.items()
    assert join_spy.call_args.args[0].count() > 30 * num_candidates


def test_no_match_above_edit_limit_or_across_document_boundaries(search):
    words = TextGenerator(1).words(20)
    edited_variants = [
        [*words[:8], *["other"] * edits, *words[8 + edits :]] for edits in (4, 5)
    ]
    texts = [
        " ".join(tokens)
        for tokens in (*edited_variants, words[:10], words[10:], words[::-1])
    ]
    assert search([" ".join(words)], texts * 9) == {
        (doc_id, 0): 4 for doc_id in range(0, 45, 5)
    }


def test_matching_ignores_case_punctuation_and_whitespace(search):
    items = ["What is the élan of a made-up thing?", "这是一个编造的问题"]
    assert search(
        items, ["“WHAT is\nthe ÉLAN—of a made up thing”", "他说这是一个编造的问题吗"]
    ) == {(0, 0): 0, (1, 1): 0}


@pytest.mark.parametrize("broadcast_entries", [10**6, 0])
def test_edge_case_rows_in_documents_and_benchmark(
    spark, monkeypatch, broadcast_entries
):
    generator = TextGenerator(2)
    item_a = generator.text(30)
    item_b = generator.text(12)
    items_df = make_df(
        spark,
        [
            (7, item_a),
            (3, item_a),
            (3, item_a),
            (None, item_b),
            (4, None),
            (5, ""),
            (6, "?"),
        ],
        BENCHMARK_SCHEMA,
    )
    long_text = f"{generator.text(250_000)} {generator.edited(item_a, 1)}"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (21, item_a),
        (21, item_a),
        (22, f"{item_b} {item_a}"),
        (None, item_a),
    ]
    documents_df = add_conflicting_columns(
        make_df(spark, rows), "row", "item_id", "contaminated", "listed", "found"
    )
    monkeypatch.setattr(decontamination, "BROADCAST_ENTRIES", broadcast_entries)
    actual = [
        tuple(row.values())[1:4]
        for row in records(
            mark_contaminated(documents_df, add_conflicting_columns(items_df, "item"))
        )
    ]
    assert actual == [(False, 0, None)] * len(EDGE_CASE_TEXTS) + [(True, 1, 3)] * 3 + [
        (True, 2, None),
        (True, 1, 3),
    ]
    assert (
        records(drop_contaminated(documents_df, items_df))
        == records(documents_df)[: len(EDGE_CASE_TEXTS)]
    )


def test_empty_tables(spark):
    items_df = make_df(spark, [(1, "one two three four five")], BENCHMARK_SCHEMA)
    assert records(mark_contaminated(make_corpus_df(spark, []), items_df)) == []
    assert collect_rows(
        mark_contaminated(make_corpus_df(spark, ["one two"]), items_df.limit(0)),
        "contaminated",
    ) == [(False,)]


def test_on_sample_tables(spark, sample_dir):
    items = [
        " ".join(row["text"].lower().split()) for row in read(sample_dir, "benchmark")
    ]
    texts = {
        row["doc_id"]: " ".join(row["text"].lower().split())
        for row in read(sample_dir, "documents")
    }
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    actual = records(queries.benchmark_contamination(spark, sample_dir))
    assert (
        len(actual) == len(texts)
        and exact_match_ids
        and {row["doc_id"] for row in actual if row["edits"] == 0} == exact_match_ids
    )
