"""Tests that the Jaccard join finds the same links and clusters as a brute-force all-pairs comparison."""

from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from indexpanel.llm import crowds, exact_links, queries
from indexpanel.llm.arrays import rebatch_by_group
from indexpanel.llm.chosen_path import SimilarityConfig
from indexpanel.llm.components import connected_components
from indexpanel.llm.jaccard_join import drop_near_duplicates, jaccard_join
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    brute_force_clusters,
    make_corpus_df,
    make_df,
    records,
    add_conflicting_columns,
)
from tests.support.brute_force import read
from tests.support.compare import collect_rows


def _collect_clusters(df) -> list[tuple]:
    return [(row["class_id"], row["n_links"]) for row in records(df)]


@pytest.fixture
def compared(monkeypatch) -> Mock:
    """Shrink the tile sizes and return a spy that records the dense group members sent for pairwise comparison."""
    monkeypatch.setattr(exact_links, "TILE_SHINGLES", 30_000)
    monkeypatch.setattr(crowds, "TILE_MEMBERS", 50)
    monkeypatch.setattr(crowds, "STRIP_MEMBERS", 16)
    monkeypatch.setattr(crowds, "in_blocks", Mock(wraps=crowds.in_blocks))
    return crowds.in_blocks


@pytest.mark.parametrize(
    "crowd_tiles", [0, 4, 1000], ids=["only crowds", "some crowds", "no crowds"]
)
def test_dense_groups_chains_and_shared_passages_match_brute_force(
    spark, monkeypatch, compared, crowd_tiles
):
    generator = TextGenerator(0)
    original = generator.text(150)
    passage = generator.text(60)
    long_text = generator.text(30_000)
    chain = generator.words(700)
    texts = [generator.edited(original, generator.randrange(5)) for _ in range(200)] + [
        original.upper()
    ] * 100
    texts += [
        f"{generator.text(generator.randrange(2, 60))} {passage}" for _ in range(100)
    ]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 600, 10)]
    texts += [
        long_text,
        generator.edited(long_text, 300),
        *EDGE_CASE_TEXTS,
        "A",
        "a b",
        "b a",
    ]
    generator.shuffle(texts)
    monkeypatch.setattr(exact_links, "CROWD_TILES", crowd_tiles)
    assert _collect_clusters(
        jaccard_join(make_corpus_df(spark, texts), SimilarityConfig(bucket_size=8))
    ) == brute_force_clusters(texts)


def test_links_high_similarity_group_without_pairwise_comparison(spark, compared):
    generator = TextGenerator(3)
    original = generator.text(150)
    texts = [generator.edited(original, 1) for _ in range(1000)] + [
        generator.text(50) for _ in range(2000)
    ]
    assert _collect_clusters(jaccard_join(make_corpus_df(spark, texts))) == [
        (0, 999)
    ] * 1000 + [(i, 0) for i in range(1000, 3000)]
    assert compared.call_args.args[0].count() == 0


def test_deduplicates_low_similarity_group_without_all_pairs_comparison(
    spark, compared
):
    generator = TextGenerator(4)
    original = generator.text(150)
    # A copy with three edits links to the original but rarely to another copy. Six edits put it below the threshold.
    texts = [generator.edited(original, 3) for _ in range(700)]
    texts += [generator.edited(text, 2) for text in texts[:10]] + [
        generator.edited(original, 6) for _ in range(10)
    ]
    texts += [original, *(generator.text(50) for _ in range(100))]
    retained_ids = [
        row["doc_id"]
        for row in records(drop_near_duplicates(make_corpus_df(spark, texts)))
    ]
    assert retained_ids == sorted(
        {cluster_id for cluster_id, _ in brute_force_clusters(texts)}
    )
    # Only the single tile of outliers is compared against the other tiles.
    assert set(
        collect_rows(compared.call_args.args[0].filter("tiles > 1"), "front")
    ) == {(1,)}


def test_shuffle_size_is_linear_for_low_similarity_group_without_original(
    spark, compared
):
    generator = TextGenerator(5)
    shuffle_row_counts = []
    original = generator.text(150)
    for size in (300, 1200):
        texts = [
            generator.edited(original, generator.choice([2, 3])) for _ in range(size)
        ]
        expected = brute_force_clusters(texts)
        assert _collect_clusters(jaccard_join(make_corpus_df(spark, texts))) == expected
        blocks_df = compared(*compared.call_args.args)
        assert "text" not in blocks_df.columns
        shuffle_row_counts.append(blocks_df.count())
    assert shuffle_row_counts[1] <= 5 * shuffle_row_counts[0]
    retained_ids = [
        row["doc_id"]
        for row in records(drop_near_duplicates(make_corpus_df(spark, texts)))
    ]
    assert retained_ids == sorted({cluster_id for cluster_id, _ in expected})


@pytest.mark.parametrize(
    ("threshold", "width", "crowd_tiles"), [(0.8, 5, 4), (0.8, 5, 0), (0.5, 2, 4)]
)
def test_links_pairs_at_threshold_but_not_below(
    spark, monkeypatch, threshold, width, crowd_tiles
):
    monkeypatch.setattr(exact_links, "CROWD_TILES", crowd_tiles)
    generator = TextGenerator(1)
    texts = []
    expected = []
    for pair_index in range(400):
        words = [f"{word}{i}" for i, word in enumerate(generator.words(99 + width))]
        is_linked = pair_index % 2
        texts += [
            " ".join(words),
            " ".join(words[: round(100 * threshold) + width - 2 + is_linked]),
        ]
        expected += [
            (2 * pair_index, is_linked),
            (2 * pair_index + 1 - is_linked, is_linked),
        ]
    assert (
        _collect_clusters(
            jaccard_join(
                make_corpus_df(spark, texts), SimilarityConfig(threshold, width)
            )
        )
        == expected
    )


def test_keeps_one_row_per_cluster_with_duplicate_and_null_keys(spark):
    generator = TextGenerator(2)
    text_a, text_b, text_c, text_d = (generator.text(200) for _ in range(4))
    rows = [
        (1, text_a),
        (1, text_a),
        (2, generator.edited(text_a, 1)),
        (2, text_b),
        (None, text_c),
        (3, text_c),
        (None, text_d),
    ]
    documents_df = add_conflicting_columns(
        make_df(spark, [*rows, (4, None), (5, "")]), "row", "listed", "node", "class_id"
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    expected = [(1, text_a), (2, text_b), (None, text_c), (None, text_d), (4, None)]
    assert sorted(collect_rows(deduplicated_df, "doc_id", "text"), key=str) == sorted(
        expected, key=str
    )


def test_empty_table_returns_no_rows(spark):
    assert records(jaccard_join(make_corpus_df(spark, []))) == []


def test_run_count_increases_with_recall_and_depth():
    assert (
        SimilarityConfig(recall=0.9).runs()
        < SimilarityConfig().runs()
        < SimilarityConfig(max_depth=15).runs()
    )
    assert SimilarityConfig(threshold=1).runs() == 1
    with pytest.raises(ValueError):
        SimilarityConfig(recall=1)


def test_connected_components_of_permuted_path_and_star_graphs(spark):
    path = np.random.default_rng(0).permutation(200).tolist()
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [
        (999, leaf) for leaf in range(500, 999)
    ]
    components_df = connected_components(
        make_df(spark, edges, pa.schema([("node", pa.int64()), ("label", pa.int64())]))
    )
    assert sorted(collect_rows(components_df)) == [
        (node, 0) for node in range(1, 200)
    ] + [(node, 500) for node in range(501, 1000)]


def test_rebatch_by_group_merges_groups_that_span_batches():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1], [1, 2], [2], [3, 4, 4])
    ]
    rebatched = [
        (batch["key"].to_pylist(), offsets.tolist())
        for batch, offsets in rebatch_by_group(batches, ["key"])
    ]
    assert rebatched == [([1, 1, 1], [0, 3]), ([2, 2, 3], [0, 2, 3]), ([4, 4], [0, 2])]


def test_on_sample_tables(spark, sample_root):
    data_dir = str(sample_root / "sf0.01")
    documents = sorted(read(data_dir, "documents"), key=lambda row: row["doc_id"])
    expected = brute_force_clusters([row["text"] for row in documents])
    actual = _collect_clusters(queries.near_duplicate_classes(spark, data_dir))
    assert actual == [
        (documents[root_index]["doc_id"], num_links)
        for root_index, num_links in expected
    ]
