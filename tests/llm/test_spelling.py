"""Tests that spelling corrections and their roots match an all-pairs comparison. The misspellings are synthetic."""

import random
import re
from collections import Counter
from os.path import commonprefix

import pyarrow as pa
import pytest

from indexpanel.llm import queries
from indexpanel.llm.spelling import group_spellings, extract_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    make_df,
    add_conflicting_columns,
)
from tests.support.brute_force import read
from tests.support.compare import assert_same_rows, collect_rows


def is_within_one_edit(left: str, right: str) -> bool:
    if left == right or abs(len(left) - len(right)) > 1:
        return False
    prefix_length = len(commonprefix([left, right]))
    return (
        left[prefix_length + (len(left) >= len(right)) :]
        == right[prefix_length + (len(right) >= len(left)) :]
    )


def brute_force_corrections(
    counts: dict[str, int], min_length: int = 5, min_count: int = 3
) -> list[tuple]:
    counts = {
        word: n
        for word, n in counts.items()
        if len(word) >= min_length and n >= min_count
    }
    neighbours = {
        word: sorted(
            (-counts[other], other)
            for other in counts
            if is_within_one_edit(word, other)
        )
        for word in counts
    }
    corrections = {
        word: candidates[0][1]
        for word, candidates in neighbours.items()
        if candidates and -candidates[0][0] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(corrections.get(word)),
        )
        for word, n in counts.items()
    ]


def _make_occurrences_df(spark, counts: dict):
    return spark.createDataFrame(
        pa.table({"word": pa.array(Counter(counts).elements(), pa.string())})
    )


def test_groups_spellings_in_worked_example(spark):
    counts = {
        "colour": 24,
        "color": 12,
        "colors": 6,
        "collor": 7,
        "dolor": 12,
        "molor": 3,
        "colo": 99,
        "coloor": 2,
    }
    assert sorted(
        collect_rows(group_spellings(_make_occurrences_df(spark, counts)))
    ) == [
        ("collor", None, "collor", 7, 1, None),
        ("color", "colour", "colour", 12, 5, 24),
        ("colors", "color", "colour", 6, 1, 12),
        ("colour", None, "colour", 24, 1, None),
        ("dolor", None, "dolor", 12, 2, None),
        ("molor", "color", "colour", 3, 2, 12),
    ]


def test_dense_vocabulary_with_double_letters_ties_and_long_chain(spark):
    rng = random.Random(0)
    words = ["".join(rng.choices("aé$😀", k=rng.randrange(1, 7))) for _ in range(900)]
    counts = {word: rng.choice([1, 2, 2, 4, 8, 9]) for word in words} | {
        "z" * size: 2**size for size in range(1, 13)
    }
    actual = group_spellings(
        _make_occurrences_df(spark, {**counts, None: 5, "": 5, "a a": 5}),
        min_length=1,
        min_count=2,
    )
    assert_same_rows(actual, brute_force_corrections(counts, min_length=1, min_count=2))


def test_long_words_match_at_any_edit_position(spark):
    rng, counts = random.Random(1), {}
    for size in (31, 32, 33, 64, 65, 50_000):
        word = "".join(rng.choices("abé", k=size))
        for i in {0, 1, 30, min(31, size - 1), size // 2, size - 31, size - 1}:
            counts |= {
                word[:i] + replacement + word[i + 1 :]: 3
                for replacement in ("", "x", "y" + word[i])
            }
        counts[word] = 6
    assert_same_rows(
        group_spellings(_make_occurrences_df(spark, counts)),
        brute_force_corrections(counts),
    )


def test_handles_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "ÉTUDE Étude,étude9ÉtudE four"),
        *[(9, "étude aa×bb Āabcd")] * 6,
    ]
    documents = add_conflicting_columns(
        make_df(spark, [*rows, (10, "again " * 200_000)]), "word", "n"
    )
    expected = brute_force_corrections(
        {"Étude": 3, "étude": 7, "aa×bb": 6, "again": 200_000}
    )
    assert_same_rows(
        group_spellings(
            add_conflicting_columns(extract_words(documents), "n", "rank", "form")
        ),
        expected,
    )
    assert collect_rows(group_spellings(extract_words(make_corpus_df(spark, [])))) == []


def test_dominance_that_allows_cycles_raises(spark):
    with pytest.raises(ValueError):
        group_spellings(_make_occurrences_df(spark, {}), dominance=1)


def test_matches_brute_force_on_sample_tables(spark, sample_root):
    data_dir = str(sample_root / "sf0.001")
    texts = (
        row["text"].encode().lower().decode() for row in read(data_dir, "documents")
    )
    counts = Counter(word for text in texts for word in re.findall("[a-zÀ-ÿ]+", text))
    assert_same_rows(
        queries.spelling_variants(spark, data_dir), brute_force_corrections(counts)
    )
