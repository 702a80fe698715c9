"""Tests that the filter keeps every window sharing enough n-grams with one passage and rejects most unrelated text."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from indexpanel.llm import sieve
from indexpanel.llm.cgk import MAX_PASSAGE_WORDS, build_length_bands
from indexpanel.llm.decontamination import texts_to_symbols
from indexpanel.llm.window_filter import WindowFilter
from tests.llm.support import TextGenerator


def promising(spark, passages: list[str], texts: list[str]) -> list[tuple]:
    """Return each length band with the (text index, word offset) pairs of its candidate windows."""
    passages_df = spark.createDataFrame(
        pa.table({"symbols": texts_to_symbols(pa.array(passages)).to_lists()})
    )
    length_counts = Counter(len(passage.split()) for passage in passages)
    sequences = texts_to_symbols(pa.array(texts))
    candidates = []
    for band, starts in WindowFilter.of(
        passages_df, length_counts, build_length_bands(length_counts, 0.2, 0.99, 0)
    ).promising(sequences):
        text_indices = sequences.owners(starts)
        candidates.append(
            (
                band,
                set(
                    zip(
                        text_indices.tolist(),
                        (starts - sequences.offsets[text_indices]).tolist(),
                    )
                ),
            )
        )
    return candidates


def get_ngrams(words: list[str], n: int) -> list[tuple]:
    return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]


def passes_ngram_filter(window: list[str], passage: list[str], band) -> bool:
    return band.width <= len(passage) <= band.longest and all(
        sum(map(set(get_ngrams(passage, n)).__contains__, get_ngrams(window, n)))
        >= band.width - n + 1 - n * band.most_edits
        for n in {min(band.width, 2), min(band.width, 3)}
    )


@pytest.mark.parametrize("cell_bits", [1, sieve.MOST_CELL_BITS])
def test_no_false_negatives_even_when_filter_is_saturated(
    spark, monkeypatch, cell_bits
):
    generator = TextGenerator(0)
    passages = [generator.text(size) for size in range(1, MAX_PASSAGE_WORDS + 1)]
    texts = [
        f"{generator.text(3)} {generator.edited(passage, len(passage.split()) // 5)}"
        for passage in passages
    ]
    # Repeating a passage pushes one group's running count well past the range of a byte.
    texts += ["", " ".join([passages[-1]] * 20), *passages]
    monkeypatch.setattr(sieve, "MOST_CELL_BITS", cell_bits)
    for band, candidates in promising(spark, passages, texts):
        expected = {
            (text_index, offset)
            for text_index, words in enumerate(map(str.split, texts))
            for offset in range(len(words))
            if any(
                passes_ngram_filter(
                    words[offset : offset + band.width], passage.split(), band
                )
                for passage in passages
            )
        }
        assert expected and expected <= candidates


def test_rejects_unrelated_text_despite_high_overall_bigram_overlap(spark):
    rng = np.random.default_rng(1)

    def make_random_texts(n_texts: int, n_words: int) -> list[str]:
        return [
            " ".join(f"w{word}" for word in text)
            for text in rng.integers(150, size=(n_texts, n_words))
        ]

    passages = make_random_texts(4000, 35) + make_random_texts(10, 5)
    texts = make_random_texts(20, 1000)
    bigrams = {
        bigram for passage in passages for bigram in get_ngrams(passage.split(), 2)
    }
    assert (
        np.mean([bigram in bigrams for bigram in get_ngrams(texts[0].split(), 2)])
        > 0.98
    )
    assert all(
        len(candidates) < 0.01 * 20_000
        for _, candidates in promising(spark, passages, texts)
    )
