"""Tests that the classifier trains only on its sample and generalises. The low-quality texts are synthetic."""

import zlib
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from indexpanel.llm import queries
from indexpanel.llm.quality_model import (
    HashedFeatures,
    TrainingConfig,
    fit_quality_model,
    score_quality,
    sample_training_data,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_corpus_df,
    make_df,
    records,
    add_conflicting_columns,
    split_words,
)
from tests.support.brute_force import read

LABELS_SCHEMA = pa.schema([("doc_id", pa.int64()), ("quality", pa.int32())])


def _make_training_texts(generator: TextGenerator, count: int) -> list[str]:
    """Return clean texts at odd indices and texts with repeated words or symbol noise at even indices."""
    transforms = [lambda word: f"{word} " * 4, str, lambda word: f"{word}~~", str]
    return [" ".join(map(transforms[i % 4], generator.words(40))) for i in range(count)]


def test_scoring_averages_the_same_features_as_training():
    features = HashedFeatures(
        pa.array(["to be or not to be be", "", "é😀 x", " "]), 1000
    )
    values = np.random.default_rng(0).normal(size=1000)
    assert features.means(values) == pytest.approx(
        [frequencies @ values[buckets] for buckets, frequencies in features.bags()]
    )
    assert (
        features.means(values)[2]
        == HashedFeatures(pa.array(["é😀 x"]), 1000).means(values)[0]
    )


def _reference_features(text: str | None, n_buckets: int) -> np.ndarray:
    """Return the relative frequency of each hash bucket over words, word bigrams and character 3- and 4-grams."""
    multiplier, hashes, prev_hash, counts = (
        0x9E3779B97F4A7C15,
        [],
        0,
        np.zeros(n_buckets),
    )
    for word in split_words(text):
        word_hash, code_points = xxhash.xxh3_64_intdigest(word.encode()), [
            *map(ord, f" {word} ")
        ]
        ngrams = [
            code_points[i : i + size]
            for size in (3, 4)
            for i in range(len(code_points) - size + 1)
        ]
        hashes += [
            word_hash,
            (
                1
                if prev_hash == word_hash
                else (prev_hash * multiplier + word_hash) * multiplier
            ),
        ]
        hashes += [
            reduce(lambda acc, code_point: acc * multiplier + code_point, ngram)
            for ngram in ngrams
        ]
        prev_hash = word_hash
    for value in (raw_hash % 2**64 for raw_hash in hashes):
        mixed = (value ^ value >> 32) * multiplier % 2**64
        counts[((mixed ^ mixed >> 29) >> 32) * n_buckets >> 32] += 1
    return counts / max(len(hashes), 1)


def test_scores_match_reference_features_and_dense_gradient_descent(spark):
    texts = [
        *_make_training_texts(TextGenerator(2), 12),
        *EDGE_CASE_TEXTS,
        "twice",
        "twice",
    ]
    config = TrainingConfig(buckets=500, epochs=3)
    documents = make_corpus_df(spark, texts)
    labels = make_df(spark, [(i, i % 2) for i in range(4, len(texts))], LABELS_SCHEMA)
    examples = records(
        sample_training_data(documents, labels, config, "doc_id", "text", "quality"),
        "draw",
    )
    assert {(row["text"], row["label"]) for row in examples} == {
        (x or "", i % 2) for i, x in enumerate(texts[4:])
    }

    rng = np.random.default_rng(0)
    embeddings, weights, bias = (
        np.zeros((500, 8)),
        rng.normal(0, 8**-0.5, (8, 2)),
        np.zeros(2),
    )

    def predict_proba(features: np.ndarray) -> np.ndarray:
        exp_logits = np.exp(features @ embeddings @ weights + bias)
        return exp_logits / exp_logits.sum()

    shuffled = [examples[i] for _ in range(3) for i in rng.permutation(len(examples))]
    for step, example in enumerate(shuffled):
        features = _reference_features(example["text"], 500)
        error = (
            (np.eye(2)[example["label"]] - predict_proba(features))
            * 0.1
            * (1 - step / len(shuffled))
        )
        updates = np.outer(features, weights @ error) / (
            features @ features or 1
        ), np.outer(features @ embeddings, error)
        embeddings, weights, bias = (
            embeddings + updates[0],
            weights + updates[1],
            bias + error,
        )
    scored = records(
        score_quality(documents, fit_quality_model(documents, labels, config))
    )
    expected = [predict_proba(_reference_features(text, 500))[1] for text in texts]
    assert [row["quality_score"] for row in scored] == pytest.approx(expected, abs=1e-5)


def test_handles_unseen_words_and_edge_case_rows(spark):
    generator = TextGenerator(0)
    documents = add_conflicting_columns(
        make_corpus_df(spark, [*_make_training_texts(generator, 200), None]),
        "label",
        "key",
        "quality",
        "draw",
    )
    label_rows = [(i, i % 2) for i in range(201)] + [
        (0, 0),
        (None, 1),
        (1, None),
        (3, 7),
        (999, 1),
    ]
    model = fit_quality_model(documents, make_df(spark, label_rows, LABELS_SCHEMA))
    refitted_model = fit_quality_model(
        documents.repartition(5), make_df(spark, label_rows[::-1], LABELS_SCHEMA)
    )
    assert all(map(np.array_equal, model, refitted_model))

    rows = [
        *enumerate(
            [
                *_make_training_texts(generator, 41),
                generator.text(300_000),
                *EDGE_CASE_TEXTS,
            ]
        ),
        (None, ""),
        (None, ""),
    ]
    scored = score_quality(
        add_conflicting_columns(make_df(spark, rows), "quality_score"), model
    )
    scores = [row["quality_score"] for row in records(scored)]
    assert [score >= 0.7 for score in scores[:42]] == [i % 2 == 1 for i in range(42)]
    assert (
        len(scores) == len(rows)
        and all(0 <= score <= 1 for score in scores)
        and scores[42] == scores[-1]
    )


@pytest.mark.parametrize(
    ("bound", "rows"), [({"max_rows": 7}, 7), ({"max_bytes": 35}, 3), ({}, 50)]
)
def test_training_sample_is_bounded_and_deduplicated(spark, bound, rows):
    documents = make_corpus_df(spark, [f"text {i % 50:05d}" for i in range(150)])
    labels = make_df(spark, [(i, 1) for i in range(150)], LABELS_SCHEMA)
    assert (
        sample_training_data(
            documents, labels, TrainingConfig(**bound), "doc_id", "text", "quality"
        ).count()
        == rows
    )


def test_handles_empty_input(spark):
    model = fit_quality_model(
        make_corpus_df(spark, []), make_df(spark, [], LABELS_SCHEMA)
    )
    assert [
        row["quality_score"]
        for row in records(score_quality(make_corpus_df(spark, ["a", None]), model))
    ] == [0.5, 0.5]
    assert records(score_quality(make_corpus_df(spark, []), model)) == []


def test_held_out_accuracy_on_sample_tables(spark, sample_dir):
    true_labels = {row["doc_id"]: row["quality"] for row in read(sample_dir, "labels")}
    actual = records(queries.predict_quality(spark, sample_dir))
    assert all(row["predicted"] == (row["score"] >= 0.7) for row in actual)
    for label in (0, 1):
        predictions = [
            row["predicted"]
            for row in actual
            if row["held_out"] and true_labels.get(row["doc_id"]) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    make_corpus_df(spark, _make_training_texts(TextGenerator(1), 40)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    held_out = [(i, i % 2) for i in range(40) if zlib.crc32(b"%d" % i) % 4 == 2]
    make_df(spark, held_out, LABELS_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    assert {
        row["score"] for row in records(queries.predict_quality(spark, str(tmp_path)))
    } == {0.5}
