"""Train and apply a fastText-style binary classifier for text quality.

Words, word bigrams and character n-grams within words are hashed into an embedding table. A text is represented by the
mean of its embeddings, which a softmax layer maps to the probabilities of labels 0 and 1. The table and the layer are
trained jointly by stochastic gradient descent (SGD) on a bounded sample. Scoring needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, xxhash64

from indexpanel.llm.arrays import (
    HASH_MULTIPLIER,
    sizes_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    mix_hashes,
)
from indexpanel.llm.texts import (
    iter_chunks,
    code_points,
    map_texts,
    split_words,
    sanitise_text,
)

_NGRAM_SIZES = (3, 4)

# All bigrams of two identical words share this hash, so repetition is also detected for words not seen in training.
_REPEATED_WORD_FEATURE = 1


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. The hash-based sample is capped at ``max_rows`` whole texts and ``max_bytes`` in total."""

    max_rows: int = 6000
    max_bytes: int = 32 << 20
    buckets: int = 1 << 18
    dimensions: int = 8
    epochs: int = 4
    learning_rate: float = 0.1
    seed: int = 0


class QualityModel(NamedTuple):
    """Model weights. A text's logits are the mean of its ``embeddings`` rows, times ``output``, plus ``bias``."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> QualityModel:
    """Train the classifier on the documents whose ``key`` has a ``label`` of 0 or 1 in ``labels``.

    Null keys and other labels are ignored. Examples are deduplicated by text and label. The model does not depend on
    row order, and with no examples it scores every text 0.5.
    """
    sample = (
        sample_training_data(documents, labels, config, key, text, label)
        .toArrow()
        .sort_by("draw")
    )
    texts = sample["text"].combine_chunks()
    bags = [
        bag
        for chunk in iter_chunks(texts)
        for bag in HashedFeatures(texts[chunk], config.buckets).bags()
    ]
    return _run_gradient_descent(bags, sample["label"].to_numpy(), config)


def score_quality(
    documents: DataFrame, model: QualityModel, *, text: str = "text"
) -> DataFrame:
    """Add ``quality_score``, the predicted probability of label 1.

    A null or empty text has no features, so its score depends only on the bias. Texts are never truncated. Rows are
    scored independently, so duplicates are preserved. Other columns pass through, but an existing ``quality_score``
    column is replaced.
    """
    # Averaging and the output layer are both linear, so tasks only need each bucket's weight in the log-odds of label 1.
    logit_contrast = np.array([-1, 1], np.float32)
    score_fn = partial(
        _score_texts,
        model.embeddings @ model.output @ logit_contrast,
        float(model.bias @ logit_contrast),
    )
    return documents.withColumn("quality_score", map_texts(score_fn, text, "double"))


def sample_training_data(
    documents: DataFrame,
    labels: DataFrame,
    config: TrainingConfig,
    key: str,
    text: str,
    label: str,
) -> DataFrame:
    """Sample examples by hash and size, then join their texts back, to avoid shuffling the corpus."""
    texts = documents.select(col(key).alias("key"), sanitise_text(text).alias("text"))
    texts = texts.withColumn("fingerprint", xxhash64("text"))
    labels_df = labels.select(
        col(key).alias("key"), col(label).try_cast("int").alias("label")
    )
    sampled_df = (
        texts.select("key", "fingerprint", octet_length("text").alias("bytes"))
        .join(labels_df.filter(col("label").isin(0, 1)).distinct(), "key")
        .select(
            xxhash64("fingerprint", "label", lit(config.seed)).alias("draw"),
            "fingerprint",
            "label",
            "bytes",
        )
        .filter(col("bytes") <= config.max_bytes)
        .distinct()
        .orderBy("draw")
        .limit(config.max_rows)
        .withColumn("bytes", F.sum("bytes").over(Window.orderBy("draw")))
        .filter(col("bytes") <= config.max_bytes)
    )
    return (
        texts.join(broadcast(sampled_df), "fingerprint")
        .select("draw", "label", "text")
        .distinct()
    )


class HashedFeatures:
    """Hashed feature buckets for a batch of texts. Subword features are computed once per distinct word."""

    def __init__(self, texts: pa.Array, buckets: int):
        self.words = split_words(texts)
        word_hashes = self.words.vocabulary_hashes()
        chars, offsets = code_points(self.words.vocabulary)
        char_word_ids = offsets_to_parent_indices(offsets)
        hashes = [word_hashes]
        word_ids = [np.arange(len(word_hashes))]
        rolling_hashes = chars.astype(np.uint64)
        for shift in range(1, max(_NGRAM_SIZES)):
            rolling_hashes = rolling_hashes[:-1] * HASH_MULTIPLIER + chars[shift:]
            if shift + 1 in _NGRAM_SIZES:
                within_word = char_word_ids[:-shift] == char_word_ids[shift:]
                hashes.append(rolling_hashes[within_word])
                word_ids.append(char_word_ids[shift:][within_word])
        self.subwords = _bucket(np.concatenate(hashes), buckets)
        self.subword_of = np.concatenate(word_ids)
        self.subword_counts = np.bincount(self.subword_of)

        current = word_hashes.take(self.words.ids)
        previous = np.concatenate([np.zeros(1, np.uint64), current])
        previous[self.words.offsets] = 0
        bigrams = np.where(
            previous[:-1] == current,
            _REPEATED_WORD_FEATURE,
            (previous[:-1] * HASH_MULTIPLIER + current) * HASH_MULTIPLIER,
        )
        self.pairs = _bucket(bigrams, buckets)

    def bags(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's bag of features: its distinct buckets and their relative frequencies."""
        subwords = self.subwords[np.argsort(self.subword_of, kind="stable")]
        offsets = sizes_to_offsets(self.subword_counts)
        for start, stop in pairwise(self.words.offsets):
            ids = self.words.ids[start:stop]
            features = np.concatenate(
                [
                    subwords[concat_ranges(offsets[ids], self.subword_counts[ids])],
                    self.pairs[start:stop],
                ]
            )
            buckets, counts = np.unique(features, return_counts=True)
            yield buckets, (counts / max(len(features), 1)).astype(np.float32)

    def means(self, values: np.ndarray) -> np.ndarray:
        """Average the per-bucket ``values`` over each text's features. A text with no words has a mean of 0."""
        ids = self.words.ids
        text_indices = offsets_to_parent_indices(self.words.offsets)
        n_texts = len(self.words.offsets) - 1
        word_sums = np.bincount(self.subword_of, values.take(self.subwords))
        text_sums = np.bincount(
            text_indices, word_sums.take(ids) + values.take(self.pairs), n_texts
        )
        return text_sums / np.maximum(
            np.bincount(text_indices, self.subword_counts.take(ids) + 1, n_texts), 1
        )


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return (
        (mix_hashes(hashes) >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    ).astype(np.int32)


def _run_gradient_descent(
    bags: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    config: TrainingConfig,
) -> QualityModel:
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((config.buckets, config.dimensions), np.float32)
    output = rng.normal(0, config.dimensions**-0.5, (config.dimensions, 2)).astype(
        np.float32
    )
    bias = np.zeros(2, np.float32)
    order = np.concatenate([rng.permutation(len(bags)) for _ in range(config.epochs)])
    for step, example_index in enumerate(order):
        buckets, weights = bags[example_index]
        feature_embeddings = embeddings.take(buckets, axis=0)
        text_embedding = weights @ feature_embeddings
        logits = text_embedding @ output + bias
        error = -np.exp(logits - np.logaddexp(*logits))
        error[labels[example_index]] += 1
        error *= config.learning_rate * (1 - step / len(order))
        # Divide by the weights' squared norm so the update to the mean embedding does not depend on text length.
        embeddings[buckets] = feature_embeddings + np.outer(
            weights / max(weights @ weights, 1e-12), output @ error
        )
        output += np.outer(text_embedding, error)
        bias += error
    return QualityModel(embeddings, output, bias)


def _score_texts(pulls: np.ndarray, bias: float, texts: pa.Array) -> pa.Array:
    log_odds = HashedFeatures(texts, len(pulls)).means(pulls) + bias
    return pa.array(np.exp(-np.logaddexp(0, -log_odds)))
