"""Identify the language of a text using hyperdimensional trigram profiles.

Each letter maps to a high-dimensional random vector of +1 and -1. A trigram is encoded by rotating each letter's vector
by its position and multiplying them element-wise. A text profile is the weighted sum of its trigram vectors, and a
language prototype is the sum of its training profiles. Each text is assigned the prototype with the highest cosine
similarity.
"""

from __future__ import annotations

import hashlib
import unicodedata
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from indexpanel.llm.arrays import offsets_to_parent_indices
from indexpanel.llm.texts import iter_chunks, code_points, map_texts, sanitise_text
from indexpanel.runtime import limit_arrow_batch_size

UNDETERMINED = "und"

# Prototypes are sent to every task, so a column with more distinct labels than this is rejected.
MAX_LANGUAGES = 2048

_SPACE = ord(" ")
_CODE_POINT_BITS = 21
_TRIGRAM_CHUNK_SIZE = 512


class LanguagePrototypes(NamedTuple):
    """The fitted languages in alphabetical order, with a unit vector for each."""

    languages: tuple[str, ...]
    vectors: np.ndarray


def fit_language_prototypes(
    examples: DataFrame,
    *,
    dimensions: int = 2048,
    text: str = "text",
    language: str = "lang",
) -> LanguagePrototypes:
    """Fit one prototype per language by summing its text profiles. Only one vector per task and language is shuffled.

    Rows with a null language or no letters are ignored. Texts are weighted equally regardless of length, and duplicate
    rows count each time.
    """
    limit_arrow_batch_size(examples.sparkSession)
    labelled_df = examples.filter(col(language).isNotNull()).select(
        sanitise_text(text), col(language).cast("string")
    )
    partial_sums_df = labelled_df.mapInArrow(
        partial(_sum_by_language, dimensions), "language string, vector array<double>"
    )
    sums_df = partial_sums_df.groupBy("language").agg(
        Summarizer.sum(array_to_vector(col("vector")))
    )
    rows = sums_df.orderBy("language").take(MAX_LANGUAGES + 1)
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(f"{language} holds more than {MAX_LANGUAGES} languages")
    vectors = np.array([vector.toArray() for _, vector in rows], np.float32).reshape(
        -1, dimensions
    )
    return LanguagePrototypes(tuple(name for name, _ in rows), _l2_normalise(vectors))


def identify_language(
    documents: DataFrame, prototypes: LanguagePrototypes, *, text: str = "text"
) -> DataFrame:
    """Add a ``language`` struct with the nearest prototype's ``name`` and its cosine similarity ``score`` (0 to 1).

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if there are no prototypes. Ties
    are broken alphabetically. Long texts are not truncated. Rows are classified independently, so duplicates are kept.
    Other columns pass through, but an existing ``language`` column is overwritten.
    """
    return documents.withColumn(
        "language",
        map_texts(
            partial(_predict_nearest_language, prototypes),
            text,
            "name string, score double",
        ),
    )


def compute_trigram_profiles(
    texts: pa.Array, dimensions: int, group_ids: np.ndarray | None = None
) -> np.ndarray:
    """Sum the trigram vectors of each text, or of each group of texts if ``group_ids`` is given.

    Each trigram is weighted by the square root of its relative frequency in its text, so common ones don't dominate.
    """
    group_ids = np.arange(len(texts)) if group_ids is None else group_ids
    profiles = np.zeros((group_ids.max() + 1, dimensions), np.float32)
    packed_trigrams, text_ids = _extract_trigrams(texts)
    encoded = pa.array(packed_trigrams).dictionary_encode()
    pairs, counts = np.unique(
        encoded.indices.to_numpy() * np.int64(len(texts)) + text_ids, return_counts=True
    )
    pair_trigram_ids, pair_text_ids = np.divmod(pairs, len(texts))
    weights = np.sqrt(counts / np.bincount(pair_text_ids, counts)[pair_text_ids])

    trigram_chars = encoded.dictionary.to_numpy() >> (
        _CODE_POINT_BITS * np.arange(3)[:, None]
    ) & ((1 << _CODE_POINT_BITS) - 1)
    alphabet, letter_ids = np.unique(trigram_chars, return_inverse=True)
    vectors = letter_vectors(alphabet, dimensions)
    rotated_once = np.roll(vectors, 1, axis=1)
    rotated_twice = np.roll(vectors, 2, axis=1)
    for start in range(0, trigram_chars.shape[1], _TRIGRAM_CHUNK_SIZE):
        last, middle, first = letter_ids.reshape(3, -1)[
            :, start : start + _TRIGRAM_CHUNK_SIZE
        ]
        trigram_vectors = (
            rotated_twice[first] * rotated_once[middle] * vectors[last]
        ).astype(np.float32)
        chunk = slice(
            *np.searchsorted(pair_trigram_ids, [start, start + len(trigram_vectors)])
        )
        flat_indices = (
            group_ids[pair_text_ids[chunk]] * len(trigram_vectors)
            + pair_trigram_ids[chunk]
            - start
        )
        weight_matrix = np.bincount(
            flat_indices, weights[chunk], len(profiles) * len(trigram_vectors)
        ).reshape(len(profiles), -1)
        active_groups = np.flatnonzero(weight_matrix.any(axis=1))
        profiles[active_groups] += (
            weight_matrix[active_groups].astype(np.float32) @ trigram_vectors
        )
    return profiles


def letter_vectors(letter_codes: np.ndarray, dimensions: int) -> np.ndarray:
    """Derive each letter's vector from its hash, so all tasks compute the same vectors for any writing system."""
    hash_bytes = b"".join(
        hashlib.shake_128(chr(code).encode()).digest(dimensions)
        for code in letter_codes
    )
    return (np.frombuffer(hash_bytes, np.int8).reshape(-1, dimensions) & 2) - 1


def _extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each trigram packed into an integer, and the index of its text.

    Letters are lowercased, and each run of characters between words is collapsed into a single space.
    """
    char_codes, offsets = code_points(texts)
    normalised_lookup = np.bincount(char_codes)
    normalised_lookup[normalised_lookup > 0] = [
        _normalise_char(chr(code)) for code in np.flatnonzero(normalised_lookup)
    ]
    letters = normalised_lookup.take(char_codes)
    in_word = letters != _SPACE
    keep_mask = in_word | np.roll(in_word, 1)
    keep_mask[offsets[:-1]] = True
    letters = letters.compress(keep_mask)
    text_ids = np.repeat(
        np.arange(len(texts), dtype=np.int32),
        np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int32),
    )
    packed_trigrams = (
        letters[:-2] << _CODE_POINT_BITS | letters[1:-1]
    ) << _CODE_POINT_BITS | letters[2:]
    in_same_text = text_ids[:-2] == text_ids[2:]
    return packed_trigrams[in_same_text], text_ids[2:][in_same_text]


def _normalise_char(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _SPACE
    )


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _sum_by_language(
    dimensions: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        texts, languages = batch.filter(_has_letter(batch[0])).columns
        for chunk in iter_chunks(texts):
            encoded_languages = languages[chunk].dictionary_encode()
            profiles = compute_trigram_profiles(
                texts[chunk], dimensions, encoded_languages.indices.to_numpy()
            ).astype(np.float64)
            for name, profile in zip(
                encoded_languages.dictionary.to_pylist(), profiles
            ):
                sums[name] = sums.get(name, 0) + profile
    if sums:
        yield pa.RecordBatch.from_pydict(
            {"language": list(sums), "vector": list(sums.values())}
        )


def _predict_nearest_language(
    prototypes: LanguagePrototypes, texts: pa.Array
) -> pa.StructArray:
    language_ids = np.full(len(texts), len(prototypes.languages))
    scores = np.zeros(len(texts))
    if prototypes.languages:
        has_letter = _has_letter(texts)
        similarities = (
            _l2_normalise(
                compute_trigram_profiles(texts, prototypes.vectors.shape[1])[has_letter]
            )
            @ prototypes.vectors.T
        )
        language_ids[has_letter], scores[has_letter] = similarities.argmax(
            axis=1
        ), similarities.max(axis=1).clip(0, 1)
    names = pa.array([*prototypes.languages, UNDETERMINED]).take(language_ids)
    return pa.StructArray.from_arrays([names, scores], ["name", "score"])
