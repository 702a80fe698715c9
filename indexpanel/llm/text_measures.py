"""Exact count metrics over full texts. Each takes a batch of texts and returns one integer per text."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from indexpanel.llm.arrays import dense_ids, offsets_to_parent_indices
from indexpanel.llm.texts import (
    IS_WORD_BYTE,
    WORD_PATTERN,
    code_points,
    split_words,
    utf8_bytes,
)

Measure = Callable[[pa.Array], np.ndarray]

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_STARTS_CHARACTER = np.arange(256) & 0xC0 != 0x80


def n_words(texts: pa.Array) -> np.ndarray:
    """Count words, defined as runs of characters other than ASCII whitespace."""
    data, offsets = utf8_bytes(texts)
    return _sum_per_text(np.diff(IS_WORD_BYTE.take(data), prepend=False), offsets) // 2


def word_chars(texts: pa.Array) -> np.ndarray:
    """Count the code points in words."""
    return _count_bytes(texts, IS_WORD_BYTE & _STARTS_CHARACTER)


def n_symbols(texts: pa.Array) -> np.ndarray:
    """Count occurrences of the characters ``# * $ % & | < >``."""
    return _count_bytes(texts, _IS_SYMBOL)


def n_letters(texts: pa.Array) -> np.ndarray:
    """Count letters in any script."""
    return _count_characters(texts, str.isalpha)


def n_capitals(texts: pa.Array) -> np.ndarray:
    """Count upper-case letters in any script."""
    return _count_characters(texts, str.isupper)


def n_dup_lines(texts: pa.Array) -> np.ndarray:
    """Count non-blank lines that duplicate an earlier line of the same text."""
    text_indices, _ = _find_repeated_lines(texts)
    return np.bincount(text_indices, minlength=len(texts))


def dup_line_chars(texts: pa.Array) -> np.ndarray:
    """Count the code points in the words of the duplicate lines counted by :func:`n_dup_lines`."""
    text_indices, lines = _find_repeated_lines(texts)
    return np.bincount(text_indices, word_chars(lines), len(texts)).astype(np.int64)


def n_repeat_words(texts: pa.Array) -> np.ndarray:
    """Count words covered by a trigram that occurs more than once in the same text, including its first occurrence."""
    words = split_words(texts)
    text_indices = offsets_to_parent_indices(words.offsets)
    vocab_size = len(words.vocabulary)
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    # A repeated trigram must start with a repeated bigram. Renumbering the bigrams also keeps the keys within 64 bits.
    ngram_ids = text_indices[starts] * vocab_size + words.ids[starts]
    for shift in (1, 2):
        ngram_ids = dense_ids(ngram_ids * vocab_size + words.ids[starts + shift])
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    is_covered = np.zeros(len(text_indices), bool)
    is_covered[starts[:, None] + np.arange(3)] = True
    return np.bincount(text_indices[is_covered], minlength=len(texts))


def _sum_per_text(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.add.reduceat(mask, offsets[:-1], dtype=np.int32).astype(np.int64)


def _count_bytes(texts: pa.Array, lookup_table: np.ndarray) -> np.ndarray:
    data, offsets = utf8_bytes(texts)
    return _sum_per_text(lookup_table.take(data), offsets)


def _count_characters(texts: pa.Array, predicate: Callable[[str], bool]) -> np.ndarray:
    codes, offsets = code_points(texts)
    lookup_table = np.bincount(codes) > 0
    lookup_table[lookup_table] = [
        predicate(chr(code)) for code in np.flatnonzero(lookup_table)
    ]
    return _sum_per_text(lookup_table.take(codes), offsets)


def _find_repeated_lines(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    text_indices = offsets_to_parent_indices(lines_per_text.offsets.to_numpy())
    is_repeated = pc.match_substring_regex(lines, WORD_PATTERN).to_numpy(
        zero_copy_only=False
    )
    is_repeated[
        np.unique(dense_ids(lines) * len(texts) + text_indices, return_index=True)[1]
    ] = False
    return text_indices[is_repeated], lines.filter(is_repeated)
