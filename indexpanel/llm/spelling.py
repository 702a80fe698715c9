"""Group spelling variants: a rare word at edit distance 1 from a much more frequent word is treated as its variant.

The corpus is only used for word counts. Everything else runs on the vocabulary, with
:mod:`indexpanel.llm.permuterm` finding each word's neighbours.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    length,
    lit,
    regexp_extract_all,
    struct,
    translate,
    when,
    zeroifnull,
)

from indexpanel.llm.permuterm import TERMINATOR, find_near_words
from indexpanel.operators.joins import join_summary
from indexpanel.operators.ranking import with_global_row_number
from indexpanel.runtime import materialise

# Most shorter words are one edit away from other valid words.
MIN_LENGTH = 5

# ASCII letters and the Latin-1 letter block.
_LETTER = r"[A-Za-zÀ-ÿ]"


def extract_words(
    documents: DataFrame,
    min_length: int = MIN_LENGTH,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``key`` and ``word`` for each run of at least ``min_length`` Latin-1 letters, lower-casing only A to Z.

    Null and empty texts produce no rows, and long texts are never truncated. Duplicate rows produce duplicate words,
    null keys are kept, and other columns are ignored.
    """
    matches = explode(regexp_extract_all(text, lit(f"{_LETTER}{{{min_length},}}"), 0))
    words = documents.select(key, matches.alias("word"))
    return words.withColumn("word", translate("word", ascii_uppercase, ascii_lowercase))


def group_spellings(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = 3,
    dominance: float = 2,
) -> DataFrame:
    """Map each word to its preferred spelling, given one row per occurrence of a ``word``.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``. Only words with at least ``min_length``
    code points and ``n >= min_count`` occurrences are considered. ``n_near`` counts a word's neighbours among them:
    those that differ by one inserted, deleted or substituted code point. The most frequent neighbour, with ties broken
    by code-point order, is the word's ``form`` if it occurs ``form_n >= dominance * n`` times; otherwise both columns
    are null. ``root`` is the end of the chain of forms, or the word itself if it has no form.

    Nulls and values containing a space are dropped. Word length is unlimited, and the cost per word is linear in its
    length. Other columns are ignored, and an empty input returns no rows.
    """
    if dominance <= 1 or min_length < 1:
        raise ValueError("The dominance must be above 1, and the least length positive")
    counts = occurrences.groupBy("word").agg(count("*").alias("n"))
    is_word = (length("word") >= min_length) & ~col("word").contains(TERMINATOR)
    # A single condition on the count prevents predicate pushdown, so the checks run per word, not per occurrence.
    frequent_words = counts.filter(when(is_word, col("n")) >= min_count)
    words = with_global_row_number(
        frequent_words, [desc("n"), "word"]
    ).withColumnRenamed("position", "rank")

    candidates = words.select(
        col("rank").alias("best"), struct("word", "n").alias("form")
    )
    best_neighbours = join_summary(find_near_words(words), candidates, ["best"])
    form = when(col("form.n") >= dominance * col("n"), col("form"))
    word_forms = materialise(
        words.join(best_neighbours, "rank", "left").select(
            "word",
            form.word.alias("form"),
            "n",
            zeroifnull("n_near").alias("n_near"),
            form.n.alias("form_n"),
        )
    )
    with_roots = word_forms.join(_resolve_roots(word_forms), "word", "left")
    return with_roots.select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _resolve_roots(word_forms: DataFrame) -> DataFrame:
    """Resolve roots by pointer jumping. Counts grow geometrically along a chain, so a few iterations are enough."""
    links = word_forms.filter(col("form").isNotNull()).select(
        "word", col("form").alias("root")
    )
    pending, resolved = links, links.limit(0)
    while True:
        next_hops = materialise(
            join_summary(pending, links.toDF("root", "further"), ["root"], "left")
        )
        resolved = resolved.union(
            next_hops.filter(col("further").isNull()).select("word", "root")
        )
        pending = next_hops.filter(col("further").isNotNull()).select(
            "word", col("further").alias("root")
        )
        if not pending.count():
            return resolved
        links = resolved.union(pending)
