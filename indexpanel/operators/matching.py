"""Match name variants to the labels of a code list.

To avoid pairwise comparison, both sides are reduced to a few match keys. The code list is indexed with one label per
key, and matches are found with an equi-join.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    explode,
    flatten,
    get,
    greatest,
    inline,
    length,
    levenshtein,
    lit,
    lower,
    overlay,
    regexp_replace,
    sequence,
    struct,
    transform,
    translate,
)

from indexpanel.operators.joins import join_summary

# Match types in priority order, strongest first.
MATCH_TYPES = ("same_words", "same_code", "same_stem", "one_letter_off")

# A qualifier follows a comma, an opening bracket or a dash between spaces: "Korea, Republic of", "Ruritania (north)".
QUALIFIER_PATTERN = r"(?s)(?:,|\(|\[|\s\p{Pd}\s).*"

# Unrelated short names can differ by a single letter, such as Iran and Iraq.
MIN_FUZZY_MATCH_LENGTH = 8

# Accented Latin and Greek letters and their unaccented equivalents.
_ACCENTED = [
    letter
    for letter in map(chr, range(0xC0, 0x400))
    if unicodedata.normalize("NFD", letter) != letter
]
_UNACCENTED = [unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED]


def suggest_labels(
    usage: DataFrame, code_list: DataFrame, min_length: int = MIN_FUZZY_MATCH_LENGTH
) -> DataFrame:
    """Suggest a ``label`` for each ``name`` that is neither a code nor a label in ``code_list``.

    ``usage`` holds the count of ``uses`` per name and nullable ``code``. Returns one row per unknown name, with its
    ``uses``, the best ``label`` (null if none), the match type as ``evidence``, and the ``similarity``.
    Fuzzy matching applies only to names with at least ``min_length`` letters.
    """
    name_keys = _name_match_keys(min_length)
    spellings = code_list.select(
        "label", explode(array("code", "label")).alias("name")
    ).distinct()
    unknown = usage.join(spellings, "name", "left_anti")

    # Skip fuzzy matching for names with their own code: they are different areas, even if they look like typos.
    probes = unknown.select(
        "*", inline(array_append(name_keys, _match_key("same_code", col("code"))))
    ).filter(
        col("code").isNull() | (col("strength") != MATCH_TYPES.index("one_letter_off"))
    )
    distance = levenshtein("name", "label") / greatest(
        length("name"), length("label"), lit(1)
    )
    best_matches = (
        join_summary(
            probes, _index(spellings, name_keys, usage, code_list), ("strength", "key")
        )
        .groupBy("name")
        .agg(
            F.min(
                struct("strength", -col("uses"), distance.alias("distance"), "label")
            ).alias("best")
        )
    )
    return (
        unknown.groupBy("name")
        .agg(F.sum("uses").alias("uses"))
        .join(best_matches, "name", "left")
        .select(
            "name",
            "uses",
            "best.label",
            get(lit(list(MATCH_TYPES)), "best.strength").alias("evidence"),
            (1 - col("best.distance")).alias("similarity"),
        )
    )


def _index(
    spellings: DataFrame, name_keys: Column, usage: DataFrame, code_list: DataFrame
) -> DataFrame:
    """Build a lookup table from match key to ``label``, dropping ambiguous keys shared by several labels.

    A code missing from the code list inherits the label of the known name it appears with in ``usage``.
    """
    unlisted_codes = (
        usage.dropna().join(spellings, "name").join(code_list, "code", "left_anti")
    )
    codes = code_list.unionByName(unlisted_codes.select("code", "label"))
    return (
        spellings.select("label", inline(name_keys))
        .union(
            codes.select("label", inline(array(_match_key("same_code", col("code")))))
        )
        .groupBy("strength", "key")
        .agg(F.min("label").alias("label"), F.max("label").alias("last_label"))
        .filter((col("label") == col("last_label")) & (col("key") != ""))
    )


def _match_key(match_type: str, key: Column) -> Column:
    return struct(
        lit(MATCH_TYPES.index(match_type)).alias("strength"), key.alias("key")
    )


def letters(name: Column) -> Column:
    """Normalise a name by lowercasing it, stripping accents and keeping only letters and digits."""
    unaccented = translate(lower(name), "".join(_ACCENTED), "".join(_UNACCENTED))
    return regexp_replace(unaccented, r"[^\p{L}\p{N}]+", "")


def _name_match_keys(min_length: int) -> Column:
    """Build keys from the normalised name, its stem and the stem's deletions, so stems one edit apart share a key."""

    def build_stem_keys(stem: Column) -> Column:
        positions = F.filter(
            sequence(lit(0), length(stem)), lambda _: length(stem) >= min_length
        )
        deletion_keys = transform(
            positions,
            lambda i: _match_key("one_letter_off", overlay(stem, lit(""), i + 1, 1)),
        )
        return array_append(deletion_keys, _match_key("same_stem", stem))

    stem = letters(regexp_replace("name", QUALIFIER_PATTERN, ""))
    return array_append(
        flatten(transform(array(stem), build_stem_keys)),
        _match_key("same_words", letters(col("name"))),
    )
