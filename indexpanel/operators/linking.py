"""Fuzzy linking of manually entered names to code list labels, tolerating typos and extra words.

Two strings within two edits share a variant formed by deleting up to two characters, and so do their prefixes. These
variants are the blocking keys of an equi-join, and only names that share a key are compared. Each additional edit
multiplies the keys and candidates, so it is tried only on names still unmatched at a lower edit distance.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    arrays_overlap,
    col,
    explode,
    flatten,
    left,
    length,
    levenshtein,
    lit,
    overlay,
    regexp_replace,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from indexpanel.functions.columns import with_pushdown_barrier
from indexpanel.operators.matching import QUALIFIER_PATTERN, letters
from indexpanel.runtime import materialise, get_shuffle_partitions

# Minimum length of a known spelling to allow one edit and two edits, respectively.
EDIT_LENGTH_THRESHOLDS = (5, 9)

# Prefix length used for blocking keys at zero, one and two edits, which caps the keys per name variant at about 300.
# Edit distance is still computed on the full names.
_BLOCKING_KEY_LENGTHS = (300, 300, 24)

_ARTICLE = r"(?i)\A\s*the\s+"
_LAST_BRACKETS = r"[(\[][^(\[]*\z"


def link_names(names: DataFrame, code_list: DataFrame) -> DataFrame:
    """Return the ``status``, ``label`` and ``edits`` for each ``name`` in ``names``, which must be unique and non-null.

    Names are normalised to lowercase, unaccented letters and digits. Each is matched against every code and label, both
    in full and without a leading article, a trailing bracketed remark or the qualifier after its stem. Candidates are
    ranked by fewest edits (a moved character counts as one), then by longest spelling. The status is ``linked``,
    ``ambiguous`` if several labels tie, ``unknown`` if none is close enough, or ``blank``.
    """
    spellings = code_list.select("label", explode(array("code", "label")).alias("name"))
    label_bounds = F.min("label").alias("first"), F.max("label").alias("last")
    lookup = materialise(
        spellings.groupBy(letters(col("name")).alias("known")).agg(*label_bounds)
    )
    matched_dfs = []
    scored = _with_best_match(names.select("name"), lookup, 0)
    for max_edits, min_length in enumerate(EDIT_LENGTH_THRESHOLDS, 1):
        scored = materialise(scored)
        matched_dfs.append(scored.filter(col("best").isNotNull()))
        unmatched = scored.filter(col("best").isNull()).select("name")
        scored = _with_best_match(
            unmatched, lookup.filter(length("known") >= min_length), max_edits
        )

    is_linked = col("best.first") == col("last")
    status = (
        when(is_linked, "linked")
        .when(~is_linked, "ambiguous")
        .when(letters(col("name")) == "", "blank")
    )
    result_cols = status.otherwise("unknown").alias("status"), when(
        is_linked, col("last")
    ).alias("label")
    return reduce(DataFrame.union, matched_dfs, scored).select(
        "name", *result_cols, "best.edits"
    )


def _with_best_match(names: DataFrame, lookup: DataFrame, max_edits: int) -> DataFrame:
    """Add each name's ``best`` candidate within ``max_edits`` (null if none) and the ``last`` label among ties.

    Spark estimates the exploded keys' size from their source files, so merge hints stop it from broadcasting them.
    """
    variants = names.select("name", explode(_name_variants(col("name"))).alias("typed"))
    candidates = (
        _with_blocking_keys(variants, "typed", max_edits)
        .join(
            _with_blocking_keys(lookup.select("known"), "known", max_edits).hint(
                "merge"
            ),
            "key",
        )
        .withColumn("edits", with_pushdown_barrier(_edit_distance("typed", "known")))
        .filter(col("edits") <= max_edits)
        .join(lookup.hint("merge"), "known")
    )
    # Among the top candidates, the min struct gives the first label and the max, with signs flipped, gives the last.
    best_matches = candidates.groupBy("name").agg(
        F.min(struct("edits", -length("known"), "first")).alias("best"),
        F.max(struct(-col("edits"), length("known"), "last"))["last"].alias("last"),
    )
    return names.join(best_matches.hint("merge"), "name", "left")


def _name_variants(name: Column) -> Column:
    trimmed = (
        regexp_replace(name, pattern, "")
        for pattern in (_LAST_BRACKETS, QUALIFIER_PATTERN)
    )
    variants = transform(
        array(name, *trimmed),
        lambda text: array(text, regexp_replace(text, _ARTICLE, "")),
    )
    return array_remove(
        array_distinct(transform(array_distinct(flatten(variants)), letters)), ""
    )


def _deletion_variants(text: Column) -> Column:
    """Return every single-character deletion of the text, plus the text itself."""
    return transform(
        sequence(lit(1), length(text) + 1), lambda pos: overlay(text, lit(""), pos, 1)
    )


def _with_blocking_keys(names: DataFrame, text_col: str, max_edits: int) -> DataFrame:
    """Explode to one row per way of deleting up to ``max_edits`` characters, with the hashed result as ``key``."""
    if max_edits:
        # Each name explodes into many keys, so repartition across all tasks first.
        names = names.repartition(get_shuffle_partitions(names.sparkSession))
    keyed = names.withColumns(
        {"key": left(text_col, lit(_BLOCKING_KEY_LENGTHS[max_edits])), "at": lit(1)}
    )
    for _ in range(max_edits):
        keyed = keyed.withColumn("at", explode(sequence("at", length("key") + 1)))
        keyed = keyed.withColumn("key", overlay("key", lit(""), "at", 1))
    return keyed.select(*names.columns, xxhash64("key").alias("key"))


def _edit_distance(left_col: str, right_col: str) -> Column:
    """Return the Levenshtein distance, but count names that match after one deletion each (e.g. a swap) as one edit."""
    distance = levenshtein(left_col, right_col)
    shares_variant = arrays_overlap(
        _deletion_variants(col(left_col)), _deletion_variants(col(right_col))
    )
    return when((distance == 2) & shares_variant, 1).otherwise(distance)
