"""Expressions for country, industry and measure labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    lit,
    lower,
    regexp_replace,
    replace,
    substring,
    trim,
    xxhash64,
)

from indexpanel.functions.columns import ColumnOrName, as_column, case_when


def replace_labels(label: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Replace labels that exactly match a key of a small literal mapping. Other labels are unchanged."""
    label = as_column(label)
    return case_when((label == old, new) for old, new in mapping.items()).otherwise(
        label
    )


def apply_replacements(label: ColumnOrName, rules: Column) -> Column:
    """Apply an array of ``(old_text, new_text)`` literal replacements in order, each to the previous result."""
    return aggregate(
        rules,
        as_column(label),
        lambda text, rule: replace(text, rule.old_text, rule.new_text),
    )


def normalise_label(label: ColumnOrName) -> Column:
    """Trim and lowercase a label so that accidental variants of the same name compare equal."""
    return lower(trim(label))


def folder_name(label: ColumnOrName) -> Column:
    """Derive a short ASCII directory name from a label: a readable slug plus a hash to disambiguate it.

    Raw labels are unsafe as directory names: they can exceed file system length limits or differ only in case.
    """
    slug = substring(regexp_replace(label, "[^A-Za-z0-9]+", "-"), 1, 40)
    return concat(slug, lit("_"), F.hex(xxhash64(label)))
