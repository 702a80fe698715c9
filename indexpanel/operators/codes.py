"""Map publisher codes to panel labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    raise_error,
    sort_array,
    struct,
    when,
)

from indexpanel.functions.labels import apply_replacements
from indexpanel.operators.joins import join_stream, join_summary


def label_rules_subquery(label_rules: DataFrame, column: str) -> Column:
    """Return a scalar subquery of a column's ordered label-shortening rules. The list is small and hand-maintained."""
    rules = sort_array(collect_list(struct("rule_no", "old_text", "new_text")))
    return label_rules.filter(col("applies_to") == column).agg(rules).scalar()


def recode(
    rows: DataFrame,
    code_col: str,
    label_col: str,
    code_list: DataFrame,
    rules: Column | None = None,
) -> DataFrame:
    """Add ``label_col`` by looking up ``code_col`` in ``code_list``. Unmapped codes pass through.

    The code list grows with the number of areas, so it is broadcast only if small enough. ``rules`` shorten the result;
    they are evaluated once per listed label, and per row only for unmapped codes. Supports streaming input.
    """

    def apply_rules(column: str) -> Column:
        return (
            col(column) if rules is None else apply_replacements(column, col("_rules"))
        )

    labels = _require_unique_labels(code_list)
    if rules is not None:
        rows = rows.withColumn("_rules", rules)
        labels = labels.withColumn("_rules", rules)
    labels = labels.select(
        col("code").alias(code_col), apply_rules("label").alias("_label")
    )
    join_fn = join_stream if rows.isStreaming else join_summary
    return (
        join_fn(rows, labels, [code_col], "left")
        .withColumn(label_col, coalesce("_label", apply_rules(code_col)))
        .drop("_label", "_rules")
    )


def _require_unique_labels(code_list: DataFrame) -> DataFrame:
    """Deduplicate by code, failing on conflicting labels, which would otherwise silently duplicate joined rows."""
    conflict_error = raise_error(
        concat(lit("The code list has several labels for "), col("code"))
    )
    label = when(F.min("label") != F.max("label"), conflict_error).otherwise(
        F.min("label")
    )
    return code_list.groupBy("code").agg(label.alias("label"))
