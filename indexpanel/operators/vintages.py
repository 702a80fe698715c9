"""Operators for data vintages: observations that are published in multiple versions.

An observation is identified by ``keys``, which include its period. Versions are ordered by the publisher's
``last_update``, never by ingestion time. Ties within a version resolve to the greatest value, with nulls lowest.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from indexpanel.operators.ranking import with_adjacent_value
from indexpanel.operators.series import Keys

# If an observation has more versions than this, use distributed ranking instead of a window function.
_VERSIONS_PER_TASK = 2000


def _version() -> Column:
    return struct("last_update", "value")


def get_latest_versions(df: DataFrame, keys: Keys) -> DataFrame:
    """Return each observation's latest ``value`` and its ``last_update``. Also supports streaming DataFrames."""
    latest_df = df.groupBy(*keys).agg(F.max(_version()).alias("winner"))
    return latest_df.select(*keys, "winner.value", "winner.last_update")


def pivot_latest_values(
    df: DataFrame, keys: Keys, conditions: Mapping[str, Column]
) -> DataFrame:
    """Pivot to one column per named condition, holding the latest value among each observation's matching rows."""
    latest_values = (
        F.max(when(condition, _version()))["value"].alias(name)
        for name, condition in conditions.items()
    )
    return df.groupBy(*keys).agg(*latest_values)


def get_versions_as_of(df: DataFrame, keys: Keys, dates: Sequence[date]) -> DataFrame:
    """Return each observation's latest version at the start of each date (``as_of``), based on ``fetched_at``.

    All snapshots are computed in a single pass, with one aggregate per date.
    """

    def build_snapshot(as_of: date) -> Column:
        was_fetched = col("fetched_at") < lit(as_of).cast("timestamp_ntz")
        return struct(
            lit(as_of).alias("as_of"),
            F.max(when(was_fetched, _version())).alias("winner"),
        )

    return (
        df.filter(col("fetched_at") < lit(max(dates)).cast("timestamp_ntz"))
        .groupBy(*keys)
        .agg(array(*map(build_snapshot, sorted(set(dates)))).alias("snapshots"))
        .select(*keys, inline("snapshots"))
        .filter(col("winner").isNotNull())
        .select("as_of", *keys, "winner.value", "winner.last_update")
    )


def versions_with_previous(df: DataFrame, keys: Keys) -> DataFrame:
    """Return every version of each observation, with its ``position`` and the ``previous`` version's value."""
    return _deduplicate_versions(
        df, keys, _has_few_publications(df, keys)
    ).withColumnRenamed("adjacent", "previous")


def restatements(df: DataFrame, keys: Keys) -> DataFrame:
    """Return every version of each observation except the first, with the ``previous`` version's value."""
    return versions_with_previous(df, keys).filter(col("position") > 1).drop("position")


def build_value_history(df: DataFrame, keys: Keys) -> DataFrame:
    """Build an SCD Type 2 history with one row per validity interval. ``valid_to`` is null for the current value."""
    fits_task = _has_few_publications(df, keys)
    is_change = (col("position") == 1) | ~col("value").eqNullSafe(col("adjacent"))
    changes_df = (
        _deduplicate_versions(df, keys, fits_task)
        .filter(is_change)
        .drop("position", "adjacent")
    )
    return with_adjacent_value(
        changes_df, keys, "last_update", "last_update", 1, fits_task=fits_task
    ).select(
        *keys,
        col("position").cast("int").alias("version_no"),
        "value",
        col("last_update").alias("valid_from"),
        col("adjacent").alias("valid_to"),
    )


def _deduplicate_versions(df: DataFrame, keys: Keys, fits_task: bool) -> DataFrame:
    """Deduplicate repeated downloads to one row per observation and version, and add the previous version's value."""
    deduplicated_df = df.groupBy(*keys, "last_update").agg(
        F.max("value").alias("value")
    )
    return with_adjacent_value(
        deduplicated_df, keys, "last_update", "value", -1, fits_task=fits_task
    )


def _has_few_publications(df: DataFrame, keys: Keys) -> bool:
    """Check whether every observation's version history fits in a single task.

    Uses two upper bounds on the version count: the feed's distinct publication times and the rows per observation.
    """
    if df.agg(approx_count_distinct("last_update")).first()[0] <= _VERSIONS_PER_TASK:
        return True
    return (
        df.groupBy(xxhash64(*keys)).count().agg(F.max("count")).first()[0]
        <= _VERSIONS_PER_TASK
    )


def get_first_and_latest_estimates(df: DataFrame, keys: Keys) -> DataFrame:
    """Return ``first_estimate``, ``first_published`` and ``latest_estimate`` for observations with multiple versions.

    Only positive values are considered, since null or zero indicates a withheld value.
    """
    # Negate the value so that the minimum struct holds the earliest version's greatest value.
    earliest = F.min(struct("last_update", (-col("value")).alias("negated")))
    return (
        df.filter(col("value") > 0)
        .groupBy(*keys)
        .agg(earliest.alias("earliest"), F.max(_version()).alias("latest"))
        .filter(col("earliest.last_update") < col("latest.last_update"))
        .select(
            *keys,
            col("earliest.last_update").alias("first_published"),
            (-col("earliest.negated")).alias("first_estimate"),
            col("latest.value").alias("latest_estimate"),
        )
    )
