"""Skew-aware joins between a summary (one row per key) and rows where one key may account for a third of the data.

:func:`join_summary`   lets Spark choose the strategy by size in bytes. Use it for rows that are already aggregated.
:func:`adaptive_join`  profiles the data first. Use it for raw rows, whose duplicates compress well enough to hide skew.
:func:`salted_join`    always salts. Use it for small rows that are each expensive to process after the join.
:func:`join_stream`    measures only the summary. Use it for streams, whose keys can't be counted in advance.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    rank,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from indexpanel.operators.series import Keys
from indexpanel.runtime import materialise, estimate_partitions, get_shuffle_partitions

# Broadcast threshold for measured DataFrames, in bytes of JSON-serialised rows.
BROADCAST_BYTES = 32 << 20

# Target hash table size per task for summaries too large to broadcast, measured the same way.
SUMMARY_BYTES_PER_TASK = 32 << 20

# Minimum row count for a hot key. Even a trillion rows then have few enough hot keys to broadcast their hashes.
HOT_KEY_ROWS = 1_000_000

_SALTS_PER_PARTITION = 4

# Number of salt buckets per key in a stream. A large summary is replicated once per bucket.
_STREAM_SALTS = 64

# Calendar columns, which have bounded cardinality within a series.
_PERIOD_COLUMNS = ("quarter", "year", "period")


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Keys, how: str = "inner"
) -> DataFrame:
    """Join, letting Spark broadcast the summary if it is small and otherwise split skewed partitions of ``rows``.

    AQE can split skewed partitions only if both sides come directly from a shuffle, which an aggregate on the join
    keys does not. Adding a hash of the keys to the join condition forces that shuffle on the summary.
    """
    key_hash = xxhash64(*keys)
    left = rows.withColumn("_key_hash", key_hash)
    right = summary.withColumn("_key_hash", key_hash)
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def adaptive_join(
    rows: DataFrame,
    summary: DataFrame,
    keys: Keys,
    how: str = "inner",
    *,
    spread_by: Keys | None = None,
) -> DataFrame:
    """Materialise the summary and broadcast it if it is small; otherwise use a shuffle hash join, salting hot keys.

    In both cases ``rows`` is the probe side of a bounded-size hash table, and is never sorted or buffered.

    The salt is derived from the ``spread_by`` columns (all columns by default). They must be bit-for-bit identical
    across task retries, which computed means are not.
    """
    summary = materialise(summary)
    summary_bytes = _json_size_bytes(summary)
    if summary_bytes <= BROADCAST_BYTES:
        return rows.join(broadcast(summary), list(keys), how)
    hot_keys = _find_hot_key_hashes(rows, keys)
    if hot_keys.isEmpty():
        return _shuffle_hash_join(rows, summary, summary_bytes, keys, how)

    key_hash = xxhash64(*keys)
    num_salts = get_shuffle_partitions(rows.sparkSession) * _SALTS_PER_PARTITION
    is_hot = col("_hot_hash").isNotNull()

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_keys, key_hash == col("_hot_hash"), "left")
            .withColumn("_salt", salt)
            .drop("_hot_hash")
        )

    # The input partition ID distinguishes duplicate rows and, unlike a random number, is stable across task retries.
    row_salt = pmod(
        xxhash64(spark_partition_id(), *(spread_by or rows.columns)), lit(num_salts)
    ).cast("int")
    salted = with_salt(rows, when(is_hot, row_salt).otherwise(0))
    replicated = with_salt(
        summary, explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    )
    return _shuffle_hash_join(
        salted, replicated, summary_bytes, [*keys, "_salt"], how
    ).drop("_salt")


def _find_hot_key_hashes(rows: DataFrame, keys: Keys) -> DataFrame:
    """Eagerly count rows per key and return the ``_hot_hash`` of each hot key, with a broadcast hint."""
    key_counts = rows.groupBy(xxhash64(*keys).alias("_hot_hash")).count()
    return broadcast(
        materialise(key_counts.filter(col("count") >= HOT_KEY_ROWS).select("_hot_hash"))
    )


def _shuffle_hash_join(
    rows: DataFrame, summary: DataFrame, summary_bytes: int, keys: Keys, how: str
) -> DataFrame:
    """Run a shuffle hash join, adding partitions if ``summary_bytes`` requires it, since hash tables can't spill."""
    num_partitions = math.ceil(summary_bytes / SUMMARY_BYTES_PER_TASK)
    if num_partitions <= get_shuffle_partitions(rows.sparkSession):
        return join_summary(rows, summary.hint("shuffle_hash"), keys, how)
    build_side = summary.repartition(num_partitions, *keys).hint("shuffle_hash")
    return rows.repartition(num_partitions, *keys).join(build_side, list(keys), how)


def salted_join(
    rows: DataFrame, summary: DataFrame, keys: Keys, spread_by: Keys, how: str = "inner"
) -> DataFrame:
    """Join with every key salted by the ``spread_by`` columns, replicating each summary row for the salts in use."""
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    salted_keys = [*keys, "_salt"]
    salted = rows.withColumn(
        "_salt", pmod(xxhash64(*spread_by), lit(num_partitions * _SALTS_PER_PARTITION))
    )
    used_salts = salted.select(*salted_keys).distinct()
    replicated = summary.join(used_salts.hint("merge"), list(keys))
    return (
        salted.repartition(num_partitions, *salted_keys)
        .join(replicated.hint("merge"), salted_keys, how)
        .drop("_salt")
    )


def join_stream(
    rows: DataFrame, summary: DataFrame, keys: Keys, how: str = "inner"
) -> DataFrame:
    """Materialise the summary and broadcast it if it is small; otherwise salt every key of the stream."""
    summary = materialise(summary)
    if _is_broadcastable(summary):
        return rows.join(broadcast(summary), list(keys), how)
    salt = pmod(xxhash64(spark_partition_id(), *rows.columns), lit(_STREAM_SALTS)).cast(
        "int"
    )
    replicated = summary.withColumn(
        "_salt", explode(sequence(lit(0), lit(_STREAM_SALTS - 1)))
    )
    return (
        rows.withColumn("_salt", salt)
        .join(replicated.hint("merge"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def with_group_summary(rows: DataFrame, keys: Keys, *aggregates: Column) -> DataFrame:
    """Join each group's aggregates back to its rows. Use instead of a window when a group may not fit in one task."""
    return join_summary(rows, rows.groupBy(*keys).agg(*aggregates), keys)


def aggregate_by_series(
    rows: DataFrame, series_keys: Keys, keys: Keys, *aggregates: Column
) -> DataFrame:
    """Aggregate by ``keys``, which include ``series_keys`` and are nearly unique.

    Map-side partial aggregation would buffer a whole file's rows for little reduction, so large inputs are first
    repartitioned by series across enough tasks. Only hot series are partially aggregated before the shuffle.
    """

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(*aggregates)

    num_partitions = estimate_partitions(rows) if series_keys else None
    if num_partitions is None:
        return aggregate(rows)
    hot_keys = _find_hot_key_hashes(rows, series_keys)
    if hot_keys.isEmpty():
        return aggregate(rows.repartition(num_partitions, *series_keys))
    cold_rows, hot_rows = (
        rows.join(hot_keys, xxhash64(*series_keys) == col("_hot_hash"), how)
        for how in ("anti", "semi")
    )
    return aggregate(cold_rows.repartition(num_partitions, *series_keys)).union(
        aggregate(hot_rows)
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Measure the already materialised ``rows`` and add a broadcast hint if they fit the broadcast threshold."""
    return broadcast(rows) if _is_broadcastable(rows) else rows


def get_broadcastable_keys(rows: DataFrame, keys: Keys) -> DataFrame | None:
    """Return the distinct keys of ``rows`` with a broadcast hint, or ``None`` if they are too large to broadcast."""
    distinct_keys = materialise(rows.select(*keys).distinct())
    return broadcast(distinct_keys) if _is_broadcastable(distinct_keys) else None


def prefilter_by_keys(rows: DataFrame, lookup: DataFrame, keys: Keys) -> DataFrame:
    """Filter ``rows`` at the scan to the keys in ``lookup``, using a semi join if the keys can be broadcast.

    Otherwise return ``rows`` unchanged, since filtering would require the shuffle it is meant to avoid.
    """
    lookup_keys = get_broadcastable_keys(lookup, keys)
    return (
        rows if lookup_keys is None else rows.join(lookup_keys, list(keys), "left_semi")
    )


def upsert_by_key(
    rows: DataFrame, changes: DataFrame, keys: Keys, version_col: str | None = None
) -> DataFrame:
    """Upsert ``changes`` into ``rows``, replacing all rows of each matching key and inserting new keys.

    If ``version_col`` is given, only the changes with the highest version for each key are applied.
    """
    unchanged = _anti_join_changes(rows, changes, keys)
    if version_col:
        version_rank = rank().over(Window.partitionBy(*keys).orderBy(desc(version_col)))
        changes = changes.withColumn("_age", version_rank).filter(col("_age") == 1)
    return unchanged.select(*rows.columns).union(changes.select(*rows.columns))


def _anti_join_changes(rows: DataFrame, changes: DataFrame, keys: Keys) -> DataFrame:
    """Drop rows with changed keys. Large panels join to each series' changed periods to avoid a full-key sort."""
    *series_keys, period_col = keys
    if (
        not series_keys
        or period_col not in _PERIOD_COLUMNS
        or estimate_partitions(rows) is None
    ):
        return join_summary(rows, changes.select(*keys).distinct(), keys, "left_anti")
    changed_periods = changes.groupBy(*series_keys).agg(
        collect_set(period_col).alias("_changed")
    )
    is_changed = coalesce(array_contains("_changed", col(period_col)), lit(False))
    return (
        adaptive_join(rows, changed_periods, series_keys, "left", spread_by=keys)
        .filter(~is_changed)
        .drop("_changed")
    )


def _is_broadcastable(rows: DataFrame) -> bool:
    return _json_size_bytes(rows) <= BROADCAST_BYTES


def _json_size_bytes(rows: DataFrame) -> int:
    return rows.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
