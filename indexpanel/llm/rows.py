"""DataFrame helpers shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, shiftrightunsigned, struct, xxhash64

from indexpanel.functions.columns import ColumnOrName
from indexpanel.operators.joins import get_broadcastable_keys
from indexpanel.runtime import materialise, set_defaults


def uniform(*columns: ColumnOrName) -> Column:
    """Hash ``columns`` to a pseudo-random number in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def filter_by_keys(
    df: DataFrame, join_key: Column, keys_df: DataFrame, how: str
) -> DataFrame:
    """Semi-join or anti-join ``df`` with the single-column ``keys_df`` on the expression ``join_key``.

    The keys are broadcast if they are small enough, which avoids shuffling the texts. Otherwise both sides are shuffled.
    """
    key_name = unique_column_name(df, "listed")
    keys_df = keys_df.toDF(key_name)
    broadcast_keys = get_broadcastable_keys(keys_df, [key_name])
    return df.join(
        keys_df if broadcast_keys is None else broadcast_keys,
        join_key == col(key_name),
        how,
    )


def row_identity(key: str, text: str) -> Column:
    """Build a (key, text hash) struct that sorts by key and distinguishes rows with null or duplicate keys."""
    return struct(col(key).alias("key"), xxhash64(text).alias("fingerprint"))


def materialise_and_release(df: DataFrame) -> DataFrame:
    """Materialise ``df`` and have Spark clean up its upstream shuffle files without waiting for garbage collection."""
    spark = df.sparkSession
    temporary_confs = set_defaults(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )
    try:
        # A query captures this setting when it is created, so the session config can be restored straight away.
        df_with_cleanup = df.select("*")
    finally:
        for conf_key in temporary_confs:
            spark.conf.unset(conf_key)
    return materialise(df_with_cleanup)
