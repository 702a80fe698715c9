"""Helpers to deduplicate, repartition, parse and validate tables that store one landed file per row."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    explode,
    get,
    lit,
    max_by,
    octet_length,
    size,
    struct,
    when,
)

from indexpanel.functions.columns import with_pushdown_barrier
from indexpanel.functions.csv_text import csv_header, csv_records, field
from indexpanel.runtime import estimate_partitions, get_shuffle_partitions


def recency() -> Column:
    """Return a sort key that orders files by release date, then ``file_id``, which is higher for same-day corrections."""
    return struct("released_on", "file_id")


def newest(files_df: DataFrame, per: Sequence[str] = ("country", "kind")) -> DataFrame:
    """Return the latest file in each group, even if it is invalid, so that stale data is never reported as current.

    Partial aggregation drops superseded files within each task before the shuffle, and they are never parsed.
    """
    latest_cols = [
        max_by(name, recency()).alias(name)
        for name in files_df.columns
        if name not in per
    ]
    return files_df.groupBy(*per).agg(*latest_cols).select(*files_df.columns)


def repartition_by_file(
    files_df: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Repartition by ``file_id`` to distribute files evenly before parsing.

    Unparsed files are the most compact form of the data and ``file_id`` is unique, so this shuffle is cheap and free
    of skew. Downstream aggregations by file need no further shuffle. The partition count is explicit because adaptive
    query execution would size partitions by bytes rather than parsing cost. It scales with the input file size, which
    is unavailable for checkpointed DataFrames, so pass ``num_partitions`` for those.
    """
    target_partitions = num_partitions or estimate_partitions(files_df) or 0
    return files_df.repartition(
        max(target_partitions, get_shuffle_partitions(files_df.sparkSession)), "file_id"
    )


def with_records(files_df: DataFrame) -> DataFrame:
    """Add a ``records`` column with each file's parsed CSV records, or an empty array for a failed download."""
    return repartition_by_file(files_df).withColumn(
        "records", with_pushdown_barrier(csv_records(coalesce("content", lit(""))))
    )


def parse_csv_by_header(
    files_df: DataFrame, headers: Mapping[str, str], passthrough_cols: Sequence[str]
) -> DataFrame:
    """Parse CSV files into one row per record, using each file's first record as its header.

    ``headers`` maps output column names to CSV headers, which must match exactly. Empty and missing fields are null.
    """
    positions = [
        array_position(get("records", 0), header).cast("int").alias(name)
        for name, header in headers.items()
    ]
    return (
        with_records(files_df)
        .select(*passthrough_cols, "records", *positions)
        .withColumn("fields", explode(F.slice("records", 2, size("records"))))
        .select(
            *passthrough_cols,
            *[field("fields", col(name)).alias(name) for name in headers],
        )
    )


def header_error(required_headers: Sequence[str]) -> Column:
    """Return the rejection reason if a CSV file is empty or lacks a required header, otherwise null."""
    missing_headers = array_except(lit(list(required_headers)), csv_header("content"))
    error_message = concat(lit("missing_column: "), array_join(missing_headers, ", "))
    return when(is_empty_file(), "empty").when(size(missing_headers) > 0, error_message)


def is_empty_file() -> Column:
    return coalesce(octet_length("content"), lit(0)) == 0


def rejected(files_df: DataFrame, reason: Column) -> DataFrame:
    """Return quarantine entries for files with a non-null ``reason``. Entries identify the file but omit its content."""
    id_cols = [
        name
        for name in ("file_id", "country", "kind", "dataset", "file_name")
        if name in files_df.columns
    ]
    return files_df.select(*id_cols, reason.alias("reason")).filter(
        col("reason").isNotNull()
    )
