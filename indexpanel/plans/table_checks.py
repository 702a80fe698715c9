"""Data quality checks for the input table constraints that all other jobs rely on."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    inline,
    lit,
    struct,
    when,
)

from indexpanel.sources.tables import OPTIONAL_COLUMNS, SCHEMAS, UNIQUE_COLUMNS, load


def validate_input_tables(
    spark: SparkSession, data_dir: str, *, tables: Sequence[str] = tuple(SCHEMAS)
) -> DataFrame:
    """Check the input tables for nulls in required columns and duplicates in unique key columns.

    ``status`` is ``has_nulls``, ``not_unique``, ``all_null`` or ``ok``. Spark reads a column missing from a Parquet
    file as null, so ``all_null`` often indicates a misnamed column.
    """
    return reduce(
        DataFrame.union,
        (_profile_columns(load(spark, data_dir, name), name) for name in tables),
    )


def _profile_columns(rows: DataFrame, table: str) -> DataFrame:
    def build_column_stats(column: str) -> Column:
        duplicate_count = (
            count(column) - count_distinct(column)
            if column == UNIQUE_COLUMNS.get(table)
            else lit(None)
        )
        return struct(
            lit(column).alias("column_name"),
            (count("*") - count(column)).alias("null_rows"),
            duplicate_count.cast("bigint").alias("repeated_values"),
        )

    has_nulls = col("null_rows") > 0
    status = (
        when(
            has_nulls & ~col("column_name").isin(list(OPTIONAL_COLUMNS.get(table, ()))),
            "has_nulls",
        )
        .when(col("repeated_values") > 0, "not_unique")
        .when(has_nulls & (col("null_rows") == col("row_count")), "all_null")
        .otherwise("ok")
    )
    return (
        rows.agg(
            count("*").alias("row_count"),
            array(*map(build_column_stats, rows.columns)).alias("columns"),
        )
        .select(lit(table).alias("table_name"), "row_count", inline("columns"))
        .select(
            "table_name",
            "column_name",
            "row_count",
            "null_rows",
            "repeated_values",
            status.alias("status"),
        )
    )
