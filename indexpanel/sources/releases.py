"""Readers for release files: CSVs with a variable-length preamble, a header, and one record per quarter.

Data records are identified by the quarter label in their first field, so no offsets need adjusting when a publisher
adds a note or a footer.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    avg,
    col,
    get,
    posexplode,
    transform,
    when,
)

from indexpanel.functions.columns import with_pushdown_barrier
from indexpanel.functions.csv_text import field, has_record
from indexpanel.functions.numbers import mean_where, parse_number
from indexpanel.functions.periods import (
    QUARTER_PATTERN,
    is_quarter,
    parse_quarter,
    build_quarter_pattern,
)
from indexpanel.sources.files import is_empty_file, rejected, with_records
from indexpanel.sources.tables import load

PRODUCTIVITY_KINDS = ("per_hour", "per_worker")
METHOD_KINDS = ("methods_hour", "methods_worker")

# 1-based field positions in the productivity and methods layouts.
OUTPUT, LABOUR, PRODUCTIVITY = 2, 3, 4
LFS, RTI = 2, 3


def release_files(spark: SparkSession, data_dir: str, *kinds: str) -> DataFrame:
    """Load the landed release files, optionally filtered to the given kinds."""
    files_df = load(spark, data_dir, "release_files")
    return files_df.filter(col("kind").isin(*kinds)) if kinds else files_df


def _is_data_record(record: Column) -> Column:
    return is_quarter(get(record, 0))


def _parse_record_period(record: Column) -> Column:
    return parse_quarter(get(record, 0))


def _find_first_record(*labels: str) -> Column:
    """Return a file's first record whose first field is one of ``labels``."""
    return get(F.filter("records", lambda record: get(record, 0).isin(*labels)), 0)


def data_records(files_df: DataFrame) -> DataFrame:
    """Explode files into one row per data record, adding ``header``, ``record_no``, ``period`` and ``fields``."""
    return (
        with_records(files_df)
        .withColumn("header", _find_first_record("Date", "Period"))
        .select(
            "*",
            posexplode(F.filter("records", _is_data_record)).alias(
                "record_no", "fields"
            ),
        )
        .withColumns(
            {
                "record_no": col("record_no") + 1,
                "period": _parse_record_period(col("fields")),
            }
        )
        .drop("content", "records")
    )


def parse_numeric_field(position: int) -> Column:
    return parse_number(get("fields", position - 1))


def figures(
    files_df: DataFrame,
    field_positions: Mapping[str, int],
    carry: Sequence[str] = (),
    *,
    positive_only: bool = False,
) -> DataFrame:
    """Return one row per file and quarter, with a numeric column per ``field_positions`` entry and the ``carry`` columns.

    Duplicate quarters within a file are averaged. With ``positive_only``, non-positive values are ignored. The result
    is partitioned by ``file_id``.
    """

    def mean(value: Column) -> Column:
        return mean_where(value > 0, value) if positive_only else avg(value)

    agg_exprs = [
        mean(parse_numeric_field(position)).alias(name)
        for name, position in field_positions.items()
    ]
    return data_records(files_df).groupBy("file_id", *carry, "period").agg(*agg_exprs)


def parse_preambles(files_df: DataFrame) -> DataFrame:
    """Extract each file's ``title``, ``notes`` and ``unit``, and the ``periods`` of its data records."""
    return with_records(files_df).select(
        "file_id",
        field(get("records", 0), 1).alias("title"),
        field(_find_first_record("Notes"), 2).alias("notes"),
        field(_find_first_record("Unit"), 2).alias("unit"),
        with_pushdown_barrier(
            array_compact(transform("records", _parse_record_period))
        ).alias("periods"),
    )


def problem(anchor_quarter: str | None = None) -> Column:
    """Return a file's rejection reason, or null if it is valid. The file must contain ``anchor_quarter``, if given."""
    reason = when(is_empty_file(), "empty").when(
        ~has_record("content", QUARTER_PATTERN), "unreadable"
    )
    return (
        reason.when(
            ~has_record("content", build_quarter_pattern(anchor_quarter)),
            "missing_anchor",
        )
        if anchor_quarter
        else reason
    )


def unusable(files_df: DataFrame, anchor_quarter: str | None = None) -> DataFrame:
    """Return quarantine entries for files that fail the checks in :func:`problem`."""
    return rejected(files_df, problem(anchor_quarter))
