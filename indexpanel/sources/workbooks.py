"""Decode landed workbooks into a DataFrame of sheet rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import arrow_udf, col, get, min_by, when

from indexpanel.functions.numbers import parse_number
from indexpanel.runtime import materialise, register_pickle_by_value
from indexpanel.sources.files import repartition_by_file, rejected
from indexpanel.sources.store import JobOutput
from indexpanel.sources.tables import load
from indexpanel.sources.xlsx import (
    CORRUPT_FILE_ERRORS,
    Workbook,
    column_letters_to_number,
)

register_pickle_by_value(__name__)

# Data sheet name by workbook kind. Other kinds default to their first sheet.
DATA_SHEETS = {"divisions": "Table_23", "sectors": "Quarterly"}

_FILE_COLUMNS = ["file_id", "country", "kind", "file_name"]
_DECODED_SCHEMA = (
    "file_id bigint, country string, kind string, file_name string, "
    "problem string, sheet_no int, sheet string, row_no int, cells array<string>"
)
_ROW_TYPES = {
    "problem": pa.string(),
    "sheet_no": pa.int32(),
    "sheet": pa.string(),
    "row_no": pa.int32(),
    "cells": pa.list_(pa.string()),
}
_ROWS_PER_BATCH = 10_000


def workbook_files(spark: SparkSession, data_dir: str, *kinds: str) -> DataFrame:
    """Load the landed workbooks, optionally filtered to the given kinds."""
    files_df = load(spark, data_dir, "workbook_files")
    return files_df.filter(col("kind").isin(*kinds)) if kinds else files_df


def _make_error_row(reason: str) -> tuple:
    return (reason, None, None, None, None)


def _iter_workbook_rows(
    content: bytes | None, kind: str, all_sheets: bool
) -> Iterator[tuple]:
    """Yield a workbook's rows lazily. On failure, which can occur midway, the last row is an error row."""
    if not content:
        yield _make_error_row("empty")
        return
    try:
        workbook = Workbook(content)
        sheets = list(enumerate(workbook.sheets, start=1))
        if not all_sheets:
            sheets = [
                (sheet_no, name)
                for sheet_no, name in sheets
                if name == DATA_SHEETS.get(kind, name)
            ][:1]
            if not sheets:
                yield _make_error_row("missing_sheet")
        yield from (
            (None, sheet_no, name, *row)
            for sheet_no, name in sheets
            for row in workbook.rows(name)
        )
    except CORRUPT_FILE_ERRORS:
        yield _make_error_row("unreadable")


def _find_first_error(rows: Iterable[tuple]) -> str | None:
    return next((row[0] for row in rows if row[0]), None)


def _read_rows_or_error(
    content: bytes | None, kind: str, all_sheets: bool
) -> Iterable[tuple]:
    """Return all rows or a single error row. A workbook too large to buffer is validated first, then re-read."""
    rows = _iter_workbook_rows(content, kind, all_sheets)
    buffered_rows = list(islice(rows, _ROWS_PER_BATCH))
    if reason := _find_first_error(chain(buffered_rows, rows)):
        return [_make_error_row(reason)]
    return (
        buffered_rows
        if len(buffered_rows) < _ROWS_PER_BATCH
        else _iter_workbook_rows(content, kind, all_sheets)
    )


def _decode_batches(
    batches: Iterator[pa.RecordBatch], all_sheets: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = (
            (file_index, *row)
            for file_index, (content, kind) in enumerate(
                zip(batch["content"], batch["kind"])
            )
            for row in _read_rows_or_error(content.as_py(), kind.as_py(), all_sheets)
        )
        while chunk := list(islice(rows, _ROWS_PER_BATCH)):
            file_indices, *columns = zip(*chunk)
            decoded_arrays = [
                pa.array(values, arrow_type)
                for values, arrow_type in zip(columns, _ROW_TYPES.values())
            ]
            metadata_arrays = (
                batch.select(_FILE_COLUMNS).take(list(file_indices)).columns
            )
            yield pa.record_batch(
                metadata_arrays + decoded_arrays, names=[*_FILE_COLUMNS, *_ROW_TYPES]
            )


def decode(files_df: DataFrame, *, all_sheets: bool = False) -> DataFrame:
    """Decode each workbook's data sheet, or all its sheets, into one row per sheet row.

    ``cells`` holds the row's string values in column order. An invalid file instead produces a single row with
    ``problem`` set to ``empty``, ``unreadable`` or ``missing_sheet``.
    """
    repartitioned_df = repartition_by_file(files_df.select(*_FILE_COLUMNS, "content"))
    return repartitioned_df.mapInArrow(
        partial(_decode_batches, all_sheets=all_sheets), _DECODED_SCHEMA
    )


def problem() -> Column:
    """Return the reason :func:`decode` would reject a workbook, or null if it is valid."""

    @arrow_udf("string")
    def validate_workbooks(contents: pa.Array, kinds: pa.Array) -> pa.Array:
        files = zip(contents, kinds)
        rows_per_file = (
            _iter_workbook_rows(content.as_py(), kind.as_py(), all_sheets=False)
            for content, kind in files
        )
        return pa.array(
            [_find_first_error(rows) for rows in rows_per_file], pa.string()
        )

    return validate_workbooks("content", "kind")


def read_sheet_rows(files_df: DataFrame) -> DataFrame:
    """Return the rows of each valid workbook's data sheet."""
    return decode(files_df).filter(col("problem").isNull())


def read_sheet_rows_with_quarantine(
    files_df: DataFrame,
    output: JobOutput,
    quarantine_name: str,
    *,
    all_sheets: bool = False,
) -> DataFrame:
    """Decode the workbooks once, quarantine the invalid ones, and return the rows of the valid ones."""
    decoded_df = materialise(decode(files_df, all_sheets=all_sheets))
    output.quarantine(quarantine_name, rejected(decoded_df, col("problem")))
    return decoded_df.filter(col("problem").isNull())


def cell(column_letters: str) -> Column:
    """Return a sheet row's text in the given column, such as ``A`` or ``GW``, or null if the cell is empty."""
    return get("cells", column_letters_to_number(column_letters) - 1)


def extract_table(
    df: DataFrame,
    first_row: int,
    text_cols: Mapping[str, str],
    numeric_cols: Mapping[str, str],
) -> DataFrame:
    """Extract a table starting at ``first_row``. ``text_cols`` and ``numeric_cols`` map names to column letters."""
    return df.filter(col("row_no") >= first_row).select(
        "file_id",
        "country",
        "row_no",
        *[cell(letters).alias(name) for name, letters in text_cols.items()],
        *[
            parse_number(cell(letters)).alias(name)
            for name, letters in numeric_cols.items()
        ],
    )


def get_header_value(is_header: Column, value: Column) -> Column:
    """Evaluate ``value`` on each file's first row matching ``is_header`` and propagate it to all the file's rows."""
    header_row_no = when(is_header, col("row_no"))
    return min_by(when(is_header, value), header_row_no).over(
        Window.partitionBy("file_id")
    )
