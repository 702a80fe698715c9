"""Parsers for the five workbook layouts. Each converts sheet rows to typed rows, keeping ``file_id`` and ``country``.

Columns and headers are located by their text wherever the layout allows, so a new quarter or division needs no config
change. Windows are partitioned by file, and each file fits in a single landed row, so partition size is bounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_contains,
    array_position,
    arrays_zip,
    avg,
    coalesce,
    col,
    concat,
    get,
    inline,
    lit,
    posexplode,
    row_number,
    substr,
    transform,
    trim,
    when,
)

from indexpanel.functions.numbers import parse_number
from indexpanel.functions.periods import parse_quarter
from indexpanel.operators.composites import INDUSTRY_WILDCARD
from indexpanel.sources.files import repartition_by_file
from indexpanel.sources.workbooks import cell, get_header_value, extract_table

# Section name for the whole-economy column of a division sheet, and also the prefix of that column's header.
ALL_SECTIONS = "A to T"
_SPLIT_SECTION_PREFIX = "Part of "

# 1-based row numbers.
_DIVISION_HEADER, _DIVISION_FIRST_ROW = 5, 8
_CONTRIBUTION_FIRST_ROW = 13
_BREAKDOWN_FIRST_ROW = 8


def _sheet_row_number() -> Column:
    return row_number().over(Window.partitionBy("file_id").orderBy("row_no"))


def _column_sections() -> Column:
    """Map each column of a division sheet to the section it contributes to.

    Section ``X`` consists of its ``Part of X`` columns. A column headed ``X`` is used only if there are none, because
    otherwise it is their subtotal.
    """
    headers = transform("cells", lambda text: trim(coalesce(text, lit(""))))
    total_index = (
        array_position(
            transform(headers, lambda header: header.startswith(ALL_SECTIONS)), True
        )
        - 1
    )

    def resolve_section(header: Column, index: Column) -> Column:
        return (
            when(
                header.startswith(ALL_SECTIONS),
                when(index == total_index, ALL_SECTIONS),
            )
            .when(
                header.startswith(_SPLIT_SECTION_PREFIX),
                substr(header, lit(len(_SPLIT_SECTION_PREFIX) + 1)),
            )
            .when(
                ~array_contains(headers, concat(lit(_SPLIT_SECTION_PREFIX), header)),
                header,
            )
        )

    return transform(headers, resolve_section)


def parse_division_values(
    sheet_df: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Unpivot division sheets to one row per file, quarter and column, with ``section`` (null if none) and ``value``.

    Duplicate quarters are averaged per column. The quarter label column has no numeric values and serves as the
    placeholder for every industry. ``num_partitions`` is passed to :func:`repartition_by_file`.
    """
    section = when(col("column") == 0, INDUSTRY_WILDCARD).otherwise(
        get("sections", "column")
    )
    return (
        repartition_by_file(sheet_df, num_partitions)
        .withColumn(
            "sections",
            get_header_value(col("row_no") == _DIVISION_HEADER, _column_sections()),
        )
        .withColumn("period", parse_quarter(cell("A")))
        .filter((col("row_no") >= _DIVISION_FIRST_ROW) & col("period").isNotNull())
        .select(
            "file_id",
            "country",
            "period",
            "sections",
            posexplode("cells").alias("column", "text"),
        )
        .groupBy("file_id", "country", "period", "column", section.alias("section"))
        .agg(avg(parse_number("text")).alias("value"))
    )


def parse_sector_values(
    sheet_df: DataFrame, sector: str, units: str, num_partitions: int | None = None
) -> DataFrame:
    """Unpivot a quarter-per-column sheet to ``measure``, ``period`` and ``value`` rows for the given sector and units."""
    is_header = cell("A") == "Sector"
    is_selected = (cell("A") == sector) & (cell("D") == units)
    return (
        repartition_by_file(sheet_df.filter(is_header | is_selected), num_partitions)
        .withColumn(
            "periods",
            get_header_value(
                is_header, transform("cells", lambda text: parse_quarter(text))
            ),
        )
        .filter(is_selected)
        .withColumn("measure", cell("C"))
        .select(
            "file_id",
            "country",
            "measure",
            inline(arrays_zip("periods", "cells")).alias("period", "text"),
        )
        .select(
            "file_id",
            "country",
            "measure",
            "period",
            parse_number("text").alias("value"),
        )
        .dropna(subset=["period", "value"])
    )


def contributions(sheet_df: DataFrame) -> DataFrame:
    """Parse ``industry``, ``contribution`` and ``size``, dropping rows with nulls and the leading whole-economy row."""
    return (
        extract_table(
            sheet_df,
            _CONTRIBUTION_FIRST_ROW,
            {"industry": "A"},
            {"contribution": "B", "size": "C"},
        )
        .dropna()
        .withColumn("is_first", _sheet_row_number() == 1)
        .filter(~col("is_first"))
        .drop("is_first")
    )


def breakdown(sheet_df: DataFrame) -> DataFrame:
    """Parse each industry's changes in output per hour, GVA and sign-reversed hours, converting fractions to per cent."""
    change_cols = {"oph_pct": "B", "gva_pct": "C", "hours_reversed_pct": "D"}
    return (
        extract_table(sheet_df, _BREAKDOWN_FIRST_ROW, {"industry": "A"}, change_cols)
        .dropna(how="all", subset=list(change_cols))
        .withColumns({name: col(name) * 100 for name in change_cols})
    )


def gdp_growth(sheet_df: DataFrame) -> DataFrame:
    """Parse the ``Quarter`` and ``GDP`` columns, numbering rows in sheet order. Quarter labels are not validated."""

    def find_column_index(header: str) -> Column:
        return get_header_value(
            col("row_no") == 1, array_position("cells", header).cast("int") - 1
        )

    return (
        sheet_df.withColumns(
            {
                "quarter_at": find_column_index("Quarter"),
                "gdp_at": find_column_index("GDP"),
            }
        )
        .filter((col("row_no") > 1) & (col("quarter_at") >= 0) & (col("gdp_at") >= 0))
        .withColumns(
            {"quarter": get("cells", "quarter_at"), "gdp": get("cells", "gdp_at")}
        )
        .dropna(how="all", subset=["quarter", "gdp"])
        .withColumns(
            {"position": _sheet_row_number(), "growth_pct": parse_number("gdp")}
        )
        .select("file_id", "country", "position", "quarter", "growth_pct")
    )
