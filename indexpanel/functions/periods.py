"""Conversions between quarter labels, decimal years and ordinals.

Jobs use the ordinal ``year * 4 + quarter - 1`` internally, so consecutive quarters differ by one.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    lpad,
    raise_error,
    rint,
    shiftright,
    substring,
    trim,
    when,
)

from indexpanel.functions.columns import ColumnOrName, as_column

QuarterRange = tuple[str, str]

# Accepted quarter formats: "1997 Q3", "1997-Q3" and "Q3 1997".
_YEAR_FIRST = "(?:[0-9]{4}[ -]Q[1-4])"
_QUARTER_FIRST = "(?:Q[1-4] [0-9]{4})"
QUARTER_PATTERN = f" *+(?:{_YEAR_FIRST}|{_QUARTER_FIRST}) *+"


def ordinal(label: str) -> int:
    """Convert a quarter label passed as a job parameter to its ordinal, e.g. ``1997 Q3`` to 7990."""
    text = label.strip(" ")
    if re.fullmatch(_YEAR_FIRST, text):
        return int(text[:4]) * 4 + int(text[6]) - 1
    if re.fullmatch(_QUARTER_FIRST, text):
        return int(text[3:]) * 4 + int(text[1]) - 1
    raise ValueError(f"{label!r} is not a quarter such as '1997 Q3'")


def build_quarter_pattern(label: str) -> str:
    """Build a regular expression like ``QUARTER_PATTERN`` that matches only the given quarter."""
    year, quarter_index = divmod(ordinal(label), 4)
    return (
        f" *+(?:{year:04d}[ -]Q{quarter_index + 1}|Q{quarter_index + 1} {year:04d}) *+"
    )


def is_quarter(text: ColumnOrName) -> Column:
    """Check whether a string is a quarter label, ignoring surrounding spaces. This is cheaper than parsing it."""
    return as_column(text).rlike(rf"\A{QUARTER_PATTERN}\z")


def parse_quarter(text: ColumnOrName, *, strict: bool = False) -> Column:
    """Parse a trimmed quarter label to its ordinal. Invalid labels become null, or raise an error if ``strict``."""
    label = trim(text)

    def extract_ordinal(year_pos: int, quarter_pos: int) -> Column:
        return (
            substring(label, year_pos, 4).cast("int") * 4
            + substring(label, quarter_pos, 1).cast("int")
            - 1
        )

    period = when(label.rlike(rf"\A{_YEAR_FIRST}\z"), extract_ordinal(1, 7))
    period = period.when(label.rlike(rf"\A{_QUARTER_FIRST}\z"), extract_ordinal(4, 2))
    if strict:
        return period.when(
            label.isNotNull(), raise_error(concat(lit("Not a quarter label: "), label))
        )
    return period


def parse_year(text: ColumnOrName) -> Column:
    """Parse a four-digit year, ignoring surrounding spaces. Invalid values become null."""
    label = trim(text)
    return when(label.rlike(r"\A[0-9]{4}\z"), label.cast("int"))


def year_of(period: ColumnOrName = "period") -> Column:
    return shiftright(period, 2)


def quarter_of_year(period: ColumnOrName = "period") -> Column:
    """Return the quarter number, from 1 to 4."""
    return as_column(period) % 4 + 1


def quarter_label(period: ColumnOrName = "period") -> Column:
    """Format an ordinal as a label, e.g. ``1997 Q3``."""
    year = lpad(year_of(period).cast("string"), 4, "0")
    return concat(year, lit(" Q"), quarter_of_year(period).cast("string"))


def quarter() -> Column:
    """Return the label of ``period``, aliased as the output column ``quarter``."""
    return quarter_label().alias("quarter")


def decimal_year(period: ColumnOrName = "period") -> Column:
    """Convert an ordinal to the decimal year used in the stored panel, e.g. 1997 Q3 to 1997.5."""
    return as_column(period) / 4


def from_decimal_year(year: ColumnOrName) -> Column:
    return rint(as_column(year) * 4).cast("int")


def date_to_quarter(date: ColumnOrName) -> Column:
    """Return the ordinal of the quarter that contains a date or timestamp."""
    return F.year(date) * 4 + F.quarter(date) - 1


def in_years(start_year: int, end_year: int | None = None) -> Column:
    """Check whether ``period`` falls in a single year or an inclusive range of years."""
    return col("period").between(
        start_year * 4, (start_year if end_year is None else end_year) * 4 + 3
    )


def in_quarter_range(quarter_range: QuarterRange) -> Column:
    """Check whether ``period`` falls between two quarter labels, inclusive."""
    start, end = quarter_range
    return col("period").between(ordinal(start), ordinal(end))


def at_quarter(label: str) -> Column:
    return col("period") == ordinal(label)
