"""Parse, compare, round and format numbers. Division by zero returns null, never an error or infinity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    format_string,
    lit,
    rint,
    try_divide,
    when,
)

from indexpanel.functions.columns import ColumnOrName, as_column

_DECIMAL_TEXT = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)


def parse_number(text: ColumnOrName) -> Column:
    """Parse a decimal string as a finite double. Placeholders such as ``N.A.``, ``..`` or ``[x]`` become null.

    A plain cast would also accept ``NaN``, ``Infinity``, ``1d`` and hexadecimal strings.
    """
    text = as_column(text)
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_TEXT) & (F.abs(number) < float("inf")), number)


def rebase_index(value: ColumnOrName, base: ColumnOrName) -> Column:
    """Rescale ``value`` to an index where ``base`` is 100."""
    return try_divide(value, base) * 100


def percent_change(value: ColumnOrName, previous: ColumnOrName) -> Column:
    return (try_divide(value, previous) - 1) * 100


def round_half_even(value: ColumnOrName, decimals: int) -> Column:
    """Round as NumPy does: scale, round half to even, then scale back. Adding zero normalises negative zero.

    Spark's ``bround`` rounds the decimal representation instead, so it differs on many half-way values.
    """
    scale = 10**decimals
    return rint(as_column(value) * scale) / scale + 0.0


def clip(value: ColumnOrName, limit: float) -> Column:
    """Clamp a value between ``-limit`` and ``limit``. Nulls are preserved."""
    value = as_column(value)
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def percent_label(percent: ColumnOrName) -> Column:
    """Format a percentage to one decimal place, e.g. ``-1.2%``. Nulls are preserved."""
    percent = as_column(percent)
    return when(
        percent.isNotNull(), format_string("%.1f%%", round_half_even(percent, 1))
    )


def sign_label(value: ColumnOrName) -> Column:
    """Return ``Negative`` for values below zero and ``Positive`` for zero and above. Nulls are preserved."""
    value = as_column(value)
    return when(value < 0, "Negative").when(value >= 0, "Positive")


def is_large_move(
    change: ColumnOrName, max_change: ColumnOrName, min_ratio: float
) -> Column:
    """Check whether the absolute change is at least ``min_ratio`` times ``max_change``. Nulls return false."""
    return coalesce(F.abs(change) >= as_column(max_change) * min_ratio, lit(False))


def mean_where(condition: Column, value: ColumnOrName = "value") -> Column:
    """Aggregate function: return the mean of the non-null values in rows that satisfy ``condition``."""
    return avg(when(condition, as_column(value)))
