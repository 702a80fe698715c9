"""Small helpers for building column expressions."""

from __future__ import annotations

import json
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, from_json, lit, when

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def case_when(cases: Iterable[tuple[Column, object]]) -> Column:
    """Build a CASE WHEN from ``(condition, result)`` pairs. The first match wins, and ``.otherwise`` can be chained."""
    first, *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, when(*first))


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Build an array or map literal as one expression. ``lit`` builds one per element, which is slow at scale."""
    return from_json(lit(json.dumps(value)), data_type)


def with_pushdown_barrier(expr: Column) -> Column:
    """Prevent predicate pushdown from inlining an expensive expression into every downstream filter on it.

    Filters are not pushed through a generator. Like any generator, this must be a top-level column of a projection.
    """
    return explode(array(expr))
