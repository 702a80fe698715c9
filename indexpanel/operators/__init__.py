"""DataFrame transformations for index series.

Operators take the columns that identify a series as ``keys``. They expect an integer ``period`` column (a quarter
ordinal or a year) and, unless specified otherwise, a double ``value`` column.

An argument named ``rows`` may contain any number of rows per period. An argument named ``series`` is unique by key and
period, so each series is bounded by the number of calendar periods and safely fits in a window partition or an array.
"""
