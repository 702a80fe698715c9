"""DuckDB SQL version of the linear trend in :mod:`indexpanel.plans.trends`. Other fits are tested by brute force."""

from indexpanel.plans.common_sql import KEY_COLUMNS, SERIES_CTE, label

LINEAR_TREND = f"""
WITH {SERIES_CTE},
known AS (SELECT *, period - 2009 * 4 AS t FROM series WHERE value IS NOT NULL),
lines AS (
    SELECT {KEY_COLUMNS}, count(*) AS points, regr_intercept(value, t) AS intercept, regr_slope(value, t) AS slope
    FROM known WHERE t BETWEEN 0 AND 43 GROUP BY ALL HAVING count(*) >= 2)
SELECT lines.*, {label()} AS latest_quarter, value AS latest_value, intercept + slope * t AS trend_value
FROM lines JOIN known USING ({KEY_COLUMNS}) QUALIFY period = max(period) OVER (PARTITION BY {KEY_COLUMNS})
"""
