"""DuckDB reference queries for :mod:`indexpanel.plans.reshaping`."""

from indexpanel.plans.common_sql import (
    KEY_COLUMNS,
    QUARTER_EXPR,
    SERIES_CTE,
    pct_change_sql,
)

QUARTERS_TO_WIDE = f"""
WITH cells AS (
    SELECT {KEY_COLUMNS}, quarter, count(*) AS copies, CASE WHEN count(*) = 1 THEN min(value) END AS value
    FROM quarterly_panel GROUP BY {KEY_COLUMNS}, quarter)
SELECT {KEY_COLUMNS}, CAST(floor(quarter) AS INT) AS year,
    min(value) FILTER (quarter % 1 = 0) AS q1, min(value) FILTER (quarter % 1 = 0.25) AS q2,
    min(value) FILTER (quarter % 1 = 0.5) AS q3, min(value) FILTER (quarter % 1 = 0.75) AS q4,
    CAST(count(*) FILTER (copies > 1) AS INT) AS repeated_cells
FROM cells GROUP BY ALL
"""

DENSIFY_QUARTERS = f"""
WITH {SERIES_CTE},
grid AS (
    SELECT {KEY_COLUMNS}, unnest((SELECT list(DISTINCT period) FROM series)) AS period
    FROM (SELECT DISTINCT {KEY_COLUMNS} FROM series))
SELECT {KEY_COLUMNS}, {QUARTER_EXPR}, value, coalesce(observed, false) AS observed
FROM grid LEFT JOIN (SELECT *, true AS observed FROM series) USING ({KEY_COLUMNS}, period)
"""

FILL_SERIES_GAPS = f"""
WITH {SERIES_CTE},
known AS (SELECT *, period AS known_at FROM series WHERE value IS NOT NULL),
grid AS (SELECT {KEY_COLUMNS}, unnest(generate_series(min(period), max(period))) AS period FROM known GROUP BY {KEY_COLUMNS}),
neighbours AS (
    SELECT {KEY_COLUMNS}, period, value,
        last_value(value IGNORE NULLS) OVER back AS y0, last_value(known_at IGNORE NULLS) OVER back AS x0,
        last_value(value IGNORE NULLS) OVER ahead AS y1, last_value(known_at IGNORE NULLS) OVER ahead AS x1
    FROM grid LEFT JOIN known USING ({KEY_COLUMNS}, period)
    WINDOW back AS (PARTITION BY {KEY_COLUMNS} ORDER BY period), ahead AS (PARTITION BY {KEY_COLUMNS} ORDER BY period DESC))
SELECT {KEY_COLUMNS}, {QUARTER_EXPR}, coalesce(value, (y0 * (x1 - period) + y1 * (period - x0)) / (x1 - x0)) AS value,
    neighbours.value IS NULL AS interpolated
FROM neighbours
"""

ANNUALISE_PANEL = f"""
WITH {SERIES_CTE},
years AS (SELECT {KEY_COLUMNS}, period // 4 AS year, avg(value) AS level FROM series GROUP BY ALL HAVING count(value) = 4)
SELECT {KEY_COLUMNS}, year, level AS value, {pct_change_sql("level", "previous")} AS growth_pct
FROM years LEFT JOIN (SELECT {KEY_COLUMNS}, year + 1 AS year, level AS previous FROM years) USING ({KEY_COLUMNS}, year)
"""
