"""DuckDB SQL equivalents of the checks in :mod:`indexpanel.plans.panel_checks` that can be expressed in SQL."""

from indexpanel.plans.common_sql import (
    GROWTH_CTE,
    KEY_COLUMNS,
    QUARTER_EXPR,
    SERIES_CTE,
)
from indexpanel.plans.dashboard_sql import (
    ANNUAL_REQUESTS_SQL,
    QUERY_ANNUAL,
    QUERY_QUARTERLY,
)

VALIDATE_PANEL = f"""
WITH quarters AS (
    SELECT {KEY_COLUMNS}, quarter, count(*) AS copies, count(DISTINCT value) AS figures FROM quarterly_panel GROUP BY ALL)
SELECT {KEY_COLUMNS}, count(*) AS row_count, count(*) - count(value) AS null_rows,
    count(DISTINCT quarter) FILTER (copies > 1) AS repeated_quarters,
    count(DISTINCT quarter) FILTER (figures > 1) AS conflicting_quarters,
    CAST((max(quarter) - min(quarter)) * 4 AS BIGINT) + 1 - count(DISTINCT quarter) AS missing_quarters,
    CASE abs(avg(value) FILTER (floor(quarter) = 2020) - 100) <= 0.5
        WHEN true THEN 'ok' WHEN false THEN 'off' ELSE 'none' END AS base_status
FROM quarterly_panel JOIN quarters USING ({KEY_COLUMNS}, quarter) GROUP BY {KEY_COLUMNS}
"""

GROWTH_OUTLIERS = f"""
WITH {GROWTH_CTE},
centred AS (SELECT *, median(growth_pct) OVER (PARTITION BY {KEY_COLUMNS}) AS median_growth FROM growth)
SELECT {KEY_COLUMNS}, {QUARTER_EXPR}, growth_pct, median_growth,
    median(abs(growth_pct - median_growth)) OVER (PARTITION BY {KEY_COLUMNS}) AS spread
FROM centred QUALIFY spread <> 0 AND abs(growth_pct - median_growth) > 10 * spread
"""

FIND_DECIMAL_SLIPS = f"""
WITH {SERIES_CTE},
positive AS (SELECT * FROM series WHERE value > 0),
triples AS (
    SELECT *, CAST(log10(value / sqrt(previous * coming)) AS INT) AS places
    FROM positive
    JOIN (SELECT {KEY_COLUMNS}, period + 1 AS period, value AS previous FROM positive) USING ({KEY_COLUMNS}, period)
    JOIN (SELECT {KEY_COLUMNS}, period - 1 AS period, value AS coming FROM positive) USING ({KEY_COLUMNS}, period))
SELECT {KEY_COLUMNS}, {QUARTER_EXPR}, value, value / pow(10, places) AS corrected_value, places
FROM triples
WHERE places <> 0 AND corrected_value BETWEEN 0.75 * greatest(previous, coming) AND 1.25 * least(previous, coming)
"""

FIND_LABEL_VARIANTS = """
WITH spellings AS (
    SELECT country, count(*) AS row_count
    FROM (SELECT country FROM quarterly_panel UNION ALL SELECT country FROM annual_panel) GROUP BY ALL)
SELECT country, row_count,
    first_value(country) OVER (PARTITION BY lower(trim(country, ' ')) ORDER BY row_count DESC, country) AS preferred
FROM spellings QUALIFY count(*) OVER (PARTITION BY lower(trim(country, ' '))) > 1
"""

VALIDATE_SELECTIONS = f"""
WITH {SERIES_CTE},
asked AS (
    SELECT DISTINCT * FROM (
        SELECT * EXCLUDE (industries), unnest(industries) AS industry
        FROM (SELECT * EXCLUDE (countries), unnest(countries) AS country FROM selections))
    WHERE frequency = 'Quarterly'),
quarterly AS (
    SELECT selection_id, {KEY_COLUMNS}, count(period) AS stored,
        count(value) FILTER (period / 4 BETWEEN range_from AND range_to) AS in_range,
        count(value) FILTER (period / 4 BETWEEN range_from AND range_to
            AND (view_mode <> 'YoY' OR period % 4 + 1 = yoy_quarter)) AS in_view,
        count(*) FILTER (period // 4 = base_year) AS base_rows, avg(value) FILTER (period // 4 = base_year) AS base
    FROM asked LEFT JOIN series USING ({KEY_COLUMNS}) GROUP BY ALL),
yearly AS (
    SELECT selection_id, country, 'Total', variable, count(year),
        count(value) FILTER (year BETWEEN range_from AND range_to OR year = extra_year) AS in_range, in_range,
        count(*) FILTER (year = base_year), avg(value) FILTER (year = base_year)
    FROM ({ANNUAL_REQUESTS_SQL}) LEFT JOIN (SELECT country, variable, year, avg(value) AS value FROM annual_panel GROUP BY ALL)
        USING (country)
    GROUP BY selection_id, country, variable),
answered AS (
    SELECT selection_id, {KEY_COLUMNS}, true AS is_answered FROM ({QUERY_QUARTERLY})
    UNION SELECT selection_id, country, 'Total', variable, true FROM ({QUERY_ANNUAL}))
SELECT selection_id, {KEY_COLUMNS},
    CASE WHEN stored = 0 THEN 'unknown_series' WHEN in_range = 0 THEN 'empty_range'
        WHEN in_view = 0 THEN 'no_matching_quarter' WHEN base_rows > 0 AND base IS NULL THEN 'null_base'
        WHEN is_answered IS NULL THEN 'no_predecessor' WHEN base_rows = 0 OR base = 0 THEN 'not_rebased' END AS problem
FROM (FROM quarterly UNION ALL FROM yearly) LEFT JOIN answered USING (selection_id, {KEY_COLUMNS})
WHERE problem IS NOT NULL
"""
