"""DuckDB reference queries for :mod:`indexpanel.plans.rebasing`."""

from indexpanel.plans.common_sql import (
    KEY_COLUMNS,
    QUARTER_EXPR,
    SERIES_CTE,
    rebase_or_null_sql,
    rebase_or_keep_sql,
)

REBASE_QUARTERLY = f"""
SELECT quarter, country, industry, {rebase_or_keep_sql("value", "floor(quarter) = 2019", KEY_COLUMNS)} AS value, variable
FROM quarterly_panel
"""

REBASE_ANNUAL = f"""
SELECT year, country, {rebase_or_keep_sql("value", "year = 2015", "country, variable")} AS value, variable
FROM annual_panel
"""

REBASE_TO_PERIOD = f"""
WITH {SERIES_CTE}
SELECT {KEY_COLUMNS}, {QUARTER_EXPR}, {rebase_or_null_sql("value", "period = 2007 * 4", KEY_COLUMNS)} AS value
FROM series SEMI JOIN (SELECT * FROM quarterly_panel WHERE quarter = 2007) anchored USING ({KEY_COLUMNS})
"""

BASE_YEAR_MEANS = f"""
SELECT {KEY_COLUMNS}, CAST(base_year AS INT) AS base_year, count(quarter) AS row_count, count(value) AS value_count,
    avg(value) AS base_mean,
    CASE WHEN count(quarter) = 0 OR avg(value) = 0 THEN 'unchanged' WHEN count(value) = 0 THEN 'all_null'
        ELSE 'rebased' END AS outcome
FROM (SELECT *, unnest(range(1997, 2025)) AS base_year FROM (SELECT DISTINCT {KEY_COLUMNS} FROM quarterly_panel))
LEFT JOIN (SELECT *, CAST(floor(quarter) AS BIGINT) AS base_year FROM quarterly_panel) USING ({KEY_COLUMNS}, base_year)
GROUP BY {KEY_COLUMNS}, base_year
"""
