"""DuckDB SQL equivalents of the plans in :mod:`indexpanel.plans.menus`."""

from indexpanel.plans.common_sql import KEY_COLUMNS, SERIES_CTE, label

DISTINCT_MEMBERS = f"""
WITH members AS (
    SELECT 'quarterly' AS panel, unnest(['quarter', 'country', 'industry', 'variable']) AS dimension,
        unnest([{label("CAST(quarter * 4 AS INT)")}, {KEY_COLUMNS}]) AS member
    FROM quarterly_panel
    UNION ALL
    SELECT 'annual', unnest(['year', 'country', 'variable']), unnest([CAST(year AS VARCHAR), country, variable])
    FROM annual_panel)
SELECT panel, dimension, member, count(*) AS row_count, count(*) OVER (PARTITION BY panel, dimension) AS member_count
FROM members GROUP BY panel, dimension, member
"""

SORT_PINNED = """
SELECT country, pinned, row_number() OVER (ORDER BY NOT pinned, country) AS position
FROM (SELECT DISTINCT country, country IN ('Euro Area', 'European Union', 'UK', 'US') AS pinned FROM quarterly_panel)
"""

PERIOD_BOUNDS = f"""
WITH {SERIES_CTE},
ends AS (
    SELECT {KEY_COLUMNS}, min(period) AS earliest, max(period) AS latest,
        arg_min(value, period) AS start_value, arg_max(value, period) AS end_value
    FROM series WHERE value IS NOT NULL GROUP BY ALL)
SELECT {KEY_COLUMNS}, {label("earliest")} AS first_quarter, {label("latest")} AS last_quarter, start_value, end_value,
    (SELECT max(period) FROM series) - latest AS quarters_behind
FROM (SELECT DISTINCT {KEY_COLUMNS} FROM series) LEFT JOIN ends USING ({KEY_COLUMNS})
"""

COUNTRY_COVERAGE = """
SELECT country, CASE WHEN a.n IS NULL THEN 'quarterly' WHEN q.n IS NULL THEN 'annual' ELSE 'both' END AS found_in,
    coalesce(q.n, 0) AS quarterly_series, coalesce(a.n, 0) AS annual_series
FROM (SELECT country, count(DISTINCT (industry, variable)) AS n FROM quarterly_panel GROUP BY ALL) q
FULL JOIN (SELECT country, count(DISTINCT variable) AS n FROM annual_panel GROUP BY ALL) a USING (country)
"""
