"""DuckDB reference queries for the jobs in :mod:`indexpanel.plans.report` that do not read workbooks."""

from indexpanel.plans.common_sql import (
    LABELLED_CTE,
    QUARTER_EXPR,
    RELEASES_CTE,
    pct_change_sql,
    rebase_or_null_sql,
    parse_period_sql,
    round_sql,
)

COMPARE_ERAS = f"""
WITH {RELEASES_CTE},
methods AS (
    SELECT country, kind, era, period, unnest(['LFS', 'RTI']) AS method, unnest([field2, field3]) AS value
    FROM newest JOIN (VALUES ('pre-COVID', 2014.75, 2019.0), ('post-COVID', 2021.25, 2025.5)) eras(era, opens, closes)
        ON period / 4 BETWEEN opens AND closes
    WHERE kind IN ('methods_hour', 'methods_worker'))
SELECT country, kind, era, method, {QUARTER_EXPR}, value, {round_sql(pct_change_sql("value", "previous"))} AS growth_pct
FROM methods JOIN (SELECT country, kind, era, method, period + 1 AS period, value AS previous FROM methods)
    USING (country, kind, era, method, period)
WHERE value IS NOT NULL AND previous <> 0
"""

ANCHORED_INDEX = f"""
WITH {RELEASES_CTE},
measures AS (
    SELECT country, period, unnest(['Gross Value Added', 'Hours Worked', 'Output Per Hour']) AS variable,
        unnest([field2, field3, field4]) AS figure
    FROM newest
    WHERE kind = 'per_hour' AND period / 4 BETWEEN 2007 AND 2025.5
        AND file_id IN (SELECT file_id FROM newest WHERE period = 2007 * 4))
SELECT country, variable, {QUARTER_EXPR}, {rebase_or_null_sql("figure", "period = 2007 * 4", "country, variable")} AS value
FROM measures
"""

GROWTH_LEAGUE = f"""
WITH {LABELLED_CTE},
latest AS (
    SELECT * FROM labelled
    WHERE dataset = 'gdp_growth' AND area IS NOT NULL AND {parse_period_sql("time_period")} = 2025 * 4 + 2
    QUALIFY rank() OVER (PARTITION BY area ORDER BY released_on DESC, file_id DESC) = 1),
countries AS (
    SELECT area AS country, avg(value) AS growth, bool_or(obs_status = 'P') AS flagged FROM latest GROUP BY ALL)
SELECT country, '2025 Q3' AS quarter, row_number() OVER (ORDER BY growth NULLS LAST, country) AS position,
    {round_sql("growth", 10)} AS growth_pct,
    CASE WHEN growth_pct < 0 THEN 'Negative' WHEN growth_pct IS NOT NULL THEN 'Positive' END AS sign,
    country || CASE WHEN flagged OR country IN ('Canada', 'Germany') THEN '*' ELSE '' END AS label
FROM countries
"""
