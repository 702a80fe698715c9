"""DuckDB SQL equivalents of the plans in :mod:`indexpanel.plans.dashboard`."""

from indexpanel.plans.common_sql import (
    KEY_COLUMNS,
    QUARTER_EXPR,
    SERIES_CTE,
    pct_change_sql,
    rebase_or_keep_sql,
    label,
    round_sql,
)

QUERY_QUARTERLY = f"""
WITH {SERIES_CTE},
asked AS (
    SELECT DISTINCT * FROM (
        SELECT * EXCLUDE (industries), unnest(industries) AS industry
        FROM (SELECT * EXCLUDE (countries), unnest(countries) AS country FROM selections))
    WHERE frequency = 'Quarterly'),
levels AS (
    SELECT asked.*, period, {rebase_or_keep_sql("value", "period // 4 = base_year", f"selection_id, {KEY_COLUMNS}")} AS value
    FROM asked JOIN series USING ({KEY_COLUMNS}))
SELECT now.selection_id, now.country, now.industry, now.variable, {label("now.period")} AS quarter, now.value,
    {round_sql(pct_change_sql("now.value", "past.value"))} AS growth_pct
FROM levels now LEFT JOIN levels past
    ON now.selection_id = past.selection_id AND now.country = past.country AND now.industry = past.industry
    AND past.period = now.period - CASE now.view_mode WHEN 'QoQ' THEN 1 WHEN 'YoY' THEN 4 END
WHERE now.period / 4 BETWEEN now.range_from AND now.range_to AND now.value IS NOT NULL
    AND (now.view_mode = 'level' OR past.value <> 0)
    AND (now.view_mode <> 'YoY' OR now.period % 4 + 1 = now.yoy_quarter)
"""

ANNUAL_REQUESTS_SQL = """
    SELECT DISTINCT selection_id, base_year, range_from, range_to, unnest(countries) AS country,
        CASE WHEN range_from <> range_to THEN NULL
            WHEN range_to >= (SELECT max(year) FROM annual_panel) THEN range_to - 1 ELSE range_to + 1 END AS extra_year
    FROM selections WHERE frequency = 'Yearly'"""

QUERY_ANNUAL = f"""
WITH years AS (SELECT country, variable, year, avg(value) AS value FROM annual_panel GROUP BY ALL),
asked AS ({ANNUAL_REQUESTS_SQL})
SELECT selection_id, country, variable, year,
    {rebase_or_keep_sql("value", "year = base_year", "selection_id, country, variable")} AS value
FROM asked JOIN years USING (country)
QUALIFY year BETWEEN range_from AND range_to OR year = extra_year
"""

_RESULTS_CTE = f"""answers AS (
    SELECT selection_id, {KEY_COLUMNS}, quarter AS period, value, growth_pct FROM ({QUERY_QUARTERLY})
    UNION ALL
    SELECT selection_id, country, 'Total', variable, CAST(year AS VARCHAR), value, NULL FROM ({QUERY_ANNUAL}))"""

EXPORT_SELECTIONS = f"""
WITH {_RESULTS_CTE}
SELECT selection_id, first_id, frequency,
    row_number() OVER (PARTITION BY selection_id ORDER BY {KEY_COLUMNS}, period) AS position, {KEY_COLUMNS}, period,
    CAST(period[:4] AS INT) + coalesce(TRY_CAST(period[7:] AS INT) - 1, 0) / 4 AS decimal_year, value, growth_pct
FROM answers JOIN (SELECT selection_id, first_id, frequency FROM selections) USING (selection_id)
"""

COMPARE_SELECTIONS = f"""
WITH {_RESULTS_CTE},
pairs AS (
    SELECT first_id, selection_id AS second_id FROM selections WHERE first_id IN (SELECT selection_id FROM selections)),
sides AS (
    SELECT second_id, 1 AS side, first_id AS selection_id FROM pairs
    UNION ALL
    SELECT second_id, 2, second_id FROM pairs)
SELECT second_id, side, {KEY_COLUMNS}, period, value, growth_pct,
    ['first', 'second', 'both'][bit_or(side) OVER (PARTITION BY second_id, country)] AS country_in
FROM sides JOIN answers USING (selection_id)
"""

MARK_EVENTS = f"""
WITH {SERIES_CTE}
SELECT selection_id, {QUARTER_EXPR}, count(*) AS series_count
FROM (SELECT *, unnest(list_distinct(countries)) AS country FROM selections) JOIN series USING (country, variable)
WHERE frequency = 'Quarterly' AND view_mode = 'level' AND value IS NOT NULL AND list_contains(industries, industry)
    AND period / 4 BETWEEN range_from AND range_to AND {label()} IN ('2007 Q4', '2009 Q2', '2019 Q4', '2021 Q1')
GROUP BY ALL
"""

_TOTALS_CTE = f"""{SERIES_CTE},
totals AS (
    SELECT {KEY_COLUMNS}, period, {rebase_or_keep_sql("value", "period // 4 = 2020", KEY_COLUMNS)} AS value
    FROM series WHERE industry = 'Total')"""

COUNTRY_PROFILE = f"""
WITH {_TOTALS_CTE}
SELECT country, {QUARTER_EXPR}, max(value) FILTER (variable = 'Output Per Hour') AS oph,
    max(value) FILTER (variable = 'Output Per Worker') AS opw, max(value) FILTER (variable = 'Gross Value Added') AS gva
FROM totals WHERE variable IN ('Output Per Hour', 'Output Per Worker', 'Gross Value Added') GROUP BY ALL
"""

EXPORT_DEFAULT_VIEW = f"""
WITH {_TOTALS_CTE}
SELECT row_number() OVER (ORDER BY country, period) AS position, {QUARTER_EXPR}, {KEY_COLUMNS}, value
FROM totals
WHERE variable = 'Output Per Hour' AND country IN ('UK', 'US', 'Germany', 'France', 'Italy', 'Spain')
    AND value IS NOT NULL
"""

SPLIT_BY_INDUSTRY = """
SELECT industry, count(*) AS row_count, count(DISTINCT country) AS country_count, sum(value) AS value_sum
FROM quarterly_panel
WHERE variable = 'Gross Value Added' AND value IS NOT NULL
    AND (industry = 'Total' OR industry IN (SELECT industry FROM section_groups))
GROUP BY ALL
"""
