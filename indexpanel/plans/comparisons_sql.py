"""DuckDB SQL equivalents of the plans in :mod:`indexpanel.plans.comparisons`."""

from indexpanel.plans.common_sql import (
    GROWTH_CTE,
    KEY_COLUMNS,
    QUARTER_EXPR,
    SERIES_CTE,
    pct_change_sql,
    rebase_or_null_sql,
)

JOIN_MEASURES = f"""
WITH {SERIES_CTE}
SELECT country, industry, {QUARTER_EXPR}, h.value AS oph, w.value AS opw,
    w.value / nullif(h.value, 0) * 100 AS hours_per_worker
FROM series h JOIN series w USING (country, industry, period)
WHERE h.variable = 'Output Per Hour' AND w.variable = 'Output Per Worker'
"""

ATTACH_SERIES = f"""
WITH {SERIES_CTE},
gva AS (SELECT country, industry, period, value FROM series WHERE variable = 'Gross Value Added')
SELECT country, industry, {QUARTER_EXPR}, value, total_value, value / nullif(total_value, 0) * 100 AS relative_index
FROM (SELECT DISTINCT country, industry FROM gva WHERE industry <> 'Total')
JOIN (SELECT country, period, value AS total_value FROM gva WHERE industry = 'Total') USING (country)
LEFT JOIN gva USING (country, industry, period)
"""

GAP_TO_BENCHMARK = f"""
WITH {SERIES_CTE},
totals AS (
    SELECT {KEY_COLUMNS}, period, {rebase_or_null_sql("value", "period // 4 = 2019", KEY_COLUMNS)} AS value FROM series WHERE industry = 'Total')
SELECT country, variable, {QUARTER_EXPR}, value, benchmark_value, value / benchmark_value * 100 AS relative_index
FROM totals JOIN (SELECT variable, period, value AS benchmark_value FROM totals WHERE country = 'US')
    USING (variable, period)
WHERE value IS NOT NULL AND benchmark_value <> 0
"""

FLAG_LARGE_MOVES = f"""
WITH {GROWTH_CTE}
SELECT country, industry, {QUARTER_EXPR}, growth_pct,
    abs(growth_pct) / nullif(max(abs(growth_pct)) OVER peers, 0) AS share_of_max,
    abs(growth_pct) >= max(abs(growth_pct)) OVER peers / 2 AS large_move
FROM growth WHERE variable = 'Gross Value Added' AND industry <> 'Total'
WINDOW peers AS (PARTITION BY country, period)
"""

QUARTERLY_LEAGUE = f"""
WITH {GROWTH_CTE},
league AS (
    SELECT *, row_number() OVER (PARTITION BY variable, period ORDER BY growth_pct DESC, country) AS position,
        count(*) OVER (PARTITION BY variable, period) AS league_size
    FROM growth WHERE industry = 'Total')
SELECT variable, {QUARTER_EXPR}, country, growth_pct, position, league_size, previous - position AS places_gained
FROM league LEFT JOIN (SELECT {KEY_COLUMNS}, period + 1 AS period, position AS previous FROM league) USING ({KEY_COLUMNS}, period)
"""

RECONCILE_ANNUAL_QUARTERLY = f"""
WITH {SERIES_CTE},
implied AS (
    SELECT country, period // 4 AS year, avg(value) AS implied FROM series
    WHERE variable = 'Output Per Hour' AND industry = 'Total' GROUP BY ALL HAVING count(value) = 4),
published AS (
    SELECT country, year, avg(value) AS published FROM annual_panel
    WHERE variable = 'GDP per hour worked' GROUP BY ALL),
levels AS (SELECT * FROM implied JOIN published USING (country, year))
SELECT now.country, now.year, {pct_change_sql("now.implied", "past.implied")} AS quarterly_growth,
    {pct_change_sql("now.published", "past.published")} AS annual_growth, quarterly_growth - annual_growth AS difference
FROM levels now JOIN levels past ON now.country = past.country AND now.year = past.year + 1
WHERE difference IS NOT NULL
"""

GROWTH_DIFFUSION = f"""
WITH {GROWTH_CTE}
SELECT country, {QUARTER_EXPR}, count(*) AS industries, count(*) FILTER (growth_pct > 0) AS rising,
    count(*) FILTER (growth_pct < 0) AS falling, avg(50 + 50 * sign(growth_pct)) AS diffusion_index
FROM growth WHERE variable = 'Gross Value Added' AND industry <> 'Total' GROUP BY ALL
"""
