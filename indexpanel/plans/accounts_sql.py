"""DuckDB SQL reference queries for :mod:`indexpanel.plans.accounts`."""

from indexpanel.plans.common_sql import (
    QUARTER_EXPR,
    rebase_or_null_sql,
    is_latest_version_sql,
    parse_period_sql,
)


def _levels_cte(keys: str) -> str:
    return f"""levels AS (
    SELECT {keys}, CAST(quarter * 4 AS INT) AS period, avg(hours) AS hours, avg(nominal_gva) AS nominal,
        avg(real_gva) AS volume
    FROM industry_levels WHERE hours > 0 AND nominal_gva > 0 AND real_gva > 0 GROUP BY ALL)"""


def _rebase_to_2020(value: str) -> str:
    return rebase_or_null_sql(value, "year = 2020", "country, composite")


BUILD_WEIGHTED_COMPOSITES = f"""
WITH {_levels_cte("country, section_letter, industry")},
full_years AS (
    SELECT country, section_letter, industry, period // 4 + 1 AS year, avg(hours) AS mean_hours, sum(nominal) AS weight,
        avg(volume) AS mean_volume
    FROM levels GROUP BY ALL HAVING count(*) = 4),
membership AS (
    SELECT industry AS composite, section_letter FROM section_groups UNION SELECT 'Total', section_letter FROM levels),
links AS (
    SELECT country, composite, period, year, count(*) AS member_count,
        sum(weight * volume / mean_volume) / sum(weight) AS gva_link, sum(hours) / sum(mean_hours) AS hours_link
    FROM (SELECT *, period // 4 AS year FROM levels)
        JOIN full_years USING (country, section_letter, industry, year) JOIN membership USING (section_letter)
    GROUP BY ALL),
years AS (SELECT country, composite, year, avg(gva_link) AS gva, avg(hours_link) AS hours FROM links GROUP BY ALL),
chain AS (
    SELECT country, composite, year, coalesce(product(gva) OVER earlier, 1) AS gva_level,
        coalesce(product(hours) OVER earlier, 1) AS hours_level
    FROM years one
    WHERE abs(year - 2020) + 1 = (
        SELECT count(*) FROM years WHERE country = one.country AND composite = one.composite
            AND year BETWEEN least(one.year, 2020) AND greatest(one.year, 2020))
    WINDOW earlier AS (PARTITION BY country, composite ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT country, composite AS industry, {QUARTER_EXPR}, member_count, {_rebase_to_2020("gva")} AS gva_index,
    {_rebase_to_2020("hours")} AS hours_index, {_rebase_to_2020("gva / hours")} AS oph_index
FROM (
    SELECT *, gva_link * gva_level AS gva, hours_link * hours_level AS hours
    FROM links JOIN chain USING (country, composite, year))
"""

SHIFT_SHARE = f"""
WITH {_levels_cte("country, industry")},
terms AS (
    SELECT country, period, past.nominal / sum(past.nominal) OVER peers AS w,
        (now.volume / now.hours) / (past.volume / past.hours) - 1 AS g,
        (now.hours / sum(now.hours) OVER peers) / (past.hours / sum(past.hours) OVER peers) - 1 AS m
    FROM levels now JOIN (SELECT * REPLACE (period + 4 AS period) FROM levels) past USING (country, industry, period)
    WINDOW peers AS (PARTITION BY country, period))
SELECT country, {QUARTER_EXPR}, count(*) AS industry_count, 100 * sum(w * (g + m + g * m)) AS growth_pct,
    100 * sum(w * g) AS within_pct, 100 * sum(w * m) AS between_pct, 100 * sum(w * g * m) AS interaction_pct
FROM terms GROUP BY country, period
"""

SEASONALLY_ADJUST = f"""
WITH downloads AS (
    SELECT 'gva' AS feed, * RENAME (nace_r2 AS item) FROM coded_gva WHERE unit = 'CLV_I20'
    UNION ALL SELECT 'productivity', * FROM coded_productivity WHERE unit = 'I20'),
winners AS (
    SELECT feed, geo, item, s_adj, {parse_period_sql("time_period")} AS period, obs_value FROM downloads
    WHERE period // 4 BETWEEN 1997 AND 2030 QUALIFY {is_latest_version_sql("feed, geo, item, s_adj, period")}),
raw AS (SELECT feed, geo, item, period, obs_value AS value FROM winners WHERE s_adj = 'NSA' AND obs_value > 0),
years AS (
    SELECT feed, geo, item, period + step AS period, sum(value * weight) / 8 AS around
    FROM (SELECT *, unnest([-2, -1, 0, 1, 2]) AS step, unnest([1, 2, 2, 2, 1]) AS weight FROM raw)
    GROUP BY ALL HAVING count(*) = 5),
medians AS (
    SELECT feed, geo, item, period % 4 AS season, median(value / around) AS ratio
    FROM raw JOIN years USING (feed, geo, item, period) GROUP BY ALL),
factors AS (
    SELECT feed, geo, item, season, ratio / avg(ratio) OVER series AS factor FROM medians
    WINDOW series AS (PARTITION BY feed, geo, item) QUALIFY count(*) OVER series = 4)
SELECT feed, geo, item, {QUARTER_EXPR}, value, factor, value / factor AS adjusted, obs_value AS published
FROM (SELECT *, period % 4 AS season FROM raw)
    LEFT JOIN factors USING (feed, geo, item, season)
    LEFT JOIN (SELECT * FROM winners WHERE s_adj = 'SCA') USING (feed, geo, item, period)
"""
