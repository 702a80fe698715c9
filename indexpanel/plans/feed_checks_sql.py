"""DuckDB SQL equivalents of the plans in :mod:`indexpanel.plans.feed_checks`, where expressible in SQL."""

from indexpanel.plans.common_sql import QUARTER_EXPR, parse_period_sql

NORMALISE_QUARTER_LABELS = f"""
SELECT time_period, {QUARTER_EXPR}, period // 4 AS year, period % 4 + 1 AS quarter_no, period, period / 4 AS decimal_year,
    count(*) AS row_count
FROM (
    SELECT time_period, {parse_period_sql("time_period")} AS period
    FROM (SELECT time_period FROM coded_gva UNION ALL SELECT time_period FROM coded_productivity))
GROUP BY ALL
"""

VALIDATE_FEED_ROWS = f"""
WITH screened AS (
    SELECT *, {parse_period_sql("time_period")} AS period,
        CASE WHEN unit <> 'CLV_I20' OR s_adj <> 'SCA' THEN 'other_series' WHEN period IS NULL THEN 'bad_period'
            WHEN period // 4 NOT BETWEEN 1997 AND 2030 THEN 'out_of_range' WHEN obs_value IS NULL THEN 'no_value'
        END AS fault
    FROM coded_gva),
checked AS (
    SELECT *, count(DISTINCT obs_value) OVER (PARTITION BY fault, fetch_id, geo, nace_r2, period) AS figures
    FROM screened)
SELECT fetch_id, coalesce(fault, CASE WHEN figures > 1 THEN 'conflict' ELSE 'ok' END) AS status, count(*) AS row_count
FROM checked GROUP BY ALL
"""

UNMAPPED_CODES = """
SELECT dimension, code, count(*) AS row_count, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM (
    SELECT 'geo' AS dimension, geo AS code, fetched_at
    FROM (SELECT geo, fetched_at FROM coded_gva UNION ALL SELECT geo, fetched_at FROM coded_productivity)
    WHERE geo NOT IN (SELECT a.code FROM area_codes a)
    UNION ALL
    SELECT 'nace_r2', nace_r2, fetched_at FROM coded_gva WHERE nace_r2 NOT IN (SELECT code FROM industry_codes)
    UNION ALL
    SELECT 'na_item', na_item, fetched_at FROM coded_productivity WHERE na_item NOT IN ('RLPR_HW', 'RLPR_PER'))
GROUP BY ALL
"""
