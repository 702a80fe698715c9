"""DuckDB reference queries for the :mod:`indexpanel.streaming.feeds` tables after all input is processed."""

from indexpanel.plans.common_sql import (
    GVA,
    PRODUCTIVITY_CTE,
    QUARTER_EXPR,
    pct_change_sql,
    rebase_or_keep_sql,
    is_latest_version_sql,
)

STREAM_LATEST_OBSERVATIONS = f"""
WITH {GVA}
SELECT geo, nace_r2, {QUARTER_EXPR}, obs_value AS value, last_update FROM gva QUALIFY {is_latest_version_sql("geo, nace_r2, period")}
"""

STREAM_PANEL_UPDATES = f"""
WITH {PRODUCTIVITY_CTE},
feed AS (
    SELECT period / 4 AS quarter, coalesce(label, geo) AS country, 'Total' AS industry, obs_value AS value,
        CASE na_item WHEN 'RLPR_HW' THEN 'Output Per Hour' WHEN 'RLPR_PER' THEN 'Output Per Worker' END AS variable
    FROM productivity LEFT JOIN area_codes ON code = geo
    WHERE variable IS NOT NULL AND period // 4 BETWEEN 1997 AND 2030
    QUALIFY {is_latest_version_sql("country, variable, period")})
SELECT * FROM feed
UNION ALL
SELECT * FROM quarterly_panel ANTI JOIN feed USING (quarter, country, industry, variable)
"""

STREAM_REBASED_GROWTH = f"""
WITH {PRODUCTIVITY_CTE},
levels AS (
    SELECT geo, na_item, period, {rebase_or_keep_sql("obs_value", "period // 4 = 2019", "geo, na_item")} AS value
    FROM (SELECT * FROM productivity QUALIFY {is_latest_version_sql("geo, na_item, period")}))
SELECT geo, na_item, {QUARTER_EXPR}, value, {pct_change_sql("value", "previous")} AS growth_pct
FROM levels LEFT JOIN (SELECT geo, na_item, period + 1 AS period, value AS previous FROM levels)
    USING (geo, na_item, period)
"""

STREAM_BASE_YEAR_ALERTS = f"""
WITH {GVA},
versions AS (
    SELECT geo, nace_r2, period, last_update, max(obs_value) AS value
    FROM gva WHERE obs_value IS NOT NULL AND period // 4 = 2020 GROUP BY ALL)
SELECT geo, nace_r2, last_update, count(*) AS changed_quarters, max(abs(value - previous)) AS max_abs_change
FROM (SELECT *, lag(value) OVER (PARTITION BY geo, nace_r2, period ORDER BY last_update) AS previous FROM versions)
WHERE value <> previous GROUP BY ALL
"""

STREAM_DROP_REDELIVERIES = """
SELECT DISTINCT last_update, unit, s_adj, geo, na_item, time_period, obs_value, obs_flag FROM coded_productivity
"""

STREAM_FEED_ACTIVITY = """
SELECT CAST(last_update AS DATE) AS published_on, count(*) AS row_count, count(*) - count(obs_value) AS null_rows,
    count(*) FILTER (obs_flag = 'p') AS provisional_rows,
    count(*) FILTER (fetched_at > last_update + INTERVAL 168 HOUR) AS late_rows, max(fetched_at) AS last_fetched_at
FROM coded_gva GROUP BY ALL
"""
