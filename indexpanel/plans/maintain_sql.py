"""DuckDB SQL equivalents of the first run of each job in :mod:`indexpanel.plans.maintain`."""

from indexpanel.plans.common_sql import (
    KEY_COLUMNS,
    PRODUCTIVITY_CTE,
    QUARTER_EXPR,
    RELEASES_CTE,
    SERIES_CTE,
    rebase_or_null_sql,
    is_latest_version_sql,
    label,
)

UPSERT_QUARTERLY_PANEL = f"""
WITH {SERIES_CTE}, {PRODUCTIVITY_CTE},
feed AS (
    SELECT coalesce(label, geo) AS country, 'Total' AS industry, period, obs_value,
        CASE na_item WHEN 'RLPR_HW' THEN 'Output Per Hour' ELSE 'Output Per Worker' END AS variable
    FROM productivity LEFT JOIN area_codes ON code = geo
    WHERE na_item IN ('RLPR_HW', 'RLPR_PER') AND period // 4 BETWEEN 1997 AND 2030
    QUALIFY {is_latest_version_sql("country, variable, period")})
SELECT {QUARTER_EXPR}, {KEY_COLUMNS}, CASE WHEN feed.period IS NULL THEN series.value ELSE obs_value END AS value,
    series.value AS previous_value,
    CASE WHEN feed.period IS NULL THEN 'kept' WHEN series.period IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM series FULL JOIN feed USING ({KEY_COLUMNS}, period)
"""

REPLACE_RELEASED_SERIES = f"""
WITH {RELEASES_CTE},
released AS (
    SELECT country, 'Total' AS industry, 'Output Per Hour' AS variable, period,
        {rebase_or_null_sql("field4", "period // 4 = 2020", "file_id")} AS value
    FROM newest WHERE kind = 'per_hour'
    QUALIFY avg(field4) FILTER (period // 4 = 2020) OVER (PARTITION BY file_id) <> 0),
fresh AS (SELECT {KEY_COLUMNS}, count(*) AS n, max(period) AS latest, avg(value) AS mean FROM released GROUP BY ALL),
kept AS (
    SELECT {KEY_COLUMNS}, count(*) AS n, CAST(max(quarter) * 4 AS INT) AS latest, avg(value) AS mean
    FROM quarterly_panel GROUP BY ALL)
SELECT {KEY_COLUMNS}, CASE WHEN fresh.n IS NULL THEN 'kept' WHEN kept.n IS NULL THEN 'added' ELSE 'replaced' END AS action,
    coalesce(kept.n, 0) AS rows_before, coalesce(fresh.n, kept.n) AS rows_after,
    {label("coalesce(fresh.latest, kept.latest)")} AS last_quarter,
    CASE WHEN fresh.n IS NULL THEN kept.mean ELSE fresh.mean END AS mean_value
FROM kept FULL JOIN fresh USING ({KEY_COLUMNS})
"""
