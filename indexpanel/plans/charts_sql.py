"""DuckDB SQL reference query for :mod:`indexpanel.plans.charts`."""

from indexpanel.plans.dashboard_sql import EXPORT_SELECTIONS

PUBLISH_DASHBOARD_CHARTS = f"""
WITH points AS (
    SELECT exported.*, if(exported.frequency = 'Quarterly' AND view_mode <> 'level', growth_pct, value) AS plotted,
        exported.frequency = 'Quarterly' AND view_mode = 'level' AND list_unique(industries) = 1 AS is_marked
    FROM ({EXPORT_SELECTIONS}) exported JOIN selections USING (selection_id)),
charts AS (
    SELECT selection_id, industry, string_agg(DISTINCT period, ';' ORDER BY period) AS markers
    FROM points WHERE is_marked AND period IN ('2007 Q4', '2009 Q2', '2019 Q4', '2021 Q1') GROUP BY ALL)
SELECT selection_id, first_id, industry, country, variable, count(*) AS point_count, min(decimal_year) AS from_year,
    max(decimal_year) AS to_year, min(plotted) AS low, max(plotted) AS high, markers
FROM points LEFT JOIN charts USING (selection_id, industry) GROUP BY ALL
"""
