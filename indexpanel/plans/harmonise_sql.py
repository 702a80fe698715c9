"""DuckDB SQL equivalents of the plans in :mod:`indexpanel.plans.harmonise` that do not read workbooks."""

from indexpanel.plans.common_sql import (
    GVA,
    PRODUCTIVITY_CTE,
    QUARTER_EXPR,
    RELEASES_CTE,
    rebase_or_null_sql,
    is_latest_version_sql,
)

HARMONISE_CODED_GVA = f"""
WITH RECURSIVE {GVA},
rules AS (SELECT *, row_number() OVER (ORDER BY rule_no) AS step FROM label_rules),
labels AS (
    SELECT DISTINCT geo, nace_r2, CAST(0 AS BIGINT) AS step,
        coalesce(a.label, geo) AS country, coalesce(i.label, nace_r2) AS industry
    FROM gva LEFT JOIN area_codes a ON a.code = geo LEFT JOIN industry_codes i ON i.code = nace_r2
    UNION ALL
    SELECT geo, nace_r2, rules.step,
        CASE applies_to WHEN 'country' THEN replace(country, old_text, new_text) ELSE country END,
        CASE applies_to WHEN 'industry' THEN replace(industry, old_text, new_text) ELSE industry END
    FROM labels JOIN rules ON rules.step = labels.step + 1)
SELECT {QUARTER_EXPR}, country, industry, 'GVA' AS variable, obs_value AS value
FROM gva JOIN labels USING (geo, nace_r2)
WHERE step = (SELECT count(*) FROM rules) AND period // 4 BETWEEN 1997 AND 2030
QUALIFY {is_latest_version_sql("geo, nace_r2, period")}
"""

HARMONISE_CODED_PRODUCTIVITY = f"""
WITH {PRODUCTIVITY_CTE}
SELECT {QUARTER_EXPR}, coalesce(label, geo) AS country,
    CASE na_item WHEN 'RLPR_HW' THEN 'Output Per Hour' WHEN 'RLPR_PER' THEN 'Output Per Worker' ELSE na_item END
        AS variable,
    obs_value AS value
FROM productivity LEFT JOIN area_codes ON code = geo WHERE period // 4 BETWEEN 1997 AND 2030
QUALIFY {is_latest_version_sql("geo, na_item, period")}
"""

HARMONISE_RELEASES = f"""
WITH {RELEASES_CTE}
SELECT {QUARTER_EXPR}, country, 'Total' AS industry,
    CASE kind WHEN 'per_hour' THEN 'Output Per Hour' ELSE 'Output Per Worker' END AS variable,
    {rebase_or_null_sql("field4", "period // 4 = 2020", "file_id")} AS value
FROM newest WHERE kind IN ('per_hour', 'per_worker')
QUALIFY count(*) OVER (PARTITION BY country, period) = 2
"""
