"""DuckDB SQL reference queries for the :mod:`indexpanel.plans.build` jobs that do not read workbooks."""

from indexpanel.plans.common_sql import KEY_COLUMNS, LABELLED_CTE

BUILD_ANNUAL_PANEL = f"""
WITH {LABELLED_CTE},
used AS (
    SELECT file_id, released_on, coalesce(label, area) AS country, TRY_CAST(time_period AS INT) AS year, value
    FROM labelled LEFT JOIN area_codes ON code = area
    WHERE dataset = 'annual_productivity' AND area IS NOT NULL AND regexp_full_match(time_period, ' *[0-9]{{4}} *')),
latest AS (
    SELECT * FROM used QUALIFY rank() OVER (PARTITION BY country, year ORDER BY released_on DESC, file_id DESC) = 1),
figures AS (SELECT country, year, min(value) AS value FROM latest GROUP BY ALL HAVING count(*) = 1)
SELECT year, country, value, 'GDP per hour worked' AS variable
FROM (SELECT country, unnest((SELECT list(DISTINCT year) FROM used)) AS year FROM (SELECT DISTINCT country FROM used))
LEFT JOIN figures USING (country, year)
"""

STORE_AND_LOAD_PANELS = f"""
SELECT {KEY_COLUMNS}, 'Q' AS freq, CAST(quarter * 4 AS INT) AS period, value FROM quarterly_panel
UNION ALL
SELECT country, 'Total', variable, 'A', year, value FROM annual_panel
"""
