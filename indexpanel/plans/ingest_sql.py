"""DuckDB SQL equivalents of the plans in :mod:`indexpanel.plans.ingest` that do not read workbooks."""

from indexpanel.plans.common_sql import (
    GVA,
    LABELLED_CTE,
    PRODUCTIVITY_CTE,
    QUARTER_EXPR,
    RELEASES_CTE,
    label,
    number,
)

SCAN_RELEASE_CSV = f"""
WITH {RELEASES_CTE},
headers AS (
    SELECT file_id, arg_min(fields, line_no) AS names FROM records WHERE fields[1] IN ('Date', 'Period') GROUP BY ALL)
SELECT file_id, record_no, CAST(place AS INT) AS field_no, names[place] AS header, {QUARTER_EXPR},
    {number("fields[place]")} AS value
FROM (SELECT *, unnest(generate_series(2, len(fields))) AS place FROM data_records) LEFT JOIN headers USING (file_id)
"""

RELEASE_PREAMBLES = f"""
WITH {RELEASES_CTE},
preambles AS (
    SELECT file_id, nullif(first(fields[1] ORDER BY line_no), '') AS title,
        nullif(first(fields[2] ORDER BY line_no) FILTER (fields[1] = 'Notes'), '') AS notes,
        nullif(first(fields[2] ORDER BY line_no) FILTER (fields[1] = 'Unit'), '') AS unit
    FROM records GROUP BY file_id)
SELECT file_id, title, notes, unit, TRY_CAST(regexp_extract(unit, '[0-9]{{4}}') AS INT) AS base_year,
    count(*) AS data_records, {label("min(period)")} AS first_quarter, {label("max(period)")} AS last_quarter
FROM preambles JOIN data_records USING (file_id) GROUP BY file_id, title, notes, unit
"""

SCAN_SDMX_CODED = f"""
WITH {GVA}, {PRODUCTIVITY_CTE}
SELECT feed, fetch_id, last_update, geo, nace_r2, na_item, {QUARTER_EXPR}, obs_value, nullif(obs_flag, '') AS obs_flag
FROM (SELECT 'gva' AS feed, * FROM gva UNION ALL BY NAME SELECT 'productivity' AS feed, * FROM productivity)
WHERE period // 4 BETWEEN 1997 AND 2030
"""

SCAN_SDMX_LABELLED = f"WITH {LABELLED_CTE} SELECT * EXCLUDE (released_on) FROM labelled"
