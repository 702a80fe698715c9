"""DuckDB reference queries for :mod:`indexpanel.plans.releases`. Splicing is tested by brute force instead."""

from indexpanel.plans.common_sql import (
    QUARTER_EXPR,
    RELEASES_CTE,
    pct_change_sql,
    rebase_or_null_sql,
    label,
    round_sql,
)

_PRODUCTIVITY_FILTER = "kind IN ('per_hour', 'per_worker')"


def _rebase_to_year(column: str, year: int) -> str:
    return rebase_or_null_sql(column, f"period // 4 = {year}", "file_id")


REBASE_WIDE = f"""
WITH {RELEASES_CTE}
SELECT file_id, {QUARTER_EXPR}, {_rebase_to_year("field2", 2020)} AS gva, {_rebase_to_year("field3", 2020)} AS labour,
    {_rebase_to_year("field4", 2020)} AS productivity
FROM figures WHERE {_PRODUCTIVITY_FILTER}
"""

GROWTH_WIDE = f"""
WITH {RELEASES_CTE},
measures AS (
    SELECT file_id, period, unnest(['output', 'labour', 'productivity']) AS measure,
        unnest([field2, field3, field4]) AS value
    FROM figures WHERE {_PRODUCTIVITY_FILTER})
SELECT file_id, measure, {QUARTER_EXPR}, value, {round_sql(pct_change_sql("value", "previous"))} AS growth_pct
FROM measures JOIN (SELECT file_id, measure, period + 1 AS period, value AS previous FROM measures)
    USING (file_id, measure, period)
WHERE value IS NOT NULL AND previous <> 0
"""

RELEASE_Q4_GROWTH = f"""
WITH {RELEASES_CTE}
SELECT country, {QUARTER_EXPR}, field4 AS value, {round_sql(pct_change_sql("field4", "previous"))} AS growth_pct
FROM newest JOIN (SELECT file_id, period + 4 AS period, field4 AS previous FROM newest) USING (file_id, period)
WHERE kind = 'per_hour' AND period % 4 = 3 AND period // 4 BETWEEN 2020 AND 2024
    AND field4 IS NOT NULL AND previous <> 0
"""

RELEASE_HEADLINE = f"""
WITH {RELEASES_CTE}
SELECT *, value / nullif(base_mean, 0) * 100 AS index_2019
FROM (
    SELECT file_id, country, kind, {label("max(period)")} AS quarter, arg_max(field4, period) AS value,
        avg(field4) FILTER (period // 4 = 2019) AS base_mean
    FROM figures WHERE {_PRODUCTIVITY_FILTER} AND field4 IS NOT NULL GROUP BY file_id, country, kind)
"""

METHOD_GAP = f"""
WITH {RELEASES_CTE}
SELECT *, rti / nullif(lfs, 0) * 100 AS relative_index
FROM (
    SELECT country, kind, {QUARTER_EXPR}, {_rebase_to_year("field2", 2019)} AS lfs, {_rebase_to_year("field3", 2019)} AS rti
    FROM newest WHERE kind IN ('methods_hour', 'methods_worker'))
"""

RELEASE_REVISIONS = f"""
WITH {RELEASES_CTE},
editions AS (
    SELECT country, kind, released_on, period, {_rebase_to_year("field4", 2020)} AS value
    FROM figures
    WHERE {_PRODUCTIVITY_FILTER}
        AND file_id IN (SELECT max(file_id) FROM release_files GROUP BY country, kind, released_on)),
numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY country, kind ORDER BY released_on) AS edition
    FROM editions WHERE value IS NOT NULL)
SELECT country, kind, released_on, previous_on, {QUARTER_EXPR}, value, previous_value,
    value / nullif(previous_value, 0) AS revision_ratio
FROM numbered JOIN (
    SELECT country, kind, period, edition + 1 AS edition, released_on AS previous_on, value AS previous_value
    FROM numbered) USING (country, kind, period, edition)
"""

DECOMPOSE_GROWTH = f"""
WITH {RELEASES_CTE},
positive AS (SELECT * FROM newest WHERE {_PRODUCTIVITY_FILTER} AND field2 > 0 AND field3 > 0 AND field4 > 0)
SELECT now.country, now.kind, {label("now.period")} AS quarter, 100 * ln(now.field4 / past.field4) AS productivity_pts,
    100 * ln(now.field2 / past.field2) AS output_pts, 100 * ln(past.field3 / now.field3) AS labour_pts,
    productivity_pts - output_pts - labour_pts AS residual_pts
FROM positive now JOIN positive past ON now.file_id = past.file_id AND now.period = past.period + 4
"""

RELEASE_TIMELINESS = f"""
WITH {RELEASES_CTE},
firsts AS (
    SELECT country, kind, latest,
        released_on - make_date((latest + 1) // 4, (latest + 1) % 4 * 3 + 1, 1) + 1 AS to_publish,
        CAST(landed_at AS DATE) - released_on AS to_land
    FROM release_files JOIN (SELECT file_id, max(period) AS latest FROM data_records GROUP BY ALL) USING (file_id)
    QUALIFY row_number() OVER (PARTITION BY country, kind, latest ORDER BY released_on, landed_at) = 1)
SELECT country, kind, count(*) AS quarters, avg(to_publish) AS mean_days_to_publish,
    CAST(max(to_publish) AS INT) AS max_days_to_publish, avg(to_land) AS mean_days_to_land,
    CAST(max(to_land) AS INT) AS max_days_to_land
FROM firsts GROUP BY country, kind
"""
