"""DuckDB reference queries for the exact (non-approximate) jobs in :mod:`indexpanel.plans.revisions`."""

from indexpanel.plans.common_sql import (
    GVA,
    PRODUCTIVITY_CTE,
    QUARTER_EXPR,
    pct_change_sql,
    is_latest_version_sql,
)

FEED_VERSION_HISTORY = f"""
WITH {GVA},
versions AS (SELECT geo, nace_r2, period, last_update, max(obs_value) AS value FROM gva GROUP BY ALL),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY geo, nace_r2, period ORDER BY last_update)
        - row_number() OVER (PARTITION BY geo, nace_r2, period, value ORDER BY last_update) AS island
    FROM versions),
runs AS (SELECT geo, nace_r2, period, value, island, min(last_update) AS valid_from FROM islands GROUP BY ALL)
SELECT geo, nace_r2, {QUARTER_EXPR}, CAST(row_number() OVER in_order AS INT) AS version_no, value, valid_from,
    lead(valid_from) OVER in_order AS valid_to
FROM runs WINDOW in_order AS (PARTITION BY geo, nace_r2, period ORDER BY valid_from)
"""

FEED_AS_OF = f"""
WITH {PRODUCTIVITY_CTE}
SELECT as_of, geo, na_item, {QUARTER_EXPR}, obs_value AS value, last_update
FROM (SELECT *, unnest([DATE '2024-07-01', DATE '2025-01-01', DATE '2025-07-01']) AS as_of FROM productivity)
WHERE fetched_at < as_of QUALIFY {is_latest_version_sql("as_of, geo, na_item, period")}
"""

REVISION_STATISTICS = f"""
WITH {GVA},
versions AS (
    SELECT geo, nace_r2, period, last_update, max(obs_value) AS value FROM gva WHERE obs_value > 0 GROUP BY ALL),
estimates AS (
    SELECT geo, nace_r2, period, arg_min(value, last_update) AS earliest, arg_max(value, last_update) AS latest
    FROM versions GROUP BY ALL HAVING count(*) >= 2)
SELECT geo, nace_r2, count(*) AS observations, count(*) FILTER (earliest <> latest) AS revised,
    avg(revision) AS mean_revision, avg(abs(revision)) AS mean_abs_revision, max(abs(revision)) AS max_abs_revision
FROM (SELECT *, {pct_change_sql("latest", "earliest")} AS revision FROM estimates) GROUP BY ALL
"""

REVISION_PROFILE = f"""
WITH {GVA},
versions AS (
    SELECT geo, nace_r2, period, last_update, max(obs_value) AS value,
        row_number() OVER (PARTITION BY geo, nace_r2, period ORDER BY last_update) AS version_no
    FROM gva WHERE obs_value > 0 GROUP BY geo, nace_r2, period, last_update)
SELECT geo, CAST(year(last_update) * 4 + quarter(last_update) - 1 - period AS INT) AS age, count(*) AS restatements,
    count(*) FILTER (value <> previous) AS revised, avg({pct_change_sql("value", "previous")}) AS mean_revision,
    avg(abs({pct_change_sql("value", "previous")})) AS mean_abs_revision
FROM versions JOIN (SELECT geo, nace_r2, period, version_no + 1 AS version_no, value AS previous FROM versions)
    USING (geo, nace_r2, period, version_no)
GROUP BY ALL
"""
