"""DuckDB reference queries for the :mod:`indexpanel.streaming.releases` tables after all files are processed."""

from indexpanel.plans.common_sql import QUARTER_EXPR, RELEASES_CTE, rebase_or_null_sql

STREAM_RELEASE_INGEST = f"""
WITH {RELEASES_CTE}
SELECT country, kind, {QUARTER_EXPR}, file_id, {rebase_or_null_sql("field4", "period // 4 = 2020", "file_id")} AS value
FROM figures WHERE kind IN ('per_hour', 'per_worker')
QUALIFY rank() OVER (PARTITION BY country, kind ORDER BY released_on DESC, file_id DESC) = 1
"""

STREAM_RELEASE_PAIRS = """
WITH firsts AS (
    SELECT * FROM release_files WHERE kind IN ('per_hour', 'per_worker') AND content <> ''
    QUALIFY row_number() OVER (PARTITION BY country, released_on, kind ORDER BY landed_at, file_id) = 1)
SELECT country, released_on, min(file_id) FILTER (kind = 'per_hour') AS hour_file_id,
    min(file_id) FILTER (kind = 'per_worker') AS worker_file_id,
    CASE WHEN count(*) = 2 THEN max(landed_at) END AS ready_at
FROM firsts GROUP BY country, released_on
"""
