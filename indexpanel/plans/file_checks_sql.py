"""DuckDB SQL equivalents of the plans in :mod:`indexpanel.plans.file_checks`, where expressible in SQL."""

from indexpanel.plans.common_sql import QUARTER_EXPR, RELEASES_CTE

CHECK_OUTPUT_IDENTITY = f"""
WITH {RELEASES_CTE}
SELECT file_id, record_no, {QUARTER_EXPR}, field4 AS published, field2 / nullif(field3, 0) * 100 AS implied,
    published - implied AS difference
FROM data_records WHERE kind IN ('per_hour', 'per_worker') AND abs(difference) > 0.25
"""
