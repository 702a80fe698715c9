"""DuckDB SQL equivalents of the exact (non-approximate) plans in :mod:`indexpanel.plans.growth`."""

from indexpanel.plans.common_sql import (
    KEY_COLUMNS,
    QUARTER_EXPR,
    SERIES_CTE,
    pct_change_sql,
    label,
    round_sql,
)


def _growth_query(lag_quarters: int) -> str:
    return f"""
WITH {SERIES_CTE}
SELECT {KEY_COLUMNS}, {QUARTER_EXPR}, value, {round_sql(pct_change_sql("value", "previous"))} AS growth_pct
FROM series LEFT JOIN (SELECT {KEY_COLUMNS}, period + {lag_quarters} AS period, value AS previous FROM series)
    USING ({KEY_COLUMNS}, period)
"""


GROWTH_QOQ = _growth_query(1)

GROWTH_YOY = f"{_growth_query(4)} WHERE period % 4 = 2"

GROWTH_ACROSS_GAPS = f"""
WITH {SERIES_CTE},
filled AS (
    SELECT *, last_value(value IGNORE NULLS) OVER (PARTITION BY {KEY_COLUMNS} ORDER BY period) AS filled_value FROM series)
SELECT {KEY_COLUMNS}, {QUARTER_EXPR}, value, filled_value,
    {round_sql(pct_change_sql("filled_value", f"lag(filled_value) OVER (PARTITION BY {KEY_COLUMNS} ORDER BY period)"))} AS growth_pct
FROM filled
"""

ROLLING_YEAR_GROWTH = f"""
WITH {SERIES_CTE},
means AS (
    SELECT {KEY_COLUMNS}, period, avg(value) AS rolling_mean
    FROM (SELECT {KEY_COLUMNS}, period + unnest([0, 1, 2, 3]) AS period, value FROM series)
    GROUP BY ALL HAVING count(value) = 4)
SELECT {KEY_COLUMNS}, {QUARTER_EXPR}, rolling_mean, rolling_mean / nullif(previous, 0) * 100 AS index_on_year
FROM means LEFT JOIN (SELECT {KEY_COLUMNS}, period + 4 AS period, rolling_mean AS previous FROM means) USING ({KEY_COLUMNS}, period)
"""

ERA_GROWTH_RATES = f"""
WITH {SERIES_CTE}
SELECT {KEY_COLUMNS}, era, {label("min(period)")} AS from_quarter, {label("max(period)")} AS to_quarter,
    (pow(arg_max(value, period) / arg_min(value, period), 4 / (max(period) - min(period))) - 1) * 100
        AS annual_growth_pct
FROM series JOIN (VALUES (1, 1997.0, 2007.75), (2, 2009.25, 2019.75), (3, 2021.0, 2025.5)) eras(era, opens, closes)
    ON period / 4 BETWEEN opens AND closes
WHERE value > 0 GROUP BY {KEY_COLUMNS}, era HAVING count(*) >= 2
"""

DIP_RECOVERY = f"""
WITH {SERIES_CTE},
positive AS (SELECT * FROM series WHERE value > 0),
starts AS (
    SELECT {KEY_COLUMNS}, opens, closes, value AS level
    FROM positive JOIN (VALUES (2007 * 4 + 3, 2009 * 4 + 1), (2019 * 4 + 3, 2021 * 4)) dips(opens, closes)
        ON period = opens),
troughs AS (
    SELECT starts.*, period AS trough, value / level * 100 AS trough_index
    FROM starts JOIN positive USING ({KEY_COLUMNS}) WHERE period > opens AND period <= closes
    QUALIFY row_number() OVER (PARTITION BY {KEY_COLUMNS}, opens ORDER BY value, period) = 1),
recoveries AS (
    SELECT {KEY_COLUMNS}, opens, trough, trough_index, min(period) FILTER (period >= trough AND value >= level) AS recovery
    FROM troughs JOIN positive USING ({KEY_COLUMNS}) GROUP BY ALL)
SELECT {KEY_COLUMNS}, {label("opens")} AS dip_start, {label("trough")} AS trough_quarter, trough_index,
    {label("recovery")} AS recovery_quarter, recovery - opens AS quarters_to_recover
FROM recoveries
"""
