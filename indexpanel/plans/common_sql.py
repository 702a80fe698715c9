"""DuckDB SQL fragments shared by the ``*_sql`` modules. ``GVA`` and ``*_CTE`` are common table expressions."""


def label(period: str = "period") -> str:
    return f"printf('%04d Q%d', ({period}) // 4, ({period}) % 4 + 1)"


def parse_period_sql(text: str) -> str:
    return f"""CASE WHEN regexp_full_match({text}, ' *([0-9]{{4}}[ -]Q[1-4]|Q[1-4] [0-9]{{4}}) *')
        THEN TRY_CAST(regexp_extract({text}, '[0-9]{{4}}') AS INT) * 4
            + TRY_CAST(regexp_extract({text}, 'Q(.)', 1) AS INT) - 1 END"""


def number(text: str) -> str:
    return f"""CASE WHEN regexp_full_match({text}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
        THEN TRY_CAST({text} AS DOUBLE) END"""


def pct_change_sql(value: str, previous: str) -> str:
    return f"(({value}) / nullif({previous}, 0) - 1) * 100"


def round_sql(value: str, scale: int = 100) -> str:
    return f"(round_even(({value}) * {scale}, 0) / {scale} + 0)"


def rebase_or_null_sql(value: str, base_filter: str, keys: str) -> str:
    """Return SQL that rebases a series to 100, or yields null if its base-period mean is missing or zero."""
    return f"{value} / nullif(avg({value}) FILTER ({base_filter}) OVER (PARTITION BY {keys}), 0) * 100"


def rebase_or_keep_sql(value: str, base_filter: str, keys: str) -> str:
    """Return SQL that rebases a series to 100, or leaves it unchanged if it has no base rows or a zero base mean."""
    base_window = f"FILTER ({base_filter}) OVER (PARTITION BY {keys})"
    return f"""CASE WHEN count(*) {base_window} = 0 OR avg({value}) {base_window} = 0 THEN {value}
        ELSE {rebase_or_null_sql(value, base_filter, keys)} END"""


KEY_COLUMNS = "country, industry, variable"
QUARTER_EXPR = f"{label()} AS quarter"

SERIES_CTE = f"""series AS (
    SELECT {KEY_COLUMNS}, CAST(quarter * 4 AS INT) AS period, avg(value) AS value FROM quarterly_panel GROUP BY ALL)"""

GROWTH_CTE = f"""{SERIES_CTE},
growth AS (
    SELECT {KEY_COLUMNS}, now.period, {pct_change_sql("now.value", "past.value")} AS growth_pct
    FROM series now JOIN (SELECT {KEY_COLUMNS}, period + 1 AS period, value FROM series) past USING ({KEY_COLUMNS}, period)
    WHERE now.value IS NOT NULL AND past.value <> 0)"""

GVA = f"""gva AS (
    SELECT *, {parse_period_sql("time_period")} AS period FROM coded_gva
    WHERE unit = 'CLV_I20' AND s_adj = 'SCA' AND period IS NOT NULL)"""

PRODUCTIVITY_CTE = f"""productivity AS (
    SELECT *, {parse_period_sql("time_period")} AS period FROM coded_productivity
    WHERE unit = 'I20' AND s_adj = 'SCA' AND period IS NOT NULL)"""


def is_latest_version_sql(keys: str) -> str:
    return f"row_number() OVER (PARTITION BY {keys} ORDER BY last_update DESC, obs_value DESC NULLS LAST) = 1"


def _csv_records_sql(table: str) -> str:
    return rf"""
    SELECT * EXCLUDE (record), list_transform(
        regexp_extract_all(',' || record, ',((?:"[^"]*")+|[^,]*)', 1),
        lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
    FROM (
        SELECT * EXCLUDE (lines), unnest(lines) AS record, generate_subscripts(lines, 1) AS line_no
        FROM (
            SELECT * EXCLUDE (content),
                regexp_extract_all(ltrim(content, chr(65279)), '(?:"[^"]*"|[^"\r\n])+') AS lines
            FROM {table}))"""


RELEASES_CTE = f"""records AS ({_csv_records_sql("release_files")}),
data_records AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS INT) AS record_no,
        {number("fields[2]")} AS field2, {number("fields[3]")} AS field3, {number("fields[4]")} AS field4
    FROM (SELECT *, {parse_period_sql("fields[1]")} AS period FROM records) WHERE period IS NOT NULL),
figures AS (
    SELECT file_id, country, kind, released_on, period,
        avg(field2) AS field2, avg(field3) AS field3, avg(field4) AS field4
    FROM data_records GROUP BY ALL),
newest AS (
    SELECT * FROM figures WHERE file_id IN (
        SELECT file_id FROM release_files
        QUALIFY row_number() OVER (PARTITION BY country, kind ORDER BY released_on DESC, file_id DESC) = 1))"""

LABELLED_CTE = f"""labelled_records AS ({_csv_records_sql("labelled_files")}),
labelled AS (
    SELECT r.file_id, r.dataset, r.released_on,
        nullif(r.fields[list_position(h.fields, 'REF_AREA')], '') AS area_code,
        nullif(r.fields[list_position(h.fields, 'Reference area')], '') AS area,
        nullif(r.fields[list_position(h.fields, 'TIME_PERIOD')], '') AS time_period,
        {number("r.fields[list_position(h.fields, 'OBS_VALUE')]")} AS value,
        nullif(r.fields[list_position(h.fields, 'OBS_STATUS')], '') AS obs_status
    FROM labelled_records r JOIN labelled_records h USING (file_id)
    WHERE h.line_no = 1 AND r.line_no > 1 AND list_has_all(h.fields, ['Reference area', 'TIME_PERIOD', 'OBS_VALUE']))"""
