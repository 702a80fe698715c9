"""Builders for small input tables and files used in tests. All names and values are synthetic."""

from __future__ import annotations

import csv
import io
import itertools
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq

from indexpanel.functions.periods import ordinal
from indexpanel.model import ANNUAL_GDP_PER_HOUR, OUTPUT_PER_HOUR, TOTAL
from indexpanel.sources.tables import SCHEMAS, table_path

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

# Sentinel for a period with no row, as opposed to a row with a null value.
ABSENT = object()


class InputTables:
    """All input tables, one directory each. Each call to :meth:`add` appends a Parquet file."""

    def __init__(self, folder: Path):
        self.path = str(folder)
        self._file_numbers = itertools.count()
        for name in SCHEMAS:
            Path(table_path(self.path, name)).mkdir(parents=True)
            self.add(name)

    def add(self, name: str, *rows: Mapping) -> InputTables:
        schema = pa.schema(
            [
                (column.split()[0], _ARROW_TYPES[column.split()[1]])
                for column in SCHEMAS[name].split(", ")
            ]
        )
        file_path = (
            f"{table_path(self.path, name)}/part-{next(self._file_numbers):04d}.parquet"
        )
        pq.write_table(pa.Table.from_pylist(list(rows), schema), file_path)
        return self


def label(period: int) -> str:
    return f"{period // 4:04d} Q{period % 4 + 1}"


def series(
    country: str,
    start: str,
    values: Iterable,
    industry: str = TOTAL,
    variable: str = OUTPUT_PER_HOUR,
) -> list[dict]:
    """Build quarterly panel rows for consecutive quarters."""
    return [
        {
            "quarter": period / 4,
            "country": country,
            "industry": industry,
            "value": value,
            "variable": variable,
        }
        for period, value in enumerate(values, start=ordinal(start))
        if value is not ABSENT
    ]


def years(
    country: str, start: int, values: Iterable, variable: str = ANNUAL_GDP_PER_HOUR
) -> list[dict]:
    """Build annual panel rows for consecutive years."""
    return [
        {"year": year, "country": country, "value": value, "variable": variable}
        for year, value in enumerate(values, start=start)
        if value is not ABSENT
    ]


def selection(selection_id: int, countries: Sequence[str], **changes) -> dict:
    return {
        "selection_id": selection_id,
        "frequency": "Quarterly",
        "range_from": 1997.0,
        "range_to": 2025.5,
        "variable": OUTPUT_PER_HOUR,
        "countries": countries,
        "industries": [TOTAL],
        "base_year": 2020,
        "view_mode": "level",
        **changes,
    }


def _make_feed_row(
    time_period: str, value: float | None, published: str, changes: dict
) -> dict:
    published_at = datetime.fromisoformat(published)
    row = {
        "fetch_id": 1,
        "fetched_at": published_at,
        "last_update": published_at,
        "s_adj": "SCA",
        "geo": "AA",
    }
    return {**row, "time_period": time_period, "obs_value": value, **changes}


def gva(
    time_period: str, value: float | None, published: str = "2024-01-01", **changes
) -> dict:
    return _make_feed_row(
        time_period, value, published, {"unit": "CLV_I20", "nace_r2": "C", **changes}
    )


def productivity(
    time_period: str, value: float | None, published: str = "2024-01-01", **changes
) -> dict:
    return _make_feed_row(
        time_period, value, published, {"unit": "I20", "na_item": "RLPR_HW", **changes}
    )


def make_file_row(
    file_id: int,
    kind: str,
    content,
    country: str = "Aland",
    released: str = "2025-01-01",
    **changes,
) -> dict:
    """Build a row for any of the three file tables. For labelled files, ``kind`` is the dataset."""
    return {
        "file_id": file_id,
        "country": country,
        "kind": kind,
        "dataset": kind,
        "released_on": date.fromisoformat(released),
        "landed_at": datetime.fromisoformat(released),
        "file_name": f"{kind} {file_id}",
        "content": content,
        **changes,
    }


def to_csv_text(records: Iterable[Sequence], **dialect) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(records)
    return buffer.getvalue()


def release(*records: Sequence, notes: str = "None.") -> str:
    """Build a release CSV with a preamble, a header and the given data records."""
    preamble = [
        ["Title", ""],
        ["Subtitle", ""],
        ["", ""],
        ["Notes", notes],
        ["Unit", "Index, 1997 is 100"],
        ["", ""],
    ]
    return to_csv_text(
        [*preamble, ["Date", "Output", "Labour", "Ratio", "Trend"], *records],
        quoting=csv.QUOTE_ALL,
    )


def make_productivity_release(start: str, values: Iterable) -> str:
    """Build a release CSV with the given values for productivity and output, holding labour constant."""
    period_values = enumerate(values, start=ordinal(start))
    return release(
        *[
            (label(period), value, 100, value, "")
            for period, value in period_values
            if value is not ABSENT
        ]
    )


class RawXmlCell(str):
    """Raw XML for a workbook cell: everything after the address attribute in the ``<c>`` tag."""


SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def workbook(
    sheets: Mapping[str, Mapping[int, Sequence]], parts: Mapping[str, str] | None = None
) -> bytes:
    """Build an .xlsx file from each sheet's rows, keyed by row number. Sheet files are numbered in reverse order.

    ``parts`` overrides entries in the ZIP archive.
    """
    shared_strings: list[str] = []

    def build_cell_xml(row_no: int, col_idx: int, value) -> str:
        address = f"{chr(64 + col_idx // 26) if col_idx >= 26 else ''}{chr(65 + col_idx % 26)}{row_no}"
        if isinstance(value, RawXmlCell):
            return f'<c r="{address}"{value}'
        if isinstance(value, str):
            shared_strings.append(
                f'<si><t xml:space="preserve">{escape(value)}</t></si>'
            )
            return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    entries = {}
    sheets_xml = ""
    rels_xml = f'<Relationship Id="s" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="sharedStrings.xml"/>'
    for sheet_idx, (name, rows) in enumerate(sheets.items()):
        sheet_path = f"worksheets/sheet{len(sheets) - sheet_idx}.xml"
        sheets_xml += f'<sheet name={quoteattr(name)} sheetId="{sheet_idx + 1}" r:id="r{sheet_idx}"/>'
        rels_xml += f'<Relationship Id="r{sheet_idx}" Type="{_RELATIONSHIPS_NS}/worksheet" Target="{"/xl/" * (sheet_idx % 2)}{sheet_path}"/>'
        rows_xml = "".join(
            f'<row r="{row_no}">{"".join(build_cell_xml(row_no, col_idx, value) for col_idx, value in enumerate(values))}</row>'
            for row_no, values in sorted(rows.items())
        )
        entries[f"xl/{sheet_path}"] = (
            f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
    entries["xl/workbook.xml"] = (
        f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
    )
    entries["xl/_rels/workbook.xml.rels"] = f"<Relationships>{rels_xml}</Relationships>"
    entries["xl/sharedStrings.xml"] = (
        f'<sst xmlns="{SPREADSHEET_NS}">{"".join(shared_strings)}</sst>'
    )

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in {**entries, **(parts or {})}.items():
            archive.writestr(zipfile.ZipInfo(name), text, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()
