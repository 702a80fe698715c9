"""Naive single-machine reference implementations of jobs not expressible in SQL. They share no logic with the jobs."""

from __future__ import annotations

import csv
import functools
import io
import re
import unicodedata
import zipfile
from collections import defaultdict
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import numpy as np
import pyarrow.parquet as pq

from indexpanel.sources.tables import OPTIONAL_COLUMNS, SCHEMAS
from tests.support.compare import run_sql
from tests.support.restatements import SQL
from tests.support.tables import label


def read(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def period(text: str | None) -> int | None:
    if not re.fullmatch(r" *([0-9]{4}[ -]Q[1-4]|Q[1-4] [0-9]{4}) *", text or ""):
        return None
    return int(re.search(r"\d{4}", text)[0]) * 4 + int(re.search(r"Q(\d)", text)[1]) - 1


def number(text: str | None) -> float | None:
    return (
        float(text)
        if re.fullmatch(
            r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text or "", re.ASCII
        )
        else None
    )


def mean(values) -> float | None:
    non_null = [value for value in values if value is not None]
    return sum(non_null) / len(non_null) if non_null else None


def rebase_to_year(
    values: dict[int, float | None], year: int
) -> dict[int, float | None]:
    base = mean(value for quarter, value in values.items() if quarter // 4 == year)
    return {
        quarter: value / base * 100 if base and value is not None else None
        for quarter, value in values.items()
    }


def format_percent(value: float | None) -> str | None:
    return None if value is None else f"{round(value * 10) / 10:.1f}%"


def parse_csv_rows(content: str | None) -> list[list[str]]:
    text = (content or "").removeprefix("\N{BYTE ORDER MARK}")
    return [record for record in csv.reader(io.StringIO(text, newline="")) if record]


def load_panel_series(data_dir: str) -> dict[tuple, dict[int, float | None]]:
    grouped = defaultdict(lambda: defaultdict(list))
    for row in read(data_dir, "quarterly_panel"):
        grouped[row["country"], row["industry"], row["variable"]][
            int(row["quarter"] * 4)
        ].append(row["value"])
    return {
        key: {quarter: mean(values) for quarter, values in points.items()}
        for key, points in grouped.items()
    }


def growth(points: dict[int, float | None]) -> dict[int, float]:
    levels = {quarter: value for quarter, value in points.items() if value is not None}
    return {
        quarter: (value / levels[quarter - 1] - 1) * 100
        for quarter, value in levels.items()
        if levels.get(quarter - 1)
    }


def load_country_levels(
    data_dir: str, variable: str = "Output Per Hour"
) -> dict[str, dict[int, float | None]]:
    return {
        key[0]: points
        for key, points in load_panel_series(data_dir).items()
        if key[1:] == ("Total", variable)
    }


@functools.cache
def sheets(content: bytes | None) -> dict[str, dict[int, dict[int, str]]] | None:
    """Return a workbook's cell text keyed by sheet, row and column, or ``None`` if it can't be parsed."""

    def extract_text(node, tag: str) -> str:
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))

        def read_elements(part: str, tag: str) -> list:
            return minidom.parseString(
                archive.read(f"xl/{part.removeprefix('/xl/')}")
            ).getElementsByTagName(tag)

        has_strings = "xl/sharedStrings.xml" in archive.namelist()
        strings = (
            [
                extract_text(item, "t")
                for item in read_elements("sharedStrings.xml", "si")
            ]
            if has_strings
            else []
        )
        relationships = read_elements("_rels/workbook.xml.rels", "Relationship")
        targets = {
            rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
        }
        workbook = {}
        for sheet in read_elements("workbook.xml", "sheet"):
            rows = workbook[sheet.getAttribute("name")] = {}
            for cell in read_elements(targets[sheet.getAttribute("r:id")], "c"):
                letters, row = re.fullmatch(
                    r"([A-Z]+)(\d+)", cell.getAttribute("r")
                ).groups()
                column = functools.reduce(
                    lambda acc, letter: acc * 26 + ord(letter) - 64, letters, 0
                )
                text = extract_text(cell, "v") or extract_text(cell, "t")
                if text := (
                    strings[int(text)] if cell.getAttribute("t") == "s" else text
                ):
                    rows.setdefault(int(row), {})[column] = text
        return workbook
    except (zipfile.BadZipFile, KeyError, ExpatError):
        return None


def iter_latest_sheets(data_dir: str, kind: str, name: str | None = None):
    """Yield each country with the named (or first) sheet of its latest workbook, if that sheet exists."""
    files = sorted(
        read(data_dir, "workbook_files"),
        key=lambda file: (file["released_on"], file["file_id"]),
    )
    for country, file in {
        file["country"]: file for file in files if file["kind"] == kind
    }.items():
        workbook = sheets(file["content"])
        if workbook and (name is None or name in workbook):
            yield country, workbook[name or next(iter(workbook))]


def scan_workbooks(data_dir):
    for file in read(data_dir, "workbook_files"):
        for sheet_no, (name, rows) in enumerate(
            (sheets(file["content"]) or {}).items(), start=1
        ):
            for row_no, cells in rows.items():
                yield from (
                    (file["file_id"], sheet_no, name, row_no, column, text)
                    for column, text in cells.items()
                )


def _collect_member_values(
    sheet: dict, data_dir: str, with_total: bool
) -> dict[str, dict[int, list[float]]]:
    """Return the values of each industry's member columns, grouped by quarter."""
    headers = {
        column: text.strip(" ") for column, text in sorted(sheet.get(5, {}).items())
    }
    columns = defaultdict(list)
    if with_total:
        columns["Total"] = [
            column for column, text in headers.items() if text.startswith("A to T")
        ][:1]
    for group in read(data_dir, "section_groups"):
        letter = group["section_letter"]
        parts = [
            column for column, text in headers.items() if text == f"Part of {letter}"
        ]
        columns[group["industry"]] += parts or [
            column for column, text in headers.items() if text == letter
        ]
    quarters = defaultdict(list)
    for row_no, cells in sheet.items():
        if row_no >= 8 and period(cells.get(1)) is not None:
            quarters[period(cells[1])].append(cells)

    def average_members(rows: list[dict], members: list[int]) -> list[float]:
        means = [
            mean(number(cells.get(column)) for cells in rows) for column in members
        ]
        return [value for value in means if value is not None]

    return {
        name: {
            quarter: average_members(rows, members)
            for quarter, rows in quarters.items()
        }
        for name, members in columns.items()
    }


def _sum_member_values(members: dict[int, list[float]]) -> dict[int, float | None]:
    return {
        quarter: sum(values) if values else None for quarter, values in members.items()
    }


def composite_index(data_dir):
    for file in read(data_dir, "workbook_files"):
        if file["kind"] == "divisions" and "Table_23" in (
            workbook := sheets(file["content"]) or {}
        ):
            for industry, members in _collect_member_values(
                workbook["Table_23"], data_dir, with_total=False
            ).items():
                sums = _sum_member_values(members)
                for quarter, value in rebase_to_year(sums, 2022).items():
                    yield file["file_id"], industry, label(quarter), len(
                        members[quarter]
                    ), sums[quarter], value


def harmonise_divisions(data_dir):
    for country, sheet in iter_latest_sheets(data_dir, "divisions", "Table_23"):
        for industry, members in _collect_member_values(
            sheet, data_dir, with_total=True
        ).items():
            for quarter, value in rebase_to_year(
                _sum_member_values(members), 2020
            ).items():
                if value is not None:
                    yield label(quarter), country, industry, "GVA", value


def harmonise_period_wide(data_dir):
    measures = {
        "GVA": "Real value-added output",
        "OPW": "Output per worker",
        "OPH": "Labor productivity",
    }
    for country, sheet in iter_latest_sheets(data_dir, "sectors", "Quarterly"):
        header = next(
            (cells for _, cells in sorted(sheet.items()) if cells.get(1) == "Sector"),
            {},
        )
        grouped = defaultdict(lambda: defaultdict(list))
        for cells in sheet.values():
            if (cells.get(1), cells.get(4)) == ("Business sector", "Index (2017=100)"):
                for column, text in cells.items():
                    if (period(header.get(column)) or 0) >= 1997 * 4 and number(
                        text
                    ) is not None:
                        grouped[period(header[column])][cells.get(3)].append(
                            number(text)
                        )
        for variable, measure in measures.items():
            values = rebase_to_year(
                {
                    quarter: mean(numbers[measure])
                    for quarter, numbers in grouped.items()
                },
                2020,
            )
            yield from (
                (label(quarter), country, variable, value)
                for quarter, value in values.items()
            )


def contribution_table(data_dir):
    for country, sheet in iter_latest_sheets(data_dir, "contributions"):
        body = [
            (row_no, cells) for row_no, cells in sorted(sheet.items()) if row_no >= 13
        ]
        rows = [
            (number(cells.get(2)), cells.get(1), row_no, number(cells.get(3)))
            for row_no, cells in body
        ]
        rows = sorted([row for row in rows if None not in row][1:])
        for position, (share, industry, _, size) in enumerate(rows, start=1):
            max_size = max(row[3] for row in rows)
            sign = "Negative" if share < 0 else "Positive"
            width = size / max_size * 0.9 if max_size else None
            yield country, position, industry, share, size, sign, width, format_percent(
                share * 100
            )


def growth_breakdown(data_dir):
    for country, sheet in iter_latest_sheets(data_dir, "breakdown"):
        rows = []
        for row_no, cells in sorted(sheet.items()):
            fractions = [number(cells.get(column)) for column in (2, 3, 4)]
            if row_no >= 8 and fractions != [None] * 3:
                rows.append(
                    (
                        cells.get(1),
                        *[
                            None if value is None else value * 100
                            for value in fractions
                        ],
                    )
                )
        rows.sort(
            key=lambda row: (
                row[1] is None,
                -(row[1] or 0),
                row[0] is None,
                row[0] or "",
            )
        )
        for position, row in enumerate(rows, start=1):
            is_large = (
                row[1] is not None
                and abs(row[1]) >= max(abs(other[1] or 0) for other in rows) / 2
            )
            yield country, position, *row, is_large, format_percent(row[1])


def gdp_growth_table(data_dir):
    for country, sheet in iter_latest_sheets(data_dir, "gdp"):
        columns = {
            text: column
            for column, text in sorted(sheet.get(1, {}).items(), reverse=True)
        }
        if "Quarter" in columns and "GDP" in columns:
            body = [cells for row_no, cells in sorted(sheet.items()) if row_no > 1]
            rows = [
                (cells.get(columns["Quarter"]), cells.get(columns["GDP"]))
                for cells in body
            ]
            for position, (quarter, text) in enumerate(filter(any, rows), start=1):
                yield country, position, quarter, number(text)


def validate_input_tables(data_dir):
    for table in SCHEMAS:
        for i, (column, values) in enumerate(
            pq.read_table(f"{data_dir}/{table}.parquet").to_pydict().items()
        ):
            non_null = [value for value in values if value is not None]
            is_id = i == 0 and column in (
                "selection_id",
                "file_id",
                "code",
                "rule_no",
                "record_id",
            )
            nulls = len(values) - len(non_null)
            duplicates = len(non_null) - len(set(non_null)) if is_id else None
            violations = {
                "has_nulls": nulls and column not in OPTIONAL_COLUMNS.get(table, ()),
                "not_unique": duplicates,
                "all_null": nulls and not non_null,
            }
            yield table, column, len(values), nulls, duplicates, next(
                filter(violations.get, violations), "ok"
            )


def validate_landed_files(data_dir):
    def get_error_status(source: str, file: dict) -> str | None:
        if not file["content"]:
            return "empty"
        if source == "release":
            return (
                None
                if any(
                    period(row[0]) is not None
                    for row in parse_csv_rows(file["content"])
                )
                else "unreadable"
            )
        if sheets(file["content"]) is None:
            return "unreadable"
        required_sheet = {"divisions": "Table_23", "sectors": "Quarterly"}.get(
            file["kind"]
        )
        return (
            "missing_sheet"
            if required_sheet and required_sheet not in sheets(file["content"])
            else None
        )

    for source in ("release", "workbook"):
        files = read(data_dir, f"{source}_files")
        for file in files:
            peers = [
                peer
                for peer in files
                if (peer["country"], peer["kind"]) == (file["country"], file["kind"])
            ]
            is_duplicate = any(
                peer["file_id"] < file["file_id"] and peer["content"] == file["content"]
                for peer in peers
            )
            is_superseded = any(
                (peer["released_on"], peer["file_id"])
                > (file["released_on"], file["file_id"])
                for peer in peers
                if peer["content"] != file["content"]
            )
            status = get_error_status(source, file) or (
                "repeat"
                if is_duplicate
                else "superseded" if is_superseded else "current"
            )
            yield source, file["file_id"], file["country"], file["kind"], status


def build_quarterly_panel(data_dir):
    names = {
        "GVA": "Gross Value Added",
        "OPH": "Output Per Hour",
        "OPW": "Output Per Worker",
    }
    for source in (
        "coded_gva",
        "coded_productivity",
        "divisions",
        "releases",
        "period_wide",
    ):
        for quarter, country, *industry, variable, value in compute_expected_rows(
            f"harmonise_{source}", data_dir
        ):
            yield period(quarter) / 4, country, *(
                industry or ["Total"]
            ), value, names.get(variable, variable)


def diff_rebuilt_panel(data_dir):
    builds = defaultdict(lambda: (defaultdict(list), defaultdict(list)))
    current_rows = [row.values() for row in read(data_dir, "quarterly_panel")]
    for side, rows in enumerate([current_rows, build_quarterly_panel(data_dir)]):
        for quarter, country, industry, value, variable in rows:
            if value is not None:
                builds[country, industry, variable][side][quarter].append(value)
    for key, (old, new) in builds.items():
        diffs = [
            abs(mean(new[quarter]) - mean(old[quarter]))
            for quarter in old.keys() & new.keys()
        ]
        counts = (
            len(new) - len(diffs),
            len(old) - len(diffs),
            sum(diff > 1e-6 for diff in diffs),
        )
        status = (
            "new"
            if not old
            else "dropped" if not new else "changed" if any(counts) else "same"
        )
        yield *key, status, *counts, max(diffs, default=None)


def release_report(data_dir):
    yield from (
        ("contributions", row[0], row[2], None, row[3])
        for row in contribution_table(data_dir)
    )
    yield from (
        ("breakdown", row[0], row[2], None, row[3])
        for row in growth_breakdown(data_dir)
    )
    yield from (
        ("gdp", row[0], "GDP", row[2], row[3]) for row in gdp_growth_table(data_dir)
    )
    yield from (
        (row[1], row[0], row[3], row[4], row[6])
        for row in compute_expected_rows("compare_eras", data_dir)
    )
    yield from (
        ("anchored", *row) for row in compute_expected_rows("anchored_index", data_dir)
    )
    yield from (
        ("league", row[0], row[5], row[1], row[3])
        for row in compute_expected_rows("growth_league", data_dir)
    )


def splice_releases(data_dir):
    vintages = defaultdict(dict)
    for file in sorted(
        read(data_dir, "release_files"), key=lambda file: file["file_id"]
    ):
        if file["kind"] == "per_hour":
            levels = defaultdict(list)
            for row in parse_csv_rows(file["content"]):
                if (
                    period(row[0]) is not None
                    and len(row) > 3
                    and (number(row[3]) or 0) > 0
                ):
                    levels[period(row[0])].append(number(row[3]))
            vintages[file["country"]][file["released_on"]] = {
                quarter: mean(values) for quarter, values in levels.items()
            }
    for country, levels_by_date in vintages.items():
        spliced = {}
        for released_on, levels in sorted(levels_by_date.items(), reverse=True):
            if not spliced:
                spliced = {
                    quarter: (value, released_on) for quarter, value in levels.items()
                }
            elif overlap := spliced.keys() & levels.keys():
                factor, start = spliced[min(overlap)][0] / levels[min(overlap)], min(
                    spliced
                )
                spliced.update(
                    {
                        quarter: (value * factor, released_on)
                        for quarter, value in levels.items()
                        if quarter < start
                    }
                )
        yield from (
            (country, label(quarter), *point) for quarter, point in spliced.items()
        )


def autocorrelated_trend(data_dir):
    design = np.column_stack([np.ones(44), np.arange(44)])
    for key, points in load_panel_series(data_dir).items():
        values = np.array([points.get(2009 * 4 + t) or 0 for t in range(44)])
        if (values > 0).all():
            coefficients = np.linalg.lstsq(design, values)[0]
            rho = 0.0
            for _ in range(100):
                residuals = values - design @ coefficients
                divisor = residuals[:-1] @ residuals[:-1]
                estimate = (
                    residuals[1:] @ residuals[:-1] / divisor if divisor >= 1e-12 else 0
                )
                prev_rho = rho
                rho = float(np.clip(estimate, -0.99, 0.99))
                coefficients = np.linalg.lstsq(
                    design[1:] - rho * design[:-1], values[1:] - rho * values[:-1]
                )[0]
                if abs(rho - prev_rho) < 1e-10:
                    break
            yield *key, rho, *coefficients.tolist(), float(coefficients @ [1, 66])


def smooth_trend(data_dir):
    for key, points in load_panel_series(data_dir).items():
        observed = {
            quarter: value for quarter, value in points.items() if value is not None
        }
        if len(observed) >= 3:
            span = range(min(observed), max(observed) + 1)
            second_diff = np.diff(np.eye(len(span)), 2, axis=0)
            system = (
                np.diag([float(quarter in observed) for quarter in span])
                + 1600 * second_diff.T @ second_diff
            )
            trend = np.linalg.solve(
                system, [observed.get(quarter, 0) for quarter in span]
            ).tolist()
            yield from (
                (*key, label(quarter), observed.get(quarter), level)
                for quarter, level in zip(span, trend)
            )


def benchmark_to_annual(data_dir):
    annual = defaultdict(lambda: defaultdict(list))
    for row in read(data_dir, "annual_panel"):
        if row["variable"] == "GDP per hour worked":
            annual[row["country"]][row["year"]].append(row["value"])
    for country, points in load_country_levels(data_dir).items():
        quarters = sorted(
            quarter for quarter, value in points.items() if (value or 0) > 0
        )
        values, years = (
            np.array([points[quarter] for quarter in quarters]),
            np.array(quarters) // 4,
        )
        targets = {
            year: mean(levels) or 0
            for year, levels in annual[country].items()
            if sum(years == year) == 4
        }
        if targets := {year: target for year, target in targets.items() if target > 0}:
            first_diff = (
                np.diff(np.eye(len(quarters)), axis=0)
                / np.sqrt(np.diff(quarters))[:, None]
            )
            constraints = np.array([values * (years == year) / 4 for year in targets])
            system = np.block(
                [
                    [first_diff.T @ first_diff, constraints.T],
                    [constraints, np.zeros((len(constraints),) * 2)],
                ]
            )
            ratios = np.linalg.solve(
                system, [*np.zeros(len(quarters)), *targets.values()]
            ).tolist()
            for quarter, ratio in zip(quarters, ratios):
                yield country, label(quarter), points[quarter], ratio, points[
                    quarter
                ] * ratio, quarter // 4 in targets


def _typo_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_char != right_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    deletions = [
        {text[:i] + text[i + 1 :] for i in range(len(text))} for text in (left, right)
    ]
    return 1 if costs[-1] == 2 and deletions[0] & deletions[1] else costs[-1]


def link_typed_areas(data_dir):
    def normalise(name: str) -> str:
        return "".join(filter(str.isalnum, unicodedata.normalize("NFD", name.lower())))

    aliases = {
        (normalise(row[column]), row["label"])
        for row in read(data_dir, "area_codes")
        for column in row
    }

    @functools.cache
    def match_area(name: str) -> tuple:
        variants = [
            name,
            re.sub(r"[(\[][^(\[]*\Z", "", name),
            re.split(r"[,(\[]|\s[-–—]\s", name)[0],
        ]
        match_keys = {
            normalise(form)
            for text in variants
            for form in (text, re.sub(r"(?i)^\s*the\s+", "", text))
        } - {""}
        candidates = sorted(
            (distance, -len(alias), country)
            for match_key in match_keys
            for alias, country in aliases
            if abs(len(match_key) - len(alias)) <= 2
            and len(set(match_key) ^ set(alias)) <= 4
            if (distance := _typo_distance(match_key, alias))
            <= (len(alias) >= 5) + (len(alias) >= 9)
        )
        if not candidates:
            return "unknown" if match_keys else "blank", None, None
        best_matches = {
            country for *rank, country in candidates if tuple(rank) == candidates[0][:2]
        }
        return (
            ("linked", *best_matches, candidates[0][0])
            if len(best_matches) == 1
            else ("ambiguous", None, candidates[0][0])
        )

    return [
        (row["record_id"], row["area"], *match_area(row["area"] or ""))
        for row in read(data_dir, "typed_areas")
    ]


def find_optimal_segmentation(
    values: list, min_length: int = 12, penalty: float = 2
) -> tuple[int, ...]:
    """Return each segment's end index (exclusive). With ``Fraction`` values, costs and ties are exact."""
    segment_penalty = type(values[0])(
        penalty * np.log(len(values)) * max(np.var(values), 1e-6)
    )

    @functools.cache
    def solve_from(start: int) -> tuple:
        candidates = [] if start < len(values) else [(0, 0, ())]
        total = 0
        sum_squares = 0
        for end, value in enumerate(values[start:], start + 1):
            total = total + value
            sum_squares = sum_squares + value * value
            if end - start >= min_length and not 0 < len(values) - end < min_length:
                cost, count, ends = solve_from(end)
                candidates.append(
                    (
                        cost
                        + segment_penalty
                        + sum_squares
                        - total * total / (end - start),
                        count + 1,
                        (end, *ends),
                    )
                )
        return min(candidates)

    return solve_from(0)[2]


def find_growth_breaks(data_dir):
    for key, points in load_panel_series(data_dir).items():
        rates = growth(
            {
                quarter: value
                for quarter, value in sorted(points.items())
                if (value or 0) > 0
            }
        )
        quarters = list(rates)
        clipped = [min(max(rate, -5.0), 5.0) for rate in rates.values()]
        ends = find_optimal_segmentation(clipped) if len(clipped) >= 12 else ()
        for segment_no, (start, end) in enumerate(zip((0, *ends), ends), 1):
            yield *key, segment_no, label(quarters[start]), label(
                quarters[end - 1]
            ), end - start, mean(clipped[start:end])


def country_quarter_effects(data_dir):
    rows = [
        (country, label(quarter), value)
        for country, points in load_country_levels(data_dir).items()
        for quarter, value in growth(points).items()
        if abs(value) <= 25
    ]
    if not rows:
        return
    countries, country_idx, country_sizes = np.unique(
        [row[0] for row in rows], return_inverse=True, return_counts=True
    )
    quarters, quarter_idx, quarter_sizes = np.unique(
        [row[1] for row in rows], return_inverse=True, return_counts=True
    )
    values, quarter_effects = np.array([row[2] for row in rows]), np.zeros(
        len(quarters)
    )
    for _ in range(100_000):
        country_effects = (
            np.bincount(country_idx, values - quarter_effects[quarter_idx])
            / country_sizes
        )
        prev_effects, quarter_effects = (
            quarter_effects,
            np.bincount(quarter_idx, values - country_effects[country_idx])
            / quarter_sizes,
        )
        if np.abs(quarter_effects - prev_effects).max() < 1e-14:
            break
    yield from (
        ("country", *row)
        for row in zip(
            countries.tolist(), country_effects.tolist(), country_sizes.tolist()
        )
    )
    yield from (
        ("quarter", *row)
        for row in zip(
            quarters.tolist(), quarter_effects.tolist(), quarter_sizes.tolist()
        )
    )


BRUTE_FORCE_JOBS = {
    job.__name__: job
    for job in (
        scan_workbooks,
        composite_index,
        harmonise_divisions,
        harmonise_period_wide,
        contribution_table,
        growth_breakdown,
        gdp_growth_table,
        validate_input_tables,
        validate_landed_files,
        link_typed_areas,
        build_quarterly_panel,
        diff_rebuilt_panel,
        release_report,
        splice_releases,
        autocorrelated_trend,
        smooth_trend,
        benchmark_to_annual,
        find_growth_breaks,
        country_quarter_effects,
    )
}
EXACT_JOBS = [*SQL, *BRUTE_FORCE_JOBS]


def compute_expected_rows(name: str, data_dir: str) -> list[tuple]:
    """Compute a job's expected rows from its reference SQL or its brute-force implementation."""
    return (
        run_sql(SQL[name], data_dir)[1]
        if name in SQL
        else list(BRUTE_FORCE_JOBS[name](data_dir))
    )
