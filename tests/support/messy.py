"""Generate small input tables in which nearly every row exercises an edge case.

All of the data is synthetic, including the corrupted files.
"""

from __future__ import annotations

import csv
import random
from datetime import datetime, timedelta

from indexpanel.model import GVA, OUTPUT_PER_HOUR, OUTPUT_PER_WORKER, TOTAL
from tests.support.tables import (
    ABSENT,
    RawXmlCell,
    InputTables,
    to_csv_text,
    gva,
    label,
    make_file_row,
    productivity,
    make_productivity_release,
    selection,
    series,
    workbook,
    years,
)

COUNTRIES = [
    "UK",
    "US",
    "uk ",
    "Germany",
    'Île "Old", 100%/x',
    'ÎLE "OLD", 100%/X',
    "Νέα\\州",
    "#first\r\nsecond line",
    "\N{MATHEMATICAL BOLD CAPITAL A}land",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}land",
    "",
]
INDUSTRIES = [TOTAL, "Mills, 5% / more", "mills, 5% / more", "Très " + "long " * 78]
MALFORMED_CONTENTS = [None, "", '<html>\n<a href="x>Try again</a>\n</html>']
INVALID_NUMBERS = [
    "",
    "N.A.",
    "..",
    "NaN",
    "1,024.5",
    "1d",
    "Infinity",
    "0x10",
    "\t5",
    "٣",
]
PUBLICATION_DATES = [
    "2024-02-10",
    "2024-07-01",
    "2024-11-20",
    "2025-01-01",
    "2025-08-14",
]


class _MessyDataGenerator(random.Random):
    def level(self) -> float:
        return self.uniform(95, 105)

    def levels(self, count: int) -> list:
        """Generate values for consecutive periods, either clean or with isolated and year-long nulls, zeros and gaps."""
        values = [self.level() for _ in range(count)]
        if self.random() < 0.6:
            for i in self.sample(range(count), count // 8):
                values[i] = self.choice(
                    [None, 0.0, ABSENT, -self.level(), self.level() * 10]
                )
            for i in self.sample(range(0, count - 3, 4), count // 12):
                values[i : i + 4] = [self.choice([None, 0.0, ABSENT])] * 4
        return values

    def with_repeats(self, rows: list[dict], column: str = "value") -> list[dict]:
        duplicates = self.sample(rows, len(rows) // 12)
        rows = rows + [
            {**row, column: self.choice([row[column], None, self.level()])}
            for row in duplicates
        ]
        return self.sample(rows, len(rows))

    def quarter_text(self, period: int) -> str:
        invalid_formats = ["{0}-q{1}", "{0} Q5", "{0}", "", "{0} Q{1}\n"]
        formats = [
            "{0} Q{1}",
            "{0}-Q{1}",
            "Q{1} {0}",
            "  Q{1} {0} ",
        ] * 6 + invalid_formats
        return self.choice(formats).format(period // 4, period % 4 + 1)

    def number_text(self, low: float = 95, high: float = 105) -> str:
        value = self.uniform(low, high)
        return self.choice(
            [f"{value:.5f}"] * 12
            + [f" {value:.6E} ", "0", self.choice(INVALID_NUMBERS)]
        )

    def periods(self, start_years: list[int]) -> list[int]:
        start = self.choice(start_years) * 4 + self.choice([0, 0, 1, 3])
        periods = list(
            range(start, self.choice([2025 * 4 + 3, 2026 * 4 + 1, start + 30]))
        )
        periods = self.sample(periods, len(periods) - 3)
        return periods + periods[:4]

    def cell(self, low: float = 95, high: float = 105):
        value = round(self.uniform(low, high), 3)
        edge_cases = [
            None,
            0,
            RawXmlCell("/>"),
            RawXmlCell(' t="e"><v>#N/A</v></c>'),
            RawXmlCell(f"><f>A1</f><v>{value}</v></c>"),
        ]
        return self.choice([value] * 12 + [self.number_text(low, high), *edge_cases])

    def dressed(self, records: list, **dialect) -> str:
        text = to_csv_text(
            records, lineterminator=self.choice(["\n", "\r\n"]), **dialect
        )
        return self.choice(["", "\N{BYTE ORDER MARK}"]) + self.choice(
            [text, text.rstrip(), text + "\n\n"]
        )


def _add_panels(mess: _MessyDataGenerator, tables: InputTables) -> None:
    quarterly, annual = [], []
    for country in COUNTRIES:
        for industry in [TOTAL, *mess.sample(INDUSTRIES[1:], mess.randrange(3))]:
            for variable in mess.sample(
                [GVA, OUTPUT_PER_HOUR, OUTPUT_PER_WORKER], mess.choice([2, 3, 3, 3])
            ):
                start = f"{mess.choice([2006, 2006, 2008])} Q1"
                quarterly += series(country, start, mess.levels(71), industry, variable)
        for variable in ("GDP per hour worked", "Other"):
            annual += years(
                mess.choice([country] * 3 + [f" {country}"]),
                2009,
                mess.levels(16),
                variable,
            )
    quarterly += series("All null", "2019 Q1", [None] * 8) + series(
        "Flat", "2005 Q1", [50.0] * 80
    )
    quarterly += series("Flat", "2005 Q1", [50.0] * 8, INDUSTRIES[1], GVA)
    quarterly += series("Alone", "1997 Q1", [7.0, 7.5, 7.25])
    tables.add("quarterly_panel", *mess.with_repeats(quarterly)).add(
        "annual_panel", *mess.with_repeats(annual)
    )


def _add_selections(mess: _MessyDataGenerator, tables: InputTables) -> None:
    selections = []
    for selection_id in range(1, 121):
        is_yearly = mess.random() < 0.3
        start = (
            float(mess.choice([2010, 2016, 2023, 2024, 2025]))
            if is_yearly
            else mess.randrange(8020, 8090) / 4
        )
        selections.append(
            selection(
                selection_id,
                mess.choices([*COUNTRIES, "Nowhere", None], k=mess.randrange(6)),
                industries=mess.choices([TOTAL, *INDUSTRIES], k=mess.randrange(5)),
                first_id=mess.choice([None, selection_id - 1, selection_id, 1, 999]),
                frequency="Yearly" if is_yearly else "Quarterly",
                range_from=start,
                range_to=start + mess.choice([0, 0, 3, 20, 20, -1]),
                variable=mess.choice(
                    [GVA, OUTPUT_PER_HOUR, OUTPUT_PER_HOUR, OUTPUT_PER_WORKER, None]
                ),
                base_year=mess.randrange(2004, 2025),
                view_mode=mess.choice(["level", "QoQ", "YoY"]),
                yoy_quarter=mess.choice([None, 1, 2, 3, 4]),
            )
        )
    tables.add("selections", *selections)


def _add_feeds(mess: _MessyDataGenerator, tables: InputTables) -> None:
    periods = [
        1996 * 4 + 3,
        1997 * 4,
        *range(2019 * 4 - 1, 2021 * 4 + 1),
        2025 * 4,
        2030 * 4 + 3,
        2031 * 4,
    ]
    feed_specs = [("coded_gva", gva, "nace_r2", ["TOTAL", "C", "X9 activities"])]
    feed_specs.append(
        ("coded_productivity", productivity, "na_item", ["RLPR_HW", "RLPR_PER", "OPH"])
    )
    for table, make_row, column, codes in feed_specs:
        rows = []
        for _ in range(700):
            published = mess.choice(PUBLICATION_DATES)
            delay = timedelta(
                days=mess.choice([0, 7, 200]), microseconds=mess.randrange(2)
            )
            row = make_row(
                mess.quarter_text(mess.choice(periods)),
                mess.choice([mess.level()] * 5 + [None, 0.0, 100.0, -3.0]),
                published,
                fetch_id=mess.randrange(4),
                fetched_at=datetime.fromisoformat(published) + delay,
                geo=mess.choice(["UK", "GB", "DE", "de ", 'Z,"Z\\']),
                obs_flag=mess.choice([None, "", "p", "P"]),
            )
            series_overrides = mess.choice(
                [{}] * 9 + [{"unit": "PCH"}, {"s_adj": "NSA"}]
            )
            rows.append({**row, column: mess.choice(codes), **series_overrides})
        rows = mess.with_repeats(rows, "obs_value")
        for part in range(3):
            tables.add(table, *rows[part::3])


def _add_code_lists(tables: InputTables) -> None:
    areas = {"UK": "UK", "GB": "UK", "DE": "Germany (old)", "Kingdom, United": "UK"}
    tables.add(
        "area_codes", *[{"code": code, "label": name} for code, name in areas.items()]
    )
    tables.add(
        "industry_codes",
        {"code": "TOTAL", "label": "Total activities"},
        {"code": "C", "label": "a.a $1"},
    )
    rules = [
        (30, "industry", "b.b", "Mills"),
        (4, "industry", " activities", ""),
        (9, "industry", "a.a", "b.b"),
    ]
    rules += [(5, "country", " (old)", ""), (6, "country", "Z", "\\Z")]
    tables.add(
        "label_rules",
        *[
            dict(zip(("rule_no", "applies_to", "old_text", "new_text"), rule))
            for rule in rules
        ],
    )
    groups = zip([*INDUSTRIES[1:], "No members"], ["C", "BCD", "AP", "Z"])
    members = [
        {"industry": name, "section_letter": letter}
        for name, letters in groups
        for letter in letters
    ]
    tables.add("section_groups", *members)


def _make_release_csv(mess: _MessyDataGenerator, kind: str) -> str:
    width = 4 if kind.startswith("per_") else 2
    notes = 'A "draft" had\r\n"Q2 2020","1","2","3"\nQ3 2020,1,2,3\n' * mess.choice(
        [1, 300]
    )
    preamble = [
        [mess.choice(["Q1 2020, revised", " Title ", ""]), ""],
        ["", ""],
        ["Notes", mess.choice([notes, ""])],
    ]
    preamble += [
        ["Unit", mess.choice(["Index 12, 20225", "Index"])],
        ["Notes", "Second"],
        ["Date", "", "b", "c,d"],
    ]
    records = [
        [
            mess.quarter_text(period),
            *[
                mess.number_text()
                for _ in range(width + mess.choice([0] * 20 + [-2, 2]))
            ],
        ]
        for period in mess.periods([1999, 2005, 2007, 2013, 2018, 2021])
    ]
    sampled_preamble = [record for record in preamble if mess.random() < 0.85]
    return mess.dressed(
        [*sampled_preamble, *records, ["Source", "Made up"]], quoting=csv.QUOTE_ALL
    )


def _make_labelled_csv(mess: _MessyDataGenerator, dataset: str) -> str:
    header = [
        "REF_AREA",
        "Reference area",
        "TIME_PERIOD",
        "OBS_VALUE",
        "OBS_STATUS",
        "Obs_Value",
        "reference area",
    ]
    header = mess.sample(header, mess.choice([7, 7, 6]))
    records = [header]
    for _ in range(30):
        year_text = mess.choice(["2018", "2019", " 2020 ", "2021", "21", "2020-S1", ""])
        record = {
            "REF_AREA": mess.choice(["UK", "DE", ""]),
            "Reference area": mess.choice(
                [*COUNTRIES, "Kingdom, United", "Canada", ""]
            ),
            "TIME_PERIOD": (
                mess.quarter_text(mess.choice([8101, 8102]))
                if dataset == "gdp_growth"
                else year_text
            ),
            "OBS_VALUE": mess.choice([mess.number_text(-1, 1)] * 3 + ["-0.04", "0.25"]),
            "OBS_STATUS": mess.choice(["A", "P", ""]),
        }
        records.append(
            [record.get(name, "other") for name in header][
                : mess.choice([7] * 12 + [3, 0])
            ]
        )
    return mess.dressed(records)


def _make_messy_workbook(mess: _MessyDataGenerator, kind: str) -> bytes:
    def make_name_cell() -> str | None:
        rich_text_cell = RawXmlCell(
            ' t="inlineStr"><is><r><t>R&amp;</t></r><r><t>D </t></r></is></c>'
        )
        return mess.choice([*COUNTRIES[:7], None, rich_text_cell])

    notes = {"Notes & terms": {1: ["Made up"]}}
    if kind == "divisions":
        headers = ["A to T (all) ", "A to T again", "A", "B ", "C", "D", "D", None]
        headers += ["Part of C", " Part of C", "Part of P"]
        headers = mess.sample(headers, 9)
        rows = [
            [mess.quarter_text(period), *[mess.cell() for _ in headers]]
            for period in mess.periods([2018, 2021])
        ]
        sheet = {
            mess.choice([5] * 8 + [4]): ["SIC 2007 section", *headers],
            7: ["2020 Q1", 1, 2],
        }
        sheet.update(enumerate(rows, 8))
        return workbook({**notes, mess.choice(["Table_23"] * 5 + ["Table 23"]): sheet})
    if kind == "sectors":
        periods = [1996 * 4 + 3, *mess.periods([2018, 2021])]
        measures = [
            "Real value-added output",
            "Output per worker",
            "Labor productivity",
            "Hours worked",
            None,
        ]
        rows = [
            ["Sector", "Basis", "Measure", "Units", *map(mess.quarter_text, periods)]
        ]
        for measure in mess.choices(measures, k=mess.choice([2, 8])):
            sector = mess.choice(["Business sector"] * 4 + ["Farms"])
            units = mess.choice(["Index (2017=100)"] * 4 + ["%"])
            rows.append([sector, None, measure, units, *[mess.cell() for _ in periods]])
        sheet = dict(enumerate(rows, mess.choice([3, 4])))
        return workbook(
            {**notes, mess.choice(["Quarterly"] * 5 + ["quarterly"]): sheet}
        )
    if kind == "gdp":
        header = mess.choice(
            [["Quarter", "GDP"], ["Quarter", "gdp", "GDP"], ["Quarter", "GDP "]]
        )
        rows = [
            header,
            *[
                [mess.choice([None, mess.quarter_text(8100)]), mess.cell(), mess.cell()]
                for _ in range(15)
            ],
        ]
    else:
        rows = [
            [
                make_name_cell(),
                mess.cell(-0.004, 0.004),
                mess.cell(0, 3),
                mess.cell(-1, 1),
            ]
            for _ in range(30)
        ]
    return workbook({"Chart data": dict(enumerate(rows, 1)), **notes})


def _files(
    mess: _MessyDataGenerator,
    kinds: list[str],
    make_content,
    malformed: list,
    count: int,
) -> list[dict]:
    files = []
    for file_id in mess.sample(range(1, 1000), count):
        kind = mess.choice(kinds)
        released_on = mess.choice(PUBLICATION_DATES)
        content = (
            mess.choice(malformed) if mess.random() < 0.15 else make_content(mess, kind)
        )
        file = make_file_row(
            file_id,
            kind,
            content,
            mess.choice([*COUNTRIES[:5], "Newland"]),
            released_on,
        )
        if files and mess.random() < 0.12:
            file = {**mess.choice(files), "file_id": file_id}
        files.append(
            {
                **file,
                "landed_at": datetime.fromisoformat(mess.choice(PUBLICATION_DATES)),
            }
        )
    return files


def _add_industry_levels(mess: _MessyDataGenerator, tables: InputTables) -> None:
    rows = []
    for country in COUNTRIES[:7]:
        for industry in [*INDUSTRIES, INDUSTRIES[1]]:
            dimensions = {
                "country": country,
                "industry": industry,
                "section_letter": mess.choice("ABCCZc"),
            }
            count = mess.randrange(6, 40)
            observations = zip(*(mess.levels(count) for _ in range(3)))
            for period, values in enumerate(
                observations, start=mess.randrange(2014 * 4, 2020 * 4)
            ):
                if ABSENT not in values:
                    measures = dict(zip(("hours", "nominal_gva", "real_gva"), values))
                    rows.append({"quarter": period / 4, **dimensions, **measures})
    tables.add("industry_levels", *mess.with_repeats(rows, "hours"))


def _add_unadjusted_series(mess: _MessyDataGenerator, tables: InputTables) -> None:
    """Add unadjusted series long enough to estimate seasonality, with revisions and withdrawn values."""
    for table, make_row in (("coded_gva", gva), ("coded_productivity", productivity)):
        rows = [
            make_row(
                label(period),
                value,
                mess.choice(PUBLICATION_DATES),
                geo=geo,
                s_adj="NSA",
            )
            for geo in ("UK", "DE", "de ")
            for period, value in enumerate(
                mess.levels(mess.choice([7, 40, 40])), start=2014 * 4
            )
            if value is not ABSENT
        ]
        tables.add(table, *mess.with_repeats(rows, "obs_value"))


def _add_typed_areas(mess: _MessyDataGenerator, tables: InputTables) -> None:
    names = [None, " ", "?"]
    for _ in range(300):
        chars = list(
            mess.choice(
                [*COUNTRIES, "United Kingdom", "Germany (until 1990 former territory)"]
            )
        )
        for i in (mess.randrange(len(chars) + 1) for _ in range(mess.randrange(4))):
            chars[i : i + 2] = mess.choice(
                [chars[i : i + 2][::-1], chars[i : i + 1], ["x", *chars[i : i + 2]]]
            )
        names.append(
            mess.choice(["{}", "{}", "The {}", "{} (estimate)", " {}*"]).format(
                "".join(chars)
            )
        )
    tables.add(
        "typed_areas",
        *[
            {"record_id": record_id, "area": name}
            for record_id, name in enumerate(names)
        ],
    )


def populate_tables(tables: InputTables, seed: int) -> InputTables:
    mess = _MessyDataGenerator(seed)
    _add_panels(mess, tables)
    _add_selections(mess, tables)
    _add_feeds(mess, tables)
    _add_code_lists(tables)
    kinds = ["per_hour", "per_hour", "per_worker", "methods_hour", "methods_worker"]
    releases = _files(mess, kinds, _make_release_csv, MALFORMED_CONTENTS, 75)
    for part in range(3):
        tables.add("release_files", *releases[part::3])
    tables.add(
        "labelled_files",
        *_files(
            mess,
            ["annual_productivity", "gdp_growth"],
            _make_labelled_csv,
            MALFORMED_CONTENTS,
            16,
        ),
    )
    malformed = [
        None,
        b"",
        b"<html></html>",
        _make_messy_workbook(mess, "gdp")[:-40],
        workbook({"S": {}}, {"xl/workbook.xml": "<a"}),
    ]
    kinds = ["divisions", "sectors", "contributions", "breakdown", "gdp"]
    tables.add(
        "workbook_files", *_files(mess, kinds, _make_messy_workbook, malformed, 60)
    )
    _add_industry_levels(mess, tables)
    _add_unadjusted_series(mess, tables)
    _add_typed_areas(mess, tables)
    # Add valid files: with some seeds, no latest file is readable and covers the base year or the anchor quarter.
    tables.add(
        "release_files",
        make_file_row(
            1000,
            "per_hour",
            make_productivity_release("2007 Q1", [80, 90]),
            "Soundland",
        ),
    )
    valid_workbook = workbook(
        {"Table_23": {5: ["SIC 2007 section", "A to T", "C"], 8: ["2020 Q1", 80, 90]}}
    )
    return tables.add(
        "workbook_files", make_file_row(1000, "divisions", valid_workbook, "Soundland")
    )
