"""Ingestion of landed files and quarantining of invalid input. The corrupt files used here are synthetic."""

from datetime import datetime
from pathlib import Path

import pytest

from indexpanel.plans import (
    build,
    feed_checks,
    file_checks,
    harmonise,
    ingest,
    rebasing,
    releases,
    report,
    reshaping,
    table_checks,
)
from indexpanel.sources.feeds import GVA_FEED
from indexpanel.sources.store import JobOutput
from indexpanel.sources.tables import load
from indexpanel.sources.xlsx import Workbook
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import (
    ABSENT,
    SPREADSHEET_NS,
    RawXmlCell,
    gva,
    make_file_row,
    make_productivity_release,
    release,
    series,
    workbook,
)


@pytest.fixture
def quarantined(spark, out_dir):
    return lambda name, *columns: sorted(
        collect_rows(JobOutput(spark, out_dir).quarantined(name), *columns)
    )


def test_release_notes_are_not_parsed_as_data(spark, tables, out_dir, quarantined):
    content = release(
        ["Q1 2020", "1.5", ".."],
        ["Q2 2020 [r]", "2"],
        notes='It read\n"Q3 2020","9"\nQ4 2020,9',
    )
    files = [content, None, "", "<html>Not ready</html>", release()]
    tables.add(
        "release_files",
        *[
            make_file_row(file_id, "per_hour", text)
            for file_id, text in enumerate(files)
        ],
    )
    expected = [
        (0, 1, 2, "Output", "2020 Q1", 1.5),
        (0, 1, 3, "Labour", "2020 Q1", None),
    ]
    assert_same_rows(ingest.scan_release_csv(spark, tables.path, out_dir), expected)
    reasons = {1: "empty", 2: "empty", 3: "unreadable", 4: "unreadable"}
    assert quarantined("releases", "file_id", "reason") == list(reasons.items())


def test_release_headline_and_growth_match_hand_calculated_values(spark, tables):
    values = [130.3, 127.0, 137.9, 131.2, *[ABSENT] * 17, 132.8, 133.7, ".."]
    tables.add(
        "release_files",
        make_file_row(1, "per_hour", make_productivity_release("2020 Q1", values)),
    )
    headline = releases.release_headline(spark, tables.path, base_year=2020).drop(
        "file_id", "country", "kind"
    )
    assert_same_rows(headline, [("2025 Q3", 133.7, 131.6, 101.595745)], tolerance=1e-8)
    latest_growth = (
        releases.growth_wide(spark, tables.path)
        .filter("quarter = '2025 Q3'")
        .select("measure", "growth_pct")
    )
    assert_same_rows(
        latest_growth, [("output", 0.68), ("labour", 0.0), ("productivity", 0.68)]
    )


def test_invalid_latest_release_does_not_fall_back_to_older_release(
    spark, tables, out_dir, quarantined
):
    valid_content = make_productivity_release("2020 Q1", [50, 150])
    tables.add(
        "release_files",
        make_file_row(9, "per_hour", valid_content),
        make_file_row(8, "per_worker", valid_content),
    )
    assert harmonise.harmonise_releases(spark, tables.path, out_dir).count() == 4
    tables.add("release_files", make_file_row(1, "per_hour", "", released="2025-04-01"))
    assert harmonise.harmonise_releases(spark, tables.path, out_dir).count() == 0
    assert quarantined("releases", "file_id", "reason") == [(1, "empty")]


def test_files_and_series_missing_anchor_quarter_are_quarantined(
    spark, tables, out_dir, quarantined
):
    tables.add(
        "release_files",
        make_file_row(
            1, "per_hour", make_productivity_release("2006 Q4", [1, ABSENT, 3])
        ),
    )
    tables.add(
        "quarterly_panel",
        *series("Late", "2007 Q2", [1.0]),
        *series("Null", "2007 Q1", [None]),
    )
    assert report.anchored_index(spark, tables.path, out_dir).count() == 0
    assert collect_rows(
        rebasing.rebase_to_period(spark, tables.path, out_dir), "country", "value"
    ) == [("Null", None)]
    assert quarantined("releases", "file_id", "reason") == [(1, "missing_anchor")]
    assert quarantined("series", "country", "reason") == [("Late", "missing_anchor")]


def test_splice_chain_links_releases_through_previously_spliced_quarters(spark, tables):
    vintages = [
        ("2000 Q1", [1, 2]),
        ("1990 Q1", [7]),
        ("2000 Q2", [10, 20]),
        ("2000 Q3", [100, 110]),
        ("2000 Q1", [0]),
    ]
    files = [
        make_file_row(
            i, "per_hour", make_productivity_release(*vintage), released=f"202{i}-01-01"
        )
        for i, vintage in enumerate(vintages)
    ]
    spliced = collect_rows(
        releases.splice_releases(spark, tables.add("release_files", *files).path)
    )
    assert sorted(
        (quarter, value, release_date.year)
        for _, quarter, value, release_date in spliced
    ) == [
        ("2000 Q1", 25, 2020),
        ("2000 Q2", 50, 2022),
        ("2000 Q3", 100, 2023),
        ("2000 Q4", 110, 2023),
    ]


def test_each_labelled_file_is_parsed_with_its_own_header(
    spark, tables, out_dir, quarantined
):
    files = [
        'Reference area,TIME_PERIOD,OBS_VALUE\n"A, ""B""",2020,1\n\nC,2020,2\nC,2020,2\n',
        "obs_value,OBS_VALUE,TIME_PERIOD,Reference area\r\n9,3,2021,C",
        "reference area,TIME_PERIOD,OBS_VALUE\nC,2022,4",
    ]
    tables.add(
        "labelled_files",
        *[
            make_file_row(file_id, "annual_productivity", text)
            for file_id, text in enumerate(files)
        ],
    )
    expected = [
        (2020, 'A, "B"', 1.0),
        (2021, 'A, "B"', None),
        (2020, "C", None),
        (2021, "C", 3.0),
    ]
    assert_same_rows(
        build.build_annual_panel(spark, tables.path, out_dir).drop("variable"), expected
    )
    assert quarantined("labelled_files", "file_id", "reason") == [
        (2, "missing_column: Reference area")
    ]
    assert quarantined("annual_figures") == [(0, "C", 2020, 2, "repeated_key")]


def test_all_cell_types_are_decoded(spark, tables, out_dir, quarantined):
    cells = [
        " <shared> ",
        RawXmlCell(
            ' t="inlineStr"><is><r><t>R&amp;</t></r><r><t>D</t></r><rPh><t>reading aid</t></rPh></is></c>'
        ),
        RawXmlCell("><f>1+1</f><v>2.0</v></c>"),
        RawXmlCell(' t="e"><v>#N/A</v></c>'),
        RawXmlCell("><f>A1</f></c>"),
        "",
        *[None] * 21,
        "1e-05",
    ]
    content = workbook({"First & best": {7: cells}, "Blank": {}, "Last": {1: [5]}})
    malformed_workbook = workbook(
        {"Good": {1: [1]}, "Torn": {}}, {"xl/worksheets/sheet1.xml": "<worksheet"}
    )
    files = [content, content[:-30], b"", malformed_workbook]
    tables.add(
        "workbook_files",
        *[make_file_row(file_id, "gdp", file) for file_id, file in enumerate(files)],
    )
    text_by_column = {1: " <shared> ", 2: "R&D", 3: "2.0", 4: "#N/A", 28: "1e-05"}
    expected = [(0, 1, "First & best", 7, *cell) for cell in text_by_column.items()] + [
        (0, 3, "Last", 1, 1, "5")
    ]
    assert_same_rows(ingest.scan_workbooks(spark, tables.path, out_dir), expected)
    assert quarantined("workbooks", "file_id", "reason") == [
        (1, "unreadable"),
        (2, "empty"),
        (3, "unreadable"),
    ]


def test_corrupt_workbook_bytes_do_not_fail_job(spark, tables, out_dir, quarantined):
    valid_file = workbook({"S": {1: ["text", 2.5]}})
    corrupt_files = [
        valid_file[:offset] + bytes([byte]) + valid_file[offset + 1 :]
        for offset in range(len(valid_file))
        for byte in (12, 14, 255)
    ]
    files = [valid_file, workbook({"S": {10**12: [1]}}), *corrupt_files]
    tables.add(
        "workbook_files",
        *[make_file_row(file_id, "gdp", file) for file_id, file in enumerate(files)],
    )
    assert (
        ingest.scan_workbooks(spark, tables.path, out_dir).filter("file_id = 0").count()
        == 2
    )
    assert quarantined("workbooks", "file_id", "reason")[0] == (1, "unreadable")


def test_workbook_spanning_multiple_batches_is_ingested_atomically(
    spark, tables, out_dir, quarantined
):
    long_sheet = {row_no: [row_no] for row_no in range(1, 12_001)}
    files = [
        workbook({"S": long_sheet}),
        workbook({"S": {**long_sheet, 10**12: [1]}}),
        workbook({"S": {1: [1]}}),
    ]
    tables.add(
        "workbook_files",
        *[make_file_row(file_id, "gdp", file) for file_id, file in enumerate(files)],
    )
    actual = collect_rows(
        ingest.scan_workbooks(spark, tables.path, out_dir),
        "file_id",
        "row_no",
        "cell_text",
    )
    assert sorted(actual) == [
        *((0, row_no, str(row_no)) for row_no in long_sheet),
        (2, 1, "1"),
    ]
    assert quarantined("workbooks", "file_id", "reason") == [(1, "unreadable")]


def test_cells_without_reference_default_to_next_position():
    rows = '<row><c><v>1</v></c><c r="C1"><v>2</v></c><c><v>3</v></c></row><row><c><v>4</v></c></row>'
    sheet = (
        f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows}</sheetData></worksheet>'
    )
    book = Workbook(workbook({"S": {}}, {"xl/worksheets/sheet1.xml": sheet}))
    assert list(book.rows("S")) == [(1, ["1", None, "2", "3"]), (2, ["4"])]


def test_composite_index_does_not_double_count_subtotals(
    spark, tables, out_dir, quarantined
):
    groups = [("Farms", "A"), ("Mills", "C"), ("Works", "C"), ("Works", "P")]
    tables.add(
        "section_groups",
        *[{"industry": name, "section_letter": letter} for name, letter in groups],
    )
    sheet = {
        5: ["SIC 2007 section", "A to T", "A", "C ", "Part of C", "Part of C", "P"],
        8: ["2022 Q1", 500, 1, 999, 10, 20, 4],
        9: ["2022 Q2", 500, "..", 999, "..", 10, 4],
    }
    files = [
        make_file_row(1, "divisions", workbook({"Table_23": sheet})),
        make_file_row(2, "divisions", workbook({"T": sheet}), "B"),
    ]
    composites = harmonise.composite_index(
        spark, tables.add("workbook_files", *files).path
    )
    assert_same_rows(
        composites.filter("quarter = '2022 Q2'").select(
            "industry", "member_count", "summed", "value"
        ),
        [
            ("Farms", 0, None, None),
            ("Mills", 1, 10.0, 50.0),
            ("Works", 2, 14.0, 1400 / 24),
        ],
    )
    harmonise.harmonise_divisions(spark, tables.path, out_dir)
    assert quarantined("divisions", "file_id", "reason") == [(2, "missing_sheet")]


def test_latest_files_omitted_from_report_are_quarantined(
    spark, tables, out_dir, quarantined
):
    sheets = [
        {1: ["Quarter", header], 2: ["2025 Q1", 0.5]} for header in ("GDP", "Growth")
    ]
    files = [*(workbook({"S": sheet}) for sheet in [*sheets, {}]), b"<html>"]
    tables.add(
        "workbook_files",
        *[
            make_file_row(file_id, "gdp", file, f"Land {file_id}")
            for file_id, file in enumerate(files)
        ],
    )
    tables.add("release_files", make_file_row(1, "methods_hour", ""))
    assert collect_rows(report.release_report(spark, tables.path, out_dir)) == [
        ("gdp", "Land 0", "GDP", "2025 Q1", 0.5)
    ]
    assert quarantined("workbooks", "file_id", "reason") == [
        (1, "no_data"),
        (2, "no_data"),
        (3, "unreadable"),
    ]
    assert quarantined("methods_hour", "file_id", "reason") == [(1, "empty")]
    assert len(list(Path(out_dir).glob("charts/*/*/_SUCCESS"))) == 7


def test_feed_rows_are_accepted_or_quarantined(spark, tables, out_dir, quarantined):
    rows = [
        gva("2020-Q1", 1.0),
        gva("2020-Q1", 1.0),
        gva("2020-Q2", 2.0),
        gva("Q2 2020", 3.0),
        gva("2020-Q2", None),
    ]
    tables.add(
        "coded_gva",
        *rows,
        gva("2020-Q5", 4.0),
        gva("1996-Q4", 5.0),
        gva("bad", 6.0, unit="PCH"),
    )
    counts = {
        "ok": 2,
        "conflict": 2,
        "no_value": 1,
        "bad_period": 1,
        "out_of_range": 1,
        "other_series": 1,
    }
    assert (
        dict(
            collect_rows(
                feed_checks.validate_feed_rows(spark, tables.path, out_dir),
                "status",
                "row_count",
            )
        )
        == counts
    )
    accepted = (
        JobOutput(spark, out_dir).table("checked_rows").read().filter("status = 'ok'")
    )
    assert collect_rows(accepted, "obs_value") == [(1,), (1,)]
    assert quarantined("coded_gva", "obs_value", "status") == [
        (2, "conflict"),
        (3, "conflict"),
        (4, "bad_period"),
    ]
    harmonise.harmonise_coded_gva(spark, tables.path, out_dir)
    assert quarantined("coded_gva", "obs_value", "reason") == [(4, "bad_period")]


def test_code_with_conflicting_labels_fails_job(spark, tables):
    tables.add("coded_gva", gva("2020-Q1", 1.0)).add(
        "area_codes", *[{"code": "AA", "label": "Aland"}] * 2
    )
    assert collect_rows(harmonise.harmonise_coded_gva(spark, tables.path)) == [
        ("2020 Q1", "Aland", "C", "GVA", 1)
    ]
    tables.add("area_codes", {"code": "AA", "label": "Bland"})
    with pytest.raises(Exception, match="several labels for AA"):
        harmonise.harmonise_coded_gva(spark, tables.path).collect()


def test_all_rows_with_duplicate_quarter_are_quarantined(
    spark, tables, out_dir, quarantined
):
    tables.add(
        "quarterly_panel",
        *series("A", "2020 Q1", [1.0, 2.0]),
        *series("A", "2020 Q2", [2.0]),
    )
    wide = reshaping.quarters_to_wide(spark, tables.path, out_dir)
    assert collect_rows(wide, "q1", "q2", "q3", "repeated_cells") == [
        (1, None, None, 1)
    ]
    assert (
        quarantined("panel_rows", "quarter", "reason")
        == [(2020.25, "repeated_key")] * 2
    )


def test_download_with_swapped_columns_is_rejected(spark, tmp_path):
    header = "fetch_id,fetched_at,last_update,unit,s_adj,geo,nace_r2,time_period,obs_value,obs_flag"
    record = (
        "1,2024-01-01T00:00:00.000001,2024-01-01T00:00:00,CLV_I20,SCA,DE,C,2020-Q1,1.5,"
    )
    (tmp_path / "good.csv").write_text(f"{header}\r\n{record}\r\n")
    actual = collect_rows(
        GVA_FEED.read_csv(spark, str(tmp_path)), "fetched_at", "geo", "obs_flag"
    )
    assert actual == [(datetime(2024, 1, 1, microsecond=1), "DE", None)]
    (tmp_path / "swapped.csv").write_text(
        f"{header.replace('geo,nace_r2', 'nace_r2,geo')}\n{record}\n"
    )
    with pytest.raises(Exception, match="swapped.csv"):
        GVA_FEED.read_csv(spark, str(tmp_path)).select("obs_value").collect()


def test_input_table_constraint_violations_are_reported(spark, tables):
    tables.add(
        "release_files",
        make_file_row(1, "per_hour", None),
        make_file_row(1, "per_hour", None, country=None),
    )
    violations = table_checks.validate_input_tables(spark, tables.path).filter(
        "status <> 'ok'"
    )
    expected = [
        ("file_id", "not_unique"),
        ("country", "has_nulls"),
        ("content", "all_null"),
    ]
    assert_same_rows(violations.select("column_name", "status"), expected)


def test_table_can_be_loaded_from_csv(spark, tmp_path):
    (tmp_path / "annual_panel.csv").write_text(
        'Year,Country,Value,Variable\n2020,"A, B",,GDP\n'
    )
    assert collect_rows(load(spark, str(tmp_path), "annual_panel")) == [
        (2020, "A, B", None, "GDP")
    ]


def test_area_name_variants_are_matched_by_highest_priority_rule(spark, tables):
    codes = {
        "RU": "Ruritania",
        "SY": "Syldavia (north)",
        "BO": "Borduria",
        "IR": "Iran",
    }
    codes |= {"K1": "Kongo, East", "K2": "Kongo, West"}
    tables.add(
        "area_codes", *[{"code": code, "label": name} for code, name in codes.items()]
    )
    suggestions = {
        "BO,RURITANIA ": ("Ruritania", "same_words"),
        "BO,New Republic": ("Borduria", "same_code"),
        ",Syldavia – mainland": ("Syldavia (north)", "same_stem"),
        ",Ruritenia": ("Ruritania", "one_letter_off"),
        ",Bordurria": ("Borduria", "one_letter_off"),
        ",Írán": ("Iran", "same_words"),
        "IRN,Persia": ("Iran", "same_code"),
        "ZZ,Ruritonia": (None, None),
        ",Iraq": (None, None),
        ",Kongo": (None, None),
    }
    records = [
        f"{record},2020,1"
        for record in [*suggestions, "RU,Ruritania", ",RU", "RU,", "IRN,Iran"]
    ]
    content = "\n".join(["REF_AREA,Reference area,TIME_PERIOD,OBS_VALUE", *records])
    matches = file_checks.suggest_area_matches(
        spark,
        tables.add("labelled_files", make_file_row(1, "gdp_growth", content)).path,
    )
    expected = [
        (record.split(",")[1], 1, *suggestion)
        for record, suggestion in suggestions.items()
    ]
    assert_same_rows(matches.drop("similarity"), expected)
