"""Tests for dashboard selections, exports and partitioned output."""

import csv
import re
from itertools import product
from pathlib import Path
from unittest.mock import DEFAULT, Mock, patch

import pyarrow.parquet as pq
import pytest

from indexpanel.model import GVA
from indexpanel.operators.selections import Selection
from indexpanel.plans import charts, dashboard, panel_checks
from indexpanel.sources import filesystem
from indexpanel.sources.exports import export, read_export
from tests.support import brute_force
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.running import configured, get_physical_plan
from tests.support.tables import label, selection, series, years


def test_base_year_and_previous_quarter_can_be_outside_selected_range(spark, tables):
    tables.add(
        "quarterly_panel", *series("UK", "2019 Q1", [40.0, 50.0, 50.0, 60.0, 75.0])
    )
    overrides = {
        "range_from": 2020.0,
        "range_to": 2020.0,
        "base_year": 2019,
        "yoy_quarter": 1,
    }
    views = enumerate(["level", "QoQ", "YoY"])
    requests = [
        selection(selection_id, ["UK", "UK"], view_mode=view, **overrides)
        for selection_id, view in views
    ]
    tables.add("selections", *requests)
    assert_same_rows(
        dashboard.query_quarterly(spark, tables.path).select(
            "selection_id", "quarter", "value", "growth_pct"
        ),
        [
            (0, "2020 Q1", 150.0, None),
            (1, "2020 Q1", 150.0, 25.0),
            (2, "2020 Q1", 150.0, 87.5),
        ],
    )


@pytest.mark.parametrize(
    ("year", "expected"), [(2021, [2021, 2022]), (2023, [2022, 2023]), (2024, [2023])]
)
def test_single_year_range_expands_to_two_years(spark, tables, year, expected):
    tables.add("annual_panel", *years("UK", 2020, [1.0, 2.0, None, 4.0]))
    result_df = dashboard.query_annual(
        spark, tables.path, selection=Selection(first=year, last=year)
    )
    assert sorted(year for (year,) in collect_rows(result_df, "year")) == expected


def test_values_are_not_rebased_without_base_year(spark, tables):
    tables.add("quarterly_panel", *series("UK", "2020 Q1", [40.0]))
    result_df = dashboard.query_quarterly(
        spark, tables.path, selection=Selection(base_year=None)
    )
    assert collect_rows(result_df, "value") == [(40,)]


def test_single_selection_matches_batch_result(spark, sample_root):
    data_dir = str(sample_root / "sf0.001")
    queries = {"Quarterly": dashboard.query_quarterly, "Yearly": dashboard.query_annual}
    batch_rows = [
        row
        for query in queries.values()
        for row in collect_rows(query(spark, data_dir))
    ]
    selection_by_type = {
        (row["frequency"], row["view_mode"]): row
        for row in brute_force.read(data_dir, "selections")
    }
    assert len(selection_by_type) >= 4
    for row in selection_by_type.values():
        bounds = (row["range_from"], row["range_to"])
        first, last = (
            label(int(bound * 4)) if row["frequency"] == "Quarterly" else int(bound)
            for bound in bounds
        )
        fields = (
            "countries",
            "industries",
            "variable",
            "base_year",
            "view_mode",
            "yoy_quarter",
        )
        request = Selection(
            first=first, last=last, **{field: row[field] for field in fields}
        )
        result_df = queries[row["frequency"]](spark, data_dir, selection=request).drop(
            "selection_id"
        )
        assert_same_rows(
            result_df,
            [
                batch_row[1:]
                for batch_row in batch_rows
                if batch_row[0] == row["selection_id"]
            ],
        )


@pytest.mark.parametrize(
    "mistake", [{"countries": "UK"}, {"view_mode": "bars"}, {"view_mode": "YoY"}]
)
def test_invalid_selection_raises(mistake):
    with pytest.raises(ValueError):
        Selection(**mistake)


def test_export_writes_sorted_csv_and_overwrites_previous_export(
    spark, tables, out_dir
):
    tables.add(
        "quarterly_panel",
        *series("US", "2020 Q1", [1.0, 3.0]),
        *series("France", "2020 Q1", [5.0, None]),
    )
    tables.add("quarterly_panel", *series(' Île "A", B', "2020 Q1", [4.0, 5.0]))

    def read_exported_rows() -> list[list[str]]:
        [file] = Path(out_dir, "export").glob("**/*.csv")
        return list(csv.reader(file.read_text(encoding="utf-8").splitlines()))

    dashboard.export_default_view(spark, tables.path, out_dir)
    assert read_exported_rows() == [
        ["position", "quarter", "country", "industry", "variable", "value"],
        ["1", "2020 Q1", "France", "Total", "Output Per Hour", "100.0"],
        ["2", "2020 Q1", "US", "Total", "Output Per Hour", "50.0"],
        ["3", "2020 Q2", "US", "Total", "Output Per Hour", "150.0"],
    ]
    dashboard.export_default_view(
        spark,
        tables.path,
        out_dir,
        selection=Selection([' Île "A", B'], view_mode="QoQ"),
    )
    assert [(row[2], row[-1]) for row in read_exported_rows()] == [
        ("country", "growth_pct"),
        (' Île "A", B', "25.0"),
    ]


def test_industry_partitions_are_independently_readable(spark, tables, out_dir):
    industries = ["Total", "a/b: 5%", "A/B: 5%", "州" * 300]
    tables.add(
        "section_groups",
        *[
            {"industry": name, "section_letter": x}
            for name in industries[1:]
            for x in "AB"
        ],
    )
    tables.add(
        "quarterly_panel",
        *[
            series("UK", "2020 Q1", [1.0], name, GVA)[0]
            for name in [*industries, "Unlisted"]
        ],
    )
    dashboard.split_by_industry(spark, tables.path, out_dir)
    rerun_df = dashboard.split_by_industry(spark, tables.path, out_dir)
    assert_same_rows(rerun_df, [(name, 1, 1, 1.0) for name in industries])
    partition_dirs = Path(out_dir, "industry_slices").glob("slice=*")
    assert sorted(
        pq.read_table(path)["industry"].to_pylist() for path in partition_dirs
    ) == sorted([x] for x in industries)


@pytest.mark.parametrize(
    ("file_format", "partition_by"), [("csv", []), ("parquet", ["kind"])]
)
def test_overwrite_exposes_only_latest_export_and_preserves_unrelated_files(
    spark, tmp_path, file_format, partition_by
):
    export_dir = tmp_path / "export"
    export_dir.mkdir()
    (export_dir / "_notes.txt").write_text("mine")
    for size in (6, 2):
        df = spark.range(size, 2 * size, numPartitions=size).selectExpr(
            "string(id)", "concat('k', id % 3) AS kind"
        )
        export(df, str(export_dir), file_format, partition_by)
    assert sorted(
        collect_rows(spark.read.load(str(export_dir), file_format, header=True))
    ) == [("2", "k2"), ("3", "k0")]
    assert sorted(file.name for file in export_dir.glob("_*")) == [
        "_SUCCESS",
        "_notes.txt",
    ]
    assert (
        spark.read.load(
            str(max(tmp_path.glob("_editions/export/*"))), file_format, header=True
        ).count()
        == 6
    )


def test_failed_export_is_not_published_and_preserves_previous_export(spark, out_dir):
    failing_df = spark.range(4, numPartitions=4).selectExpr(
        "if(id < 3, id, raise_error('stopped')) AS id"
    )
    with pytest.raises(Exception, match="stopped"):
        export(failing_df, out_dir)
    with pytest.raises(FileNotFoundError):
        read_export(spark, out_dir, "csv", "id bigint")
    export(spark.range(7, 9), out_dir)
    with pytest.raises(Exception, match="stopped"):
        export(failing_df, out_dir)
    assert sorted(collect_rows(read_export(spark, out_dir, "csv", "id bigint"))) == [
        (7,),
        (8,),
    ]


@pytest.mark.parametrize("renames", [0, 1, 2, 3])
def test_export_restores_unrelated_files_after_interrupted_overwrite(
    spark, out_dir, renames
):
    export(spark.range(1), out_dir)
    unrelated_files = [Path(out_dir, name) for name in ("notes.txt", "licence.txt")]
    for file in unrelated_files:
        file.write_text(file.name)
    failing_rename = Mock(
        wraps=filesystem.rename, side_effect=[*[DEFAULT] * renames, OSError("stopped")]
    )
    with patch.object(filesystem, "rename", failing_rename), pytest.raises(
        OSError, match="stopped"
    ):
        export(spark.range(2), out_dir)

    export(spark.range(7, 9, numPartitions=1), out_dir)
    assert [file.read_text() for file in unrelated_files] == [
        file.name for file in unrelated_files
    ]
    assert [part.read_text().split() for part in Path(out_dir).glob("part-*")] == [
        ["id", "7", "8"]
    ]


def test_overwrite_filesystem_calls_are_independent_of_file_count(
    spark, tmp_path, monkeypatch
):
    def count_filesystem_calls(num_files: int) -> int:
        df = spark.range(num_files, numPartitions=num_files)
        export_dir = f"{tmp_path}/{num_files}"
        export(df, export_dir)
        monkeypatch.setattr(
            filesystem, "_resolve", resolve_spy := Mock(wraps=filesystem._resolve)
        )
        export(df, export_dir)
        return resolve_spy.call_count

    assert count_filesystem_calls(1) == count_filesystem_calls(40)


def test_split_by_industry_drops_stale_partitions_and_writes_one_file_per_small_partition(
    spark, tables, out_dir
):
    tables.add("section_groups", {"industry": "Mining", "section_letter": "B"})
    for country, industry in product("ABC", ("Total", "Mining")):
        tables.add("quarterly_panel", *series(country, "2020 Q1", [4.0], industry, GVA))

    def list_file_partitions() -> list[str]:
        files = Path(out_dir, "industry_slices").glob("slice=*/*.parquet")
        return sorted(file.parent.name.partition("_")[0] for file in files)

    dashboard.split_by_industry(spark, tables.path, out_dir)
    assert list_file_partitions() == ["slice=Mining", "slice=Total"]
    result_df = dashboard.split_by_industry(
        spark, tables.path, out_dir, selection=Selection(["A", "B"], variable=GVA)
    )
    assert collect_rows(result_df) == [
        ("Total", 2, 2, 200.0)
    ] and list_file_partitions() == ["slice=Total"]
    assert len(list(Path(out_dir, "industry_slices").glob("slice=*"))) == 1


def test_export_is_globally_sorted_across_part_files(spark, messy_dir, out_dir):
    with configured(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "30"},
    ):
        exported_df = dashboard.export_selections(spark, messy_dir, out_dir)
    assert_same_rows(
        exported_df, brute_force.compute_expected_rows("export_selections", messy_dir)
    )
    files = sorted(Path(out_dir, "selections_export").glob("*.csv"))
    sort_keys = []
    for file in files:
        with file.open(encoding="utf-8", newline="") as lines:
            sort_keys += [
                (int(row["selection_id"]), int(row["position"]))
                for row in csv.DictReader(lines)
            ]
    assert len(files) > 10 and sort_keys == sorted(sort_keys)


def test_charts_are_published_atomically_and_read_with_partition_pruning(
    spark, tables, out_dir, monkeypatch
):
    for industry in ("Total", "Mining"):
        tables.add(
            "quarterly_panel", *series("UK", "2019 Q4", [1.0, 2.0], industry, GVA)
        )
    tables.add("annual_panel", *years("UK", 2021, [None]))

    def publish(*requests: Selection) -> list[tuple]:
        lines_df = charts.publish_dashboard_charts(
            spark, tables.path, out_dir, selection=requests
        )
        return sorted(collect_rows(lines_df.drop("first_id", "country", "variable")))

    assert publish(
        Selection(["UK"], ["Total", "Mining"], GVA), Selection(["UK"], yearly=True)
    ) == [
        (1, "Mining", 2, 2019.75, 2020, 50, 100, None),
        (1, "Total", 2, 2019.75, 2020, 50, 100, None),
        (2, "Total", 1, 2021, 2021, None, None, None),
    ]
    assert publish(Selection(["UK"], ["Mining"] * 2, GVA)) == [
        (1, "Mining", 2, 2019.75, 2020, 50, 100, "2019 Q4")
    ]
    monkeypatch.setattr(charts, "_markers", Mock(side_effect=RuntimeError))
    with pytest.raises(RuntimeError):
        publish(Selection(["UK"], variable=GVA))

    assert len(list(Path(out_dir, charts.FOLDER, "points").glob("slice=*"))) == 1
    points_df, markers_df = charts.read_chart(spark, out_dir, 1, "Mining")
    assert collect_rows(points_df, "period", "decimal_year", "plotted") == [
        ("2019 Q4", 2019.75, 50),
        ("2020 Q1", 2020, 100),
    ]
    assert collect_rows(markers_df) == [(1, "Mining", "2019 Q4", 2019.75)]
    assert re.search(r"PartitionFilters: [^\]]*= Mining_", get_physical_plan(points_df))


def test_compares_and_exports_ad_hoc_selections(spark, tables, out_dir):
    tables.add(
        "quarterly_panel",
        *series("UK", "2020 Q2", [1.0, 3.0]),
        *series("US", "2020 Q1", [5.0]),
    )
    tables.add(
        "annual_panel", *years("UK", 2019, [None, 4.0]), *years("US", 2020, [8.0])
    )
    selections = [
        Selection(["UK", "US"], view_mode="QoQ"),
        Selection(["US", "UK"], yearly=True, base_year=None),
    ]
    comparison_df = dashboard.compare_selections(
        spark, tables.path, selection=selections
    )
    assert sorted(
        collect_rows(comparison_df, "side", "country", "period", "country_in")
    ) == [
        (1, "UK", "2020 Q3", "both"),
        (2, "UK", "2019", "both"),
        (2, "UK", "2020", "both"),
        (2, "US", "2020", "second"),
    ]
    decimal_years_df = dashboard.compare_selections(
        spark, tables.path, selection=selections, decimal_years=True
    )
    assert sorted(collect_rows(decimal_years_df, "period")) == [
        (2019,),
        (2020,),
        (2020,),
        (2020.5,),
    ]
    events_df = dashboard.mark_events(
        spark, tables.path, events=["2020 Q2", "2020 Q4"], selection=Selection()
    )
    assert collect_rows(events_df) == [(1, "2020 Q2", 1)]
    dashboard.export_selections(spark, tables.path, out_dir, selection=Selection())
    dashboard.export_selections(spark, tables.path, out_dir, selection=selections)
    [file] = Path(out_dir, "selections_export").glob("**/*.csv")
    assert file.read_text(encoding="utf-8").splitlines()[1:] == [
        "1,,Quarterly,1,UK,Total,Output Per Hour,2020 Q3,2020.5,150.0,200.0",
        "2,1,Yearly,1,UK,Total,GDP per hour worked,2019,2019.0,,",
        "2,1,Yearly,2,UK,Total,GDP per hour worked,2020,2020.0,4.0,",
        "2,1,Yearly,3,US,Total,GDP per hour worked,2020,2020.0,8.0,",
    ]


def test_decimal_year_output_and_country_profile_filters(spark, tables):
    tables.add(
        "quarterly_panel",
        *series("UK", "2020 Q4", [2.0, 3.0, 4.0]),
        *series("US", "2021 Q1", [5.0]),
    )
    result_df = dashboard.query_quarterly(
        spark, tables.path, selection=Selection(["UK"]), decimal_years=True
    )
    assert sorted(collect_rows(result_df, "quarter")) == [
        (2020.75,),
        (2021,),
        (2021.25,),
    ]
    profile_df = dashboard.country_profile(
        spark, tables.path, countries=["UK"], span=("2021 Q1", "2021 Q1")
    )
    assert collect_rows(profile_df) == [("UK", "2021 Q1", 150, None, None)]


def test_every_requested_series_is_exported_or_flagged_by_validation(spark, messy_dir):
    flagged_keys = set(
        collect_rows(
            panel_checks.validate_selections(spark, messy_dir),
            "selection_id",
            "country",
            "industry",
        )
    )
    exported_keys = set(
        collect_rows(
            dashboard.export_selections(spark, messy_dir),
            "selection_id",
            "country",
            "industry",
        )
    )
    assert flagged_keys | exported_keys == {
        (row["selection_id"], country, industry)
        for row in brute_force.read(messy_dir, "selections")
        for country in row["countries"]
        for industry in (
            row["industries"] if row["frequency"] == "Quarterly" else ["Total"]
        )
    }
