"""Test jobs against hand-calculated results on small synthetic datasets, independent of the jobs and their SQL."""

import math
from datetime import date, datetime

import pytest

from indexpanel.catalog import JOBS
from indexpanel.model import GVA
from tests.support.compare import assert_same_rows
from tests.support.tables import (
    ABSENT,
    to_csv_text,
    gva,
    make_file_row,
    productivity,
    make_productivity_release,
    release,
    selection,
    series,
    years,
)


@pytest.fixture
def expect(spark, tables):
    def assert_job_output(
        job_name: str, columns: str, *expected_rows: tuple, **job_params
    ) -> None:
        assert_same_rows(
            JOBS[job_name](spark, tables.path, **job_params).select(*columns.split()),
            expected_rows,
        )

    return assert_job_output


def _make_industry_level_rows(
    industry: str,
    section: str,
    quarters: list[float],
    hours: float,
    nominal_gva: float,
    real_gva: float,
) -> list[dict]:
    measures = {"hours": hours, "nominal_gva": nominal_gva, "real_gva": real_gva}
    return [
        {
            "quarter": quarter,
            "country": "A",
            "industry": industry,
            "section_letter": section,
            **measures,
        }
        for quarter in quarters
    ]


def test_mark_events_counts_non_null_series_within_range(tables, expect):
    tables.add(
        "quarterly_panel",
        *series("A", "2019 Q4", [1.0] * 6),
        *series("B", "2019 Q4", [None, *[1.0] * 5]),
    )
    tables.add(
        "selections", selection(1, ["A", "B"]), selection(2, ["A"], range_to=2020.75)
    )
    tables.add("selections", selection(3, ["A"], view_mode="QoQ"))
    expect(
        "mark_events",
        "selection_id quarter series_count",
        (1, "2019 Q4", 1),
        (1, "2021 Q1", 2),
        (2, "2019 Q4", 1),
    )


def test_validate_selections_reports_each_missing_series_reason(tables, expect):
    tables.add(
        "quarterly_panel",
        *series("A", "2020 Q1", [1.0]),
        *series("B", "2020 Q4", [None, 2.0]),
    )
    tables.add("annual_panel", *years("A", 2010, [1.0, 2.0]))
    params_by_problem = {
        "unknown_series": {"countries": ["C"], "frequency": "Yearly"},
        "empty_range": {"countries": ["A"], "range_to": 2019.0},
        "no_matching_quarter": {
            "countries": ["A"],
            "view_mode": "YoY",
            "yoy_quarter": 2,
        },
        "null_base": {"countries": ["B"]},
        "no_predecessor": {"countries": ["A"], "view_mode": "QoQ"},
        "not_rebased": {"countries": ["A"], "frequency": "Yearly"},
    }
    tables.add(
        "selections",
        selection(9, ["A"]),
        *(
            selection(i, **params)
            for i, params in enumerate(params_by_problem.values())
        ),
    )
    expect("validate_selections", "selection_id problem", *enumerate(params_by_problem))


def test_compare_eras_excludes_quarters_before_era_start_from_growth(tables, expect):
    records = [
        ("2014 Q3", 50, 50),
        ("2014 Q4", 100, 200),
        ("2015 Q1", 103, 199),
        ("2021 Q1", 1, 1),
        ("2021 Q2", 2, 2),
    ]
    tables.add("release_files", make_file_row(1, "methods_hour", release(*records)))
    expect(
        "compare_eras",
        "method quarter growth_pct",
        ("LFS", "2015 Q1", 3.0),
        ("RTI", "2015 Q1", -0.5),
    )


def test_growth_league_ranks_before_rounding(tables, expect):
    header = ["Reference area", "TIME_PERIOD", "OBS_VALUE", "OBS_STATUS"]
    records = [
        ["A", "2025-Q3", 0.344, "P"],
        ["B", "2025-Q3", 0.335, "A"],
        ["C", "2025-Q3", -0.04, "A"],
    ]
    tables.add(
        "labelled_files",
        make_file_row(1, "gdp_growth", to_csv_text([header, *records])),
    )
    expected_rows = (
        (1, "C", 0.0, "Positive"),
        (2, "B", 0.3, "Positive"),
        (3, "A*", 0.3, "Positive"),
    )
    expect("growth_league", "position label growth_pct sign", *expected_rows)


def test_release_report_extends_anchored_chart_to_league_quarter(spark, tables):
    tables.add(
        "release_files",
        make_file_row(1, "per_hour", make_productivity_release("2007 Q1", [80] * 80)),
    )
    report_df = JOBS["release_report"](spark, tables.path, league_quarter="2025 Q4")
    assert (
        report_df.filter("chart = 'anchored'").selectExpr("max(quarter)").first()[0]
        == "2025 Q4"
    )


def test_dip_recovery_uses_earliest_minimum_as_trough(tables, expect):
    tables.add(
        "quarterly_panel", *series("A", "2019 Q4", [50.0, 51.0, 40.0, 40.0, 49.0, 50.0])
    )
    columns = "trough_quarter trough_index recovery_quarter quarters_to_recover"
    expect("dip_recovery", columns, ("2020 Q2", 80.0, "2021 Q1", 5))


def test_quarterly_league_computes_rank_changes(tables, expect):
    tables.add(
        "quarterly_panel",
        *series("A", "2020 Q1", [1.0, 2.0, 2.0]),
        *series("B", "2020 Q1", [1.0, 1.0, 3.0]),
    )
    expected_rows = (
        ("2020 Q2", "A", 1, None),
        ("2020 Q2", "B", 2, None),
        ("2020 Q3", "A", 2, -1),
        ("2020 Q3", "B", 1, 1),
    )
    expect("quarterly_league", "quarter country position places_gained", *expected_rows)


def test_release_revisions_rebases_releases_to_common_base(tables, expect):
    tables.add(
        "release_files",
        make_file_row(1, "per_hour", make_productivity_release("2020 Q4", [10, 11])),
    )
    revised_content = make_productivity_release("2020 Q4", [20, 33, 40])
    tables.add(
        "release_files",
        make_file_row(2, "per_hour", revised_content, released="2025-04-01"),
    )
    expected_rows = ("2020 Q4", 100.0, 100.0, 1.0), ("2021 Q1", 165.0, 110.0, 1.5)
    expect(
        "release_revisions",
        "quarter value previous_value revision_ratio",
        *expected_rows,
    )


def test_release_timeliness_uses_first_release_when_correction_lands_earlier(
    tables, expect
):
    content = make_productivity_release("2024 Q4", [1])
    first_release = make_file_row(
        1, "per_hour", content, released="2025-02-01", landed_at=datetime(2025, 5, 2)
    )
    correction = make_file_row(
        2, "per_hour", content, released="2025-03-01", landed_at=datetime(2025, 3, 2)
    )
    tables.add("release_files", first_release, correction)
    expect(
        "release_timeliness",
        "quarters max_days_to_publish max_days_to_land",
        (1, 32, 90),
    )


def test_doubled_output_and_halved_labour_contribute_equally(tables, expect):
    tables.add(
        "release_files",
        make_file_row(
            1,
            "per_hour",
            release(("2020 Q1", 100, 100, 100), ("2021 Q1", 200, 50, 400)),
        ),
    )
    contribution_pts = 100 * math.log(2)
    expect(
        "decompose_growth",
        "productivity_pts output_pts labour_pts residual_pts",
        (2 * contribution_pts, contribution_pts, contribution_pts, 0.0),
    )


def test_unchanged_version_counts_as_restatement_without_new_validity_interval(
    tables, expect
):
    versions = {"2024-01-01": 100.0, "2024-02-01": 100.0, "2024-03-01": 90.0}
    tables.add(
        "coded_gva",
        *(
            gva("2023-Q3", value, version_date)
            for version_date, value in versions.items()
        ),
    )
    january = datetime(2024, 1, 1)
    march = datetime(2024, 3, 1)
    expect(
        "feed_version_history",
        "value valid_from valid_to",
        (100.0, january, march),
        (90.0, march, None),
    )
    expect(
        "revision_profile",
        "age restatements revised mean_revision mean_abs_revision",
        (2, 2, 1, -5.0, 5.0),
    )


def test_feed_as_of_excludes_versions_not_yet_fetched(tables, expect):
    late_arriving_row = productivity(
        "2020-Q1", 2.0, "2024-02-01", fetched_at=datetime(2024, 6, 1)
    )
    tables.add(
        "coded_productivity",
        productivity("2020-Q1", 1.0, "2024-01-01"),
        late_arriving_row,
    )
    expected_rows = (date(2024, 6, 1), 1.0), (date(2024, 6, 2), 2.0)
    expect(
        "feed_as_of",
        "as_of value",
        *expected_rows,
        dates=["2024-01-01", "2024-06-01", "2024-06-02"],
    )


def test_find_decimal_slips_flags_spikes_but_not_level_shifts(tables, expect):
    tables.add(
        "quarterly_panel", *series("A", "2020 Q1", [99.0, 1010.0, 102.0, 10.2, 10.3])
    )
    expect(
        "find_decimal_slips", "quarter corrected_value places", ("2020 Q2", 101.0, 1)
    )


def test_annualise_panel_excludes_incomplete_years(tables, expect):
    tables.add(
        "quarterly_panel",
        *series("A", "2020 Q1", [1.0, 2.0, 3.0, 2.0, 3.0, 3.0, 3.0, 3.0, 9.0]),
    )
    expect(
        "annualise_panel", "year value growth_pct", (2020, 2.0, None), (2021, 3.0, 50.0)
    )


def test_growth_diffusion_gives_unchanged_industries_half_weight(tables, expect):
    for industry, value in {
        "Total": 9.0,
        "a": 3.0,
        "b": 3.0,
        "c": 2.0,
        "d": 1.0,
    }.items():
        tables.add(
            "quarterly_panel", *series("A", "2020 Q1", [2.0, value], industry, GVA)
        )
    expect(
        "growth_diffusion", "industries rising falling diffusion_index", (4, 2, 1, 62.5)
    )


def test_shift_share_decomposes_growth_when_hours_move_to_higher_value_growing_industry(
    tables, expect
):
    tables.add(
        "industry_levels",
        *_make_industry_level_rows("a", "A", [2020], 10, 75, 5),
        *_make_industry_level_rows("a", "A", [2021], 15, 1, 9),
    )
    tables.add(
        "industry_levels",
        *_make_industry_level_rows("b", "B", [2020], 10, 25, 80),
        *_make_industry_level_rows("b", "B", [2021], 5, 1, 40),
    )
    tables.add(
        "industry_levels", *_make_industry_level_rows("new", "C", [2021], 99, 99, 99)
    )
    columns = "industry_count within_pct between_pct interaction_pct growth_pct"
    expect("shift_share", columns, (2, 15.0, 25.0, 7.5, 47.5))


def test_chain_linking_uses_previous_year_weights_and_stops_at_gap(tables, expect):
    def get_quarters(year: int) -> list[float]:
        return [year + offset / 4 for offset in range(4)]

    tables.add("section_groups", {"industry": "Farms", "section_letter": "A"})
    tables.add(
        "industry_levels",
        *_make_industry_level_rows(
            "a",
            "A",
            [*get_quarters(2015), 2016, *get_quarters(2019), *get_quarters(2020)],
            1,
            30,
            7,
        ),
    )
    tables.add(
        "industry_levels", *_make_industry_level_rows("a", "A", [2021], 2, 1, 14)
    )
    tables.add(
        "industry_levels",
        *_make_industry_level_rows("b", "B", [*get_quarters(2020), 2021], 3, 10, 9),
    )
    expected_rows = [
        (industry, f"2020 Q{n}", 1, 100.0, 100.0, 100.0)
        for industry in ("Total", "Farms")
        for n in (1, 2, 3, 4)
    ]
    expected_rows += [
        ("Total", "2021 Q1", 2, 175.0, 125.0, 140.0),
        ("Farms", "2021 Q1", 1, 200.0, 200.0, 100.0),
    ]
    expect(
        "build_weighted_composites",
        "industry quarter member_count gva_index hours_index oph_index",
        *expected_rows,
    )


def test_benchmark_to_annual_smooths_step_between_years(tables, expect):
    tables.add("quarterly_panel", *series("A", "2019 Q4", [*[1.0] * 9, ABSENT, 1.0]))
    tables.add("quarterly_panel", *series("B", "2020 Q1", [1.0] * 3))
    tables.add(
        "annual_panel", *years("A", 2020, [12.5, 23.5]), *years("B", 2020, [5.0])
    )
    expected_ratios = (10.0, 10.0, 11.0, 13.0, 16.0, 20.0, 23.0, 25.0, 26.0, 26.0)
    expect(
        "benchmark_to_annual",
        "ratio in_benchmark_year",
        *zip(expected_ratios, [False, *[True] * 8, False]),
    )


def test_find_growth_breaks_detects_slowdown_and_ignores_single_shock(tables, expect):
    slowdown_values = [100 * 1.02 ** min(i, 14) for i in range(31)]
    tables.add(
        "quarterly_panel",
        *series("A", "2000 Q1", slowdown_values),
        *series("Short", "2000 Q1", slowdown_values[:12]),
    )
    tables.add("quarterly_panel", *series("B", "2000 Q1", [100.0] * 13 + [900.0] * 13))
    expect(
        "find_growth_breaks",
        "country segment_no from_quarter to_quarter points mean_growth_pct",
        ("A", 1, "2000 Q2", "2003 Q3", 14, 2.0),
        ("A", 2, "2003 Q4", "2007 Q3", 16, 0.0),
        ("B", 1, "2000 Q2", "2006 Q2", 25, 0.2),
    )


def test_seasonally_adjust_removes_seasonality_and_leaves_short_series_unadjusted(
    tables, expect
):
    values = dict(
        zip(
            [f"{year} Q{n}" for year in (2020, 2021) for n in (1, 2, 3, 4)],
            [80.0, 120.0, 90.0, 110.0] * 2,
        )
    )
    tables.add(
        "coded_gva",
        *[gva(quarter, value, s_adj="NSA") for quarter, value in values.items()],
        gva("2020 Q1", 99.0),
    )
    tables.add(
        "coded_gva",
        gva("2020 Q2", 7.0, "2023-01-01", s_adj="NSA"),
        gva("2020 Q1", 5.0, s_adj="NSA", geo="BB"),
    )
    adjusted_rows = [
        ("AA", quarter, value / 100, 100.0, 99.0 if quarter == "2020 Q1" else None)
        for quarter, value in values.items()
    ]
    expect(
        "seasonally_adjust",
        "geo quarter factor adjusted published",
        *adjusted_rows,
        ("BB", "2020 Q1", None, None, None),
    )


def test_link_typed_areas_fuzzy_matches_only_unambiguous_names(tables, expect):
    code_by_label = {
        "UK": "UK",
        "United Kingdom": "UK",
        "MA": "Malda",
        "MO": "Molda",
        "ML": "Molda, Lower",
    }
    expected_matches = {
        "u.k.": ("linked", "UK", 0),
        "The Untied Kingdom (estimate)": ("linked", "UK", 1),
        "nited Kingdon": ("linked", "UK", 2),
        "MOLDÁ, lower": ("linked", "Molda, Lower", 0),
        "Molda, Free State of": ("linked", "Molda", 0),
        "Mulda": ("ambiguous", None, 1),
        "US": ("unknown", None, None),
        None: ("blank", None, None),
    }
    tables.add(
        "area_codes",
        *[{"code": code, "label": label} for code, label in code_by_label.items()],
    )
    tables.add(
        "typed_areas",
        *[
            {"record_id": record_id, "area": area}
            for record_id, area in enumerate(expected_matches)
        ],
    )
    expect(
        "link_typed_areas",
        "area status country edits",
        *[(area, *match) for area, match in expected_matches.items()],
    )
