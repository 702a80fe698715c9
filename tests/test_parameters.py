"""Test that overriding a job parameter is equivalent to changing the matching constant in its reference SQL."""

import pytest

from indexpanel.catalog import JOBS
from tests.support.compare import assert_same_rows, run_sql
from tests.support.restatements import SQL

CASES = [
    ("rebase_quarterly", {"base_year": 2010}, {"2019": "2010"}),
    ("rebase_annual", {"base_year": 2021}, {"2015": "2021"}),
    ("rebase_to_period", {"anchor": "Q1 2015"}, {"2007": "2015"}),
    ("rebase_wide", {"base_year": 2022}, {"2020": "2022"}),
    (
        "base_year_means",
        {"first_year": 2005, "last_year": 2009},
        {"1997, 2025": "2005, 2010"},
    ),
    ("country_profile", {"base_year": 2012}, {"2020": "2012"}),
    ("growth_yoy", {"quarter_no": 1}, {"% 4 = 2": "% 4 = 0"}),
    (
        "mark_events",
        {"events": ["2015 Q2"]},
        {"'2007 Q4', '2009 Q2', '2019 Q4', '2021 Q1'": "'2015 Q2'"},
    ),
    (
        "sort_pinned",
        {"pinned": ["uk "]},
        {"'Euro Area', 'European Union', 'UK', 'US'": "'uk '"},
    ),
    (
        "gap_to_benchmark",
        {"benchmark": "Flat", "base_year": 2011},
        {"'US'": "'Flat'", "2019": "2011"},
    ),
    ("flag_large_moves", {"share": 0.25}, {"peers / 2": "peers / 4"}),
    ("growth_outliers", {"spreads": 3}, {"10 * spread": "3 * spread"}),
    (
        "validate_panel",
        {"base_year": 2010, "tolerance": 2},
        {"2020": "2010", "0.5": "2"},
    ),
    (
        "linear_trend",
        {"span": ["2012 Q1", "2014 Q4"]},
        {"2009": "2012", "AND 43": "AND 11"},
    ),
    (
        "dip_recovery",
        {"dips": [["2007 Q4", "2009 Q2"], ["2008 Q4", "2021 Q1"]]},
        {"2019": "2008"},
    ),
    ("harmonise_releases", {"base_year": 2023}, {"2020": "2023"}),
    ("method_gap", {"base_year": 2022}, {"2019": "2022"}),
    (
        "release_q4_growth",
        {"first_year": 2008, "last_year": 2021},
        {"2020 AND 2024": "2008 AND 2021"},
    ),
    (
        "anchored_index",
        {"anchor": "2019 Q1", "last_quarter": "2022 Q3"},
        {"2007": "2019", "2025.5": "2022.5"},
    ),
    (
        "compare_eras",
        {"eras": {"pre-COVID": ["2014 Q4", "2019 Q1"]}},
        {", ('post-COVID', 2021.25, 2025.5)": ""},
    ),
    (
        "growth_league",
        {"league_quarter": "2025-Q2", "provisional": []},
        {
            "4 + 2\n": "4 + 1\n",
            "2025 Q3": "2025 Q2",
            "country IN ('Canada', 'Germany')": "false",
        },
    ),
    (
        "feed_as_of",
        {"dates": ["2025-01-01", "2024-07-01", "2024-07-01"]},
        {", DATE '2025-07-01'": ""},
    ),
    (
        "scan_sdmx_coded",
        {"areas": ["DE", "UK"]},
        {"AND 2030": "AND 2030 AND geo IN ('DE', 'UK')"},
    ),
    ("stream_rebased_growth", {"base_year": 2020}, {"2019": "2020"}),
    ("stream_base_year_alerts", {"base_year": 2019}, {"2020": "2019"}),
]


@pytest.mark.parametrize(
    ("name", "parameters", "constants"), CASES, ids=[case[0] for case in CASES]
)
def test_parameter_overrides_match_reference_sql(
    spark, messy_dir, name, parameters, constants
):
    sql = SQL[name]
    for default, replacement in constants.items():
        assert default in sql
        sql = sql.replace(default, replacement)
    _, expected = run_sql(sql, messy_dir)
    assert expected
    assert_same_rows(JOBS[name](spark, messy_dir, **parameters), expected)


@pytest.mark.parametrize(
    ("name", "parameters"),
    [
        ("growth_yoy", {"quarter_no": 5}),
        ("release_report", {"league_quarter": "2025 Q5"}),
    ],
)
def test_invalid_parameter_raises_before_writing_output(
    spark, tables, caplog, name, parameters
):
    with caplog.at_level("INFO", "indexpanel"), pytest.raises(ValueError):
        JOBS[name](spark, tables.path, **parameters)
    assert "Wrote" not in caplog.text
