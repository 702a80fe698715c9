"""Test that every job with an exact result matches its SQL or brute-force reference implementation."""

import pytest

from indexpanel.catalog import JOBS
from tests.support.brute_force import EXACT_JOBS, compute_expected_rows
from tests.support.compare import assert_same_rows, run_sql
from tests.support.restatements import SQL
from tests.support.running import JobRunner, assert_scalable, before_each_action
from tests.support.tables import InputTables


@pytest.fixture(scope="module")
def jobs(spark):
    with before_each_action(assert_scalable), JobRunner(spark) as runner:
        yield runner


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    return InputTables(tmp_path_factory.mktemp("empty")).path


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_matches_reference_on_sample_tables(jobs, sample_dir, name):
    result_df, rows = jobs.run(name, sample_dir, EXACT_JOBS)
    assert_same_rows(rows, compute_expected_rows(name, sample_dir))
    assert_scalable(result_df)


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_matches_reference_on_messy_tables(jobs, messy_dir, name):
    result_df, rows = jobs.run(name, messy_dir, EXACT_JOBS)
    expected = compute_expected_rows(name, messy_dir)
    assert expected, "the messy tables should give every job something to return"
    assert_same_rows(rows, expected)
    if name in SQL:
        assert result_df.columns == run_sql(SQL[name], messy_dir)[0]


@pytest.mark.parametrize("name", JOBS)
def test_handles_empty_tables(jobs, empty_dir, name):
    expected_by_job = {
        "approx_feed_coverage": [("all", 0, 0, 0, 0)],
        "validate_input_tables": compute_expected_rows(
            "validate_input_tables", empty_dir
        ),
    }
    _, rows = jobs.run(name, empty_dir, list(JOBS))
    assert_same_rows(rows, expected_by_job.get(name, []))
