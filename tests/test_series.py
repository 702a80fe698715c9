"""Rebasing, growth and reshaping on series small enough to verify by hand."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from indexpanel.operators.breaks import find_segment_bounds
from indexpanel.operators.growth import with_forward_filled_growth, with_growth
from indexpanel.operators.rebase import rebase, rebase_rows
from indexpanel.operators.reshape import densify, interpolate, to_long, to_wide_mean
from indexpanel.operators.series import average_duplicates
from tests.support.brute_force import find_optimal_segmentation
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import ABSENT

SERIES_KEY = ["name"]


def make_series_df(spark, **values_by_name):
    """Build a DataFrame with one series per keyword argument, each starting at period 0."""
    rows = [
        {"name": name, "period": period, "value": value}
        for name, values in values_by_name.items()
        for period, value in enumerate(values)
        if value is not ABSENT
    ]
    schema = pa.schema(
        {"name": pa.string(), "period": pa.int32(), "value": pa.float64()}
    )
    return spark.createDataFrame(pa.Table.from_pylist(rows[::-1], schema))


def collect_series_values(df, column: str = "value") -> dict[str, list]:
    values_by_name = {}
    for name, _, value in sorted(
        collect_rows(df, "name", "period", column), key=lambda row: row[:2]
    ):
        values_by_name.setdefault(name, []).append(
            round(value, 9) if isinstance(value, float) else value
        )
    return values_by_name


def first_year():
    return col("period") < 4


@pytest.mark.parametrize("operator", [rebase, rebase_rows])
def test_rebased_series_averages_100_over_base_period(spark, operator):
    panel = make_series_df(
        spark,
        whole=[40, 50, 50, 60, 75],
        partial=[40, None, 60],
        null_base=[None, None, ABSENT, ABSENT, 5],
    )
    assert collect_series_values(operator(panel, SERIES_KEY, first_year())) == {
        "whole": [80, 100, 100, 120, 150],
        "partial": [80, None, 120],
        "null_base": [None, None, None],
    }


@pytest.mark.parametrize("operator", [rebase, rebase_rows])
@pytest.mark.parametrize(
    ("policy", "expected"),
    [
        ("keep", {"late": [5], "zero": [1, -1, 5]}),
        ("null", {"late": [None], "zero": [None] * 3}),
        ("drop", {"zero": [None] * 3}),
    ],
)
def test_missing_or_zero_base_follows_on_missing_policy(
    spark, operator, policy, expected
):
    panel = make_series_df(
        spark, late=[ABSENT] * 4 + [5], zero=[1, -1, ABSENT, ABSENT, 5]
    )
    assert (
        collect_series_values(
            operator(panel, SERIES_KEY, first_year(), on_missing=policy)
        )
        == expected
    )


@pytest.mark.parametrize("operator", [rebase, rebase_rows])
def test_missing_base_raises_under_error_policy(spark, operator):
    panel = make_series_df(spark, late=[ABSENT] * 4 + [5])
    with pytest.raises(SparkRuntimeException, match="no row in the base"):
        operator(panel, SERIES_KEY, first_year(), on_missing="error").collect()
    with pytest.raises(ValueError, match="on_missing"):
        operator(panel, SERIES_KEY, first_year(), on_missing="ignore")


def test_duplicates_are_averaged_and_null_rows_are_preserved(spark):
    df = make_series_df(spark, a=[1, None, None, *[ABSENT] * 14, 7]).union(
        make_series_df(spark, a=[3, 4, None])
    )
    assert_same_rows(
        average_duplicates(df, SERIES_KEY),
        [("a", 0, 2.0), ("a", 1, 4.0), ("a", 2, None), ("a", 17, 7.0)],
    )


def test_growth_is_null_across_gaps_unless_forward_filled(spark):
    panel = make_series_df(
        spark,
        gap=[100, ABSENT, 121],
        null=[100, None, 121],
        zero=[0, 5],
        plain=[200, 210],
    )
    common_expected = {"zero": [None, None], "plain": [None, 5]}
    assert collect_series_values(with_growth(panel, SERIES_KEY), "growth_pct") == {
        "gap": [None] * 2,
        "null": [None] * 3,
        **common_expected,
    }
    forward_filled = with_forward_filled_growth(panel, SERIES_KEY)
    assert collect_series_values(forward_filled, "growth_pct") == {
        "gap": [None, 21],
        "null": [None, 0, 21],
        **common_expected,
    }


def test_interpolation_fills_only_interior_gaps(spark):
    filled = interpolate(
        make_series_df(
            spark, a=[None, 100, ABSENT, None, 130, None], single=[0], empty=[None]
        ),
        SERIES_KEY,
    )
    assert collect_series_values(filled) == {"a": [100, 110, 120, 130], "single": [0]}
    assert collect_series_values(filled, "interpolated") == {
        "a": [False, True, True, False],
        "single": [False],
    }


def test_densify_uses_only_periods_present_in_input(spark):
    panel = make_series_df(spark, a=[None], b=[ABSENT, ABSENT, 2])
    expected = [
        ("a", 0, None, True),
        ("a", 2, None, False),
        ("b", 0, None, False),
        ("b", 2, 2.0, True),
    ]
    assert_same_rows(densify(panel, SERIES_KEY), expected)


def test_pivot_and_unpivot_round_trip(spark):
    panel = make_series_df(spark, a=[1, None], b=[3, 4])
    wide = to_wide_mean(panel, ["period"], "name", {"a": "a", "b": "b"})
    assert collect_series_values(
        to_long(wide, ["a", "b"], "name")
    ) == collect_series_values(panel)


@settings(max_examples=5, deadline=None, database=None)
@given(
    panel=st.fixed_dictionaries(
        dict.fromkeys("abcdefgh", st.lists(st.floats(1, 1000), min_size=8, max_size=20))
    )
)
def test_rebase_and_growth_are_invariant_to_prior_rebase(spark, panel):
    def rebase_with_growth(df):
        return with_growth(
            rebase(df, SERIES_KEY, col("period").between(4, 7)), SERIES_KEY
        )

    input_df = make_series_df(spark, **panel)
    assert_same_rows(
        rebase_with_growth(rebase(input_df, SERIES_KEY, first_year())),
        collect_rows(rebase_with_growth(input_df)),
    )
    assert_same_rows(
        rebase_with_growth(input_df).drop("value"),
        collect_rows(with_growth(input_df, SERIES_KEY).drop("value")),
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(0, 2), min_size=3, max_size=14),
    st.integers(1, 3),
    st.sampled_from([0, 0.3, 2]),
)
def test_segmentation_ties_prefer_fewest_segments_and_earliest_breaks(
    values, min_segment_length, penalty
):
    expected = find_optimal_segmentation(
        [Fraction(value, 10) for value in values], min_segment_length, penalty
    )
    assert find_segment_bounds(np.array(values) / 10, min_segment_length, penalty) == [
        0,
        *expected,
    ]
