"""Edge-case tests for column expressions."""

import csv

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from indexpanel.functions import labels, numbers, periods
from indexpanel.functions.csv_text import csv_records, has_record
from tests.support.tables import to_csv_text


def evaluate(spark, column_fn, values, arrow_type=None) -> list:
    df = spark.createDataFrame(pa.table({"x": pa.array(values, arrow_type)}))
    return df.select(column_fn("x").alias("y")).toArrow()["y"].to_pylist()


def test_parses_all_supported_quarter_formats(spark):
    quarter_labels = ["1997 Q3", "1997-Q3", "Q3 1997", "  Q3 1997 "]
    assert evaluate(spark, periods.parse_quarter, quarter_labels) == [7990] * 4
    assert [periods.ordinal(text) for text in quarter_labels] == [7990] * 4


def test_rejects_invalid_quarter_labels(spark):
    texts = [
        "1997 Q5",
        "1997 Q0",
        "1997-q3",
        "1997",
        "Q3 1997 [r]",
        "Q3-1997",
        "1997 Q3\n",
        "\t1997 Q3",
        "١٩٩٧ Q3",
        "",
    ]
    assert evaluate(spark, periods.parse_quarter, [*texts, None]) == [None] * 11
    for text in texts:
        with pytest.raises(ValueError, match="not a quarter"):
            periods.ordinal(text)


def test_strict_parsing_error_includes_invalid_label(spark):
    with pytest.raises(SparkRuntimeException, match="1997 Q5"):
        spark.sql("SELECT '1997 Q5' AS x").select(
            periods.parse_quarter("x", strict=True)
        ).collect()


def test_labels_and_decimal_years_round_trip(spark):
    ordinals = [0, 3, 3987, 7990, 39999, None]
    quarter_labels = evaluate(spark, periods.quarter_label, ordinals, pa.int32())
    assert quarter_labels == [
        "0000 Q1",
        "0000 Q4",
        "0996 Q4",
        "1997 Q3",
        "9999 Q4",
        None,
    ]
    assert evaluate(spark, periods.parse_quarter, quarter_labels) == ordinals
    assert (
        evaluate(
            spark,
            lambda x: periods.from_decimal_year(periods.decimal_year(x)),
            ordinals,
        )
        == ordinals
    )


def test_parse_number_accepts_only_finite_decimals(spark):
    valid_texts = ["12", " -0.5 ", "2E-3", "1e-05", ".5"]
    assert evaluate(spark, numbers.parse_number, valid_texts) == [
        12,
        -0.5,
        0.002,
        1e-5,
        0.5,
    ]
    invalid_texts = [
        "",
        "N.A.",
        "..",
        "[x]",
        "NaN",
        "#N/A",
        "1,024.5",
        "Infinity",
        "1d",
        "0x1p3",
        "1e999",
        "5\n",
        "-",
        None,
    ]
    assert evaluate(spark, numbers.parse_number, invalid_texts) == [None] * len(
        invalid_texts
    )


def test_round_half_even_matches_numpy_on_ties(spark):
    values = np.arange(-2000, 2001) / 100 + 0.005
    assert (
        evaluate(spark, lambda x: numbers.round_half_even(x, 2), values)
        == values.round(2).tolist()
    )


def test_labels_normalise_negative_zero(spark):
    values = [-0.04, 0.25, 0.35, -1.25, 1234.5, None]
    assert evaluate(spark, numbers.percent_label, values) == [
        "0.0%",
        "0.2%",
        "0.4%",
        "-1.2%",
        "1234.5%",
        None,
    ]
    assert evaluate(spark, numbers.sign_label, [-0.0, -0.1, None]) == [
        "Positive",
        "Negative",
        None,
    ]


def test_folder_names_are_short_path_safe_and_unique(spark):
    names = evaluate(
        spark,
        labels.folder_name,
        ["a/b", "a b", "A b", "", "..", "州" * 400, "x" * 400, "x" * 401],
    )
    assert len({name.lower() for name in names}) == 8
    assert all(
        name.isascii() and len(name) < 64 and not {"/", "."} & set(name)
        for name in names
    )


_RECORDS_STRATEGY = st.lists(
    st.lists(st.text('a ,"\r\né\\'), min_size=1, max_size=5), max_size=6
)
_DIALECT_STRATEGY = st.fixed_dictionaries(
    {
        "quoting": st.sampled_from([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
        "lineterminator": st.sampled_from(["\n", "\r\n"]),
    }
)


@settings(max_examples=25, deadline=None, database=None)
@given(
    files=st.lists(
        st.tuples(_RECORDS_STRATEGY, _DIALECT_STRATEGY), min_size=1, max_size=20
    )
)
def test_csv_records_round_trip(spark, files):
    texts = [to_csv_text(records, **dialect) for records, dialect in files]
    assert evaluate(spark, csv_records, texts) == [records for records, _ in files]


def test_has_record_matches_csv_records_on_random_text(spark):
    rng = np.random.default_rng(0)
    texts = [
        "".join(rng.choice(list('aab,""\r\n\n'), size=rng.integers(14)))
        for _ in range(5000)
    ]
    expected = [
        any(record[0] == "a" for record in records)
        for records in evaluate(spark, csv_records, texts)
    ]
    assert evaluate(spark, lambda text: has_record(text, "a"), texts) == expected


def test_csv_records_parses_malformed_and_large_files(spark):
    # Synthetic malformed input: a stray quote, a truncated field, a byte-order mark and blank lines.
    large_csv = '"' + 'line "" \n' * 200_000 + '",end'
    texts = [
        '5" disk,b\nc,d',
        'a,"cut\noff',
        '\N{BYTE ORDER MARK}"a"\r\n\r\nb\n',
        large_csv,
    ]
    expected = [
        [['5" disk', "b"], ["c", "d"]],
        [["a", "cut\noff"]],
        [["a"], ["b"]],
        [['line " \n' * 200_000, "end"]],
    ]
    assert evaluate(spark, csv_records, texts) == expected
