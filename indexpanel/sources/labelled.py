"""Readers for labelled SDMX-CSV files, which have one observation per record and no fixed column order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, row_number

from indexpanel.functions.numbers import parse_number
from indexpanel.sources.files import parse_csv_by_header, header_error, rejected
from indexpanel.sources.tables import load

# Maps output column names to CSV headers. Matching is case-sensitive because some headers differ only in case.
HEADERS = {
    "area_code": "REF_AREA",
    "area": "Reference area",
    "time_period": "TIME_PERIOD",
    "value": "OBS_VALUE",
    "obs_status": "OBS_STATUS",
}
REQUIRED_HEADERS = (HEADERS["area"], HEADERS["time_period"], HEADERS["value"])


def labelled_files(
    spark: SparkSession, data_dir: str, dataset: str | None = None
) -> DataFrame:
    """Load the landed labelled files, optionally filtered to one dataset."""
    files_df = load(spark, data_dir, "labelled_files")
    return files_df.filter(col("dataset") == dataset) if dataset else files_df


def observations(files_df: DataFrame) -> DataFrame:
    """Parse valid files into one row per record, with the columns in ``HEADERS``. Empty fields are null."""
    valid_df = files_df.filter(header_error(REQUIRED_HEADERS).isNull())
    return parse_csv_by_header(
        valid_df, HEADERS, ("file_id", "dataset", "released_on")
    ).withColumn("value", parse_number("value"))


def aggregate_from_latest_file(
    records_df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate each key's records from the latest file containing that key, since later files supersede earlier ones."""
    latest_first_window = Window.partitionBy(*keys).orderBy(
        desc("released_on"), desc("file_id")
    )
    # Spark also applies the top-1 filter before the shuffle, so a key that appears in many files can't cause skew.
    return (
        records_df.groupBy("file_id", "released_on", *keys)
        .agg(*agg_exprs)
        .withColumn("age", row_number().over(latest_first_window))
        .filter(col("age") == 1)
        .drop("age")
    )


def find_invalid_files(files_df: DataFrame) -> DataFrame:
    """Return quarantine entries for files that are empty or lack a required column."""
    return rejected(files_df, header_error(REQUIRED_HEADERS))
