"""Input table schemas and readers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from indexpanel.functions.periods import from_decimal_year
from indexpanel.model import SERIES_KEYS, TOTAL
from indexpanel.operators.series import average_duplicates
from indexpanel.sources import filesystem
from indexpanel.sources.store import CSV_READ_OPTIONS, VersionedTable

_FEED_SCHEMA_TEMPLATE = (
    "fetch_id bigint, fetched_at timestamp_ntz, last_update timestamp_ntz, unit string, s_adj string, geo string, "
    "{item} string, time_period string, obs_value double, obs_flag string"
)
_FILE_SCHEMA_TEMPLATE = "file_id bigint, {owner}, released_on date, landed_at timestamp_ntz, file_name string, content {content}"

SCHEMAS = {
    "quarterly_panel": "quarter double, country string, industry string, value double, variable string",
    "annual_panel": "year int, country string, value double, variable string",
    "selections": (
        "selection_id bigint, first_id bigint, frequency string, range_from double, range_to double, "
        "variable string, countries array<string>, industries array<string>, base_year int, view_mode string, "
        "yoy_quarter int"
    ),
    "coded_gva": _FEED_SCHEMA_TEMPLATE.format(item="nace_r2"),
    "coded_productivity": _FEED_SCHEMA_TEMPLATE.format(item="na_item"),
    "release_files": _FILE_SCHEMA_TEMPLATE.format(
        owner="country string, kind string", content="string"
    ),
    "labelled_files": _FILE_SCHEMA_TEMPLATE.format(
        owner="dataset string", content="string"
    ),
    "workbook_files": _FILE_SCHEMA_TEMPLATE.format(
        owner="country string, kind string", content="binary"
    ),
    "area_codes": "code string, label string",
    "industry_codes": "code string, label string",
    "label_rules": "rule_no bigint, applies_to string, old_text string, new_text string",
    "section_groups": "industry string, section_letter string",
    "industry_levels": (
        "quarter double, country string, industry string, section_letter string, hours double, nominal_gva double, "
        "real_gva double"
    ),
    "typed_areas": "record_id bigint, area string",
}

# Jobs assume that columns not in OPTIONAL_COLUMNS are non-null and that those in UNIQUE_COLUMNS are unique.
OPTIONAL_COLUMNS = {
    "quarterly_panel": ("value",),
    "annual_panel": ("value",),
    "selections": ("first_id", "variable", "yoy_quarter"),
    "coded_gva": ("obs_value", "obs_flag"),
    "coded_productivity": ("obs_value", "obs_flag"),
    "release_files": ("content",),
    "labelled_files": ("content",),
    "workbook_files": ("content",),
    "industry_levels": ("hours", "nominal_gva", "real_gva"),
    "typed_areas": ("area",),
}
UNIQUE_COLUMNS = {
    "selections": "selection_id",
    "release_files": "file_id",
    "labelled_files": "file_id",
    "workbook_files": "file_id",
    "area_codes": "code",
    "industry_codes": "code",
    "label_rules": "rule_no",
    "typed_areas": "record_id",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``, falling back to ``<name>.csv``. Either may be a file or a folder.

    A versioned table at ``<name>`` takes precedence over both, so queries see a panel once a job has built it.
    """
    table = VersionedTable(spark, f"{data_dir}/{name}", SCHEMAS[name])
    if table.exists():
        return table.read()
    reader = spark.read.schema(SCHEMAS[name])
    parquet_path = table_path(data_dir, name)
    csv_path = f"{data_dir}/{name}.csv"
    if not filesystem.exists(spark, parquet_path) and filesystem.exists(
        spark, csv_path
    ):
        return reader.options(**CSV_READ_OPTIONS).csv(csv_path)
    return reader.parquet(parquet_path)


def read_quarterly_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quarterly panel, adding the quarter ordinal as ``period``. Duplicate keys are kept."""
    return load(spark, data_dir, "quarterly_panel").withColumn(
        "period", from_decimal_year("quarter")
    )


def read_annual_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the annual panel, adding the year as ``period``. Duplicate keys are kept."""
    return load(spark, data_dir, "annual_panel").withColumn("period", col("year"))


def quarterly_series(
    spark: SparkSession, data_dir: str, *conditions: Column
) -> DataFrame:
    """Filter the quarterly panel by all ``conditions`` and average duplicates to one row per series and quarter."""
    df = read_quarterly_rows(spark, data_dir)
    for condition in conditions:
        df = df.filter(condition)
    return average_duplicates(df, SERIES_KEYS)


def read_total_economy_rows(
    spark: SparkSession, data_dir: str, variable: str
) -> DataFrame:
    """Read the quarterly total-economy rows for one variable."""
    return read_quarterly_rows(spark, data_dir).filter(
        (col("industry") == TOTAL) & (col("variable") == variable)
    )


def read_country_totals(spark: SparkSession, data_dir: str, variable: str) -> DataFrame:
    """Return a variable's total-economy value per country and quarter, averaging duplicates."""
    return average_duplicates(
        read_total_economy_rows(spark, data_dir, variable), ["country"]
    )
