"""Coded SDMX feeds, which contain every download of every version in multiple units, keyed by dimension codes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from indexpanel.functions.columns import with_pushdown_barrier
from indexpanel.functions.periods import is_quarter, parse_quarter
from indexpanel.model import OUTPUT_PER_HOUR, OUTPUT_PER_WORKER
from indexpanel.sources.store import CSV_READ_OPTIONS
from indexpanel.sources.tables import SCHEMAS, load

# Inclusive range of years loaded from the feeds into the panel.
FEED_YEARS = (1997, 2030)

# Maps productivity feed item codes to panel measure names.
PRODUCTIVITY_ITEMS = {"RLPR_HW": OUTPUT_PER_HOUR, "RLPR_PER": OUTPUT_PER_WORKER}

# Codes for seasonally adjusted and unadjusted data.
ADJUSTED, UNADJUSTED = "SCA", "NSA"


@dataclass(frozen=True)
class Feed:
    """A feed's name, its unit and seasonal adjustment filters, and the column that identifies a series in an area."""

    name: str
    unit: str
    item: str
    adjustments: tuple[str, ...] = (ADJUSTED,)

    @property
    def table(self) -> str:
        return f"coded_{self.name}"

    @property
    def series(self) -> tuple[str, str]:
        return ("geo", self.item)

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return load(spark, data_dir, self.table)

    def read_csv(self, spark: SparkSession, paths: str | list[str]) -> DataFrame:
        """Read CSV downloads. A header mismatch or malformed record raises an error that names the file."""
        df = (
            spark.read.schema(SCHEMAS[self.table])
            .options(**CSV_READ_OPTIONS)
            .csv(paths)
        )
        # Spark reads empty fields as null, but dimension columns use empty strings and are never null.
        return df.fillna("", ["geo", self.item, "time_period"])

    def is_wanted(self) -> Column:
        return (col("unit") == self.unit) & col("s_adj").isin(*self.adjustments)

    def dated(self, df: DataFrame) -> DataFrame:
        """Filter by unit and adjustment, and add ``value`` and ``period`` (null if the quarter is invalid)."""
        period = with_pushdown_barrier(parse_quarter("time_period"))
        return df.filter(self.is_wanted()).withColumns(
            {"period": period, "value": col("obs_value")}
        )

    def observations(
        self, df: DataFrame, areas: Sequence[str] | None = None
    ) -> DataFrame:
        """Return matching rows with a valid quarter, adding ``period`` and ``value``. Supports streaming input."""
        if areas is not None:
            df = df.filter(col("geo").isin(*areas))
        return self.dated(df).filter(col("period").isNotNull())

    def bad_periods(self, df: DataFrame) -> DataFrame:
        """Return quarantine entries for matching rows with an invalid quarter. Supports streaming input."""
        invalid_df = df.filter(self.is_wanted() & ~is_quarter("time_period"))
        return invalid_df.withColumn("reason", lit("bad_period"))


GVA_FEED = Feed("gva", unit="CLV_I20", item="nace_r2")
PRODUCTIVITY_FEED = Feed("productivity", unit="I20", item="na_item")
FEEDS = (GVA_FEED, PRODUCTIVITY_FEED)
