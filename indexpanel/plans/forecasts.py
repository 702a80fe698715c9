"""Pooled forecasting models that return predictions alongside actual values for a holdout period.

Each model is trained only on quarters before ``test_from``. Individual series are too short to fit separately, so all
share one set of coefficients. Changes beyond ``ordinary`` per cent are outliers (crises or data errors) with little
predictive value, so they are excluded from training or clipped. Holdout quarters get a prediction even if outliers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
    zeroifnull,
)

from indexpanel.functions.numbers import clip, percent_change
from indexpanel.functions.periods import quarter, date_to_quarter, year_of
from indexpanel.model import GVA, OUTPUT_PER_HOUR, SERIES_KEYS, TOTAL
from indexpanel.operators.growth import growth_rates
from indexpanel.operators.joins import join_summary
from indexpanel.operators.regression import fit_linear
from indexpanel.operators.reshape import to_wide_mean
from indexpanel.operators.series import Keys, lag_by_period, ordered_series_window
from indexpanel.operators.vintages import get_first_and_latest_estimates
from indexpanel.runtime import materialise
from indexpanel.sources.feeds import GVA_FEED
from indexpanel.sources.tables import read_quarterly_rows, quarterly_series

ORDINARY = 5.0

# Revisions shrink with age, so first estimates at least this many quarters old share one age bucket.
_SETTLED_AGE = 6

# Number of past revisions at which an area's own mean gets the same weight as the mean across all areas.
_PRIOR_WEIGHT = 10


def _null_outside_limit(col_name: str, limit: float) -> Column:
    return when(F.abs(col_name) <= limit, col(col_name))


def _historical_mean(growth: Column, keys: Keys) -> Column:
    """Return the mean of a series' growth over all preceding quarters, or 0 if there are no earlier values."""
    history_window = ordered_series_window(keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return coalesce(avg(growth).over(history_window), lit(0))


def forecast_growth(
    spark: SparkSession,
    data_dir: str,
    *,
    test_from: int = 2023,
    ordinary: float = ORDINARY,
) -> DataFrame:
    """Forecast each series' growth one quarter ahead from its lagged growth and historical mean growth."""
    inlier_growth = _null_outside_limit("growth_pct", ordinary)
    examples = (
        growth_rates(quarterly_series(spark, data_dir), SERIES_KEYS)
        .withColumns(
            {
                "last": lag_by_period("growth_pct", SERIES_KEYS),
                "usual": _historical_mean(inlier_growth, SERIES_KEYS),
            }
        )
        .filter(col("last").isNotNull())
        .withColumn(
            "momentum", coalesce(_null_outside_limit("last", ordinary), "usual")
        )
    )
    is_test = year_of() >= test_from
    training = examples.filter(~is_test & inlier_growth.isNotNull())
    predicted = fit_linear(training, "growth_pct", ["momentum", "usual"])
    return examples.filter(is_test).select(
        *SERIES_KEYS,
        quarter(),
        col("growth_pct").alias("actual_pct"),
        predicted.alias("predicted_pct"),
    )


def nowcast_output_per_hour(
    spark: SparkSession,
    data_dir: str,
    *,
    test_from: int = 2023,
    ordinary: float = ORDINARY,
    plausible: float = 50.0,
) -> DataFrame:
    """Nowcast growth in output per hour from GVA growth, which is published weeks earlier.

    The gap between the two reflects growth in hours, so the lagged gap and its historical mean are also features.
    GVA growth beyond ``plausible`` per cent is treated as a data error and replaced with zero in the model input.
    """
    country_keys = ["country"]
    inlier_gap = _null_outside_limit("gap", ordinary)
    cleaned_gva_growth = zeroifnull(_null_outside_limit("gva_pct", plausible))
    totals = read_quarterly_rows(spark, data_dir).filter(col("industry") == TOTAL)
    examples = (
        to_wide_mean(
            totals,
            ("country", "period"),
            "variable",
            {"gva": GVA, "oph": OUTPUT_PER_HOUR},
            series=["country"],
        )
        .withColumns(
            {
                "gva_pct": percent_change("gva", lag_by_period("gva", country_keys)),
                "actual_pct": percent_change("oph", lag_by_period("oph", country_keys)),
            }
        )
        .dropna(subset=["gva_pct", "actual_pct"])
        .withColumn("gap", col("actual_pct") - col("gva_pct"))
        .withColumns(
            {
                "usual_gap": _historical_mean(inlier_gap, country_keys),
                "last_gap": lag_by_period(inlier_gap, country_keys),
            }
        )
        .withColumns(
            {
                "last_gap": coalesce("last_gap", "usual_gap"),
                "output": cleaned_gva_growth,
            }
        )
    )
    is_test = year_of() >= test_from
    training = examples.filter(
        ~is_test & (F.abs("actual_pct") <= ordinary) & (F.abs("gva_pct") <= ordinary)
    )
    predicted = fit_linear(training, "actual_pct", ["output", "last_gap", "usual_gap"])
    holdout = examples.filter(is_test)
    return holdout.select(
        "country", quarter(), "gva_pct", "actual_pct", predicted.alias("predicted_pct")
    )


def predict_revisions(
    spark: SparkSession,
    data_dir: str,
    *,
    test_from: int = 2025,
    ordinary: float = ORDINARY,
) -> DataFrame:
    """Predict the final revised value of each first GVA estimate.

    The expected revision is the mean past revision for the same area and age at first publication. It is shrunk
    towards the mean across all areas, more strongly for areas with few past revisions.
    """
    age = greatest(
        least(date_to_quarter("first_published") - col("period"), lit(_SETTLED_AGE)),
        lit(1),
    )
    observations = GVA_FEED.observations(GVA_FEED.load(spark, data_dir))
    estimates = materialise(
        get_first_and_latest_estimates(
            observations, (*GVA_FEED.series, "period")
        ).withColumn("age", age)
    )

    is_test = year_of() >= test_from
    revision = clip(percent_change("latest_estimate", "first_estimate"), ordinary)
    by_area = (
        estimates.filter(~is_test)
        .groupBy("geo", "age")
        .agg(F.sum(revision).alias("sum"), count("*").alias("n"))
    )
    # At most _SETTLED_AGE rows, so it is safe to broadcast.
    by_age = by_area.groupBy("age").agg((F.sum("sum") / F.sum("n")).alias("typical"))

    expected_revision = (zeroifnull("sum") + zeroifnull("typical") * _PRIOR_WEIGHT) / (
        zeroifnull("n") + _PRIOR_WEIGHT
    )
    return (
        join_summary(estimates.filter(is_test), by_area, ("geo", "age"), "left")
        .join(broadcast(by_age), "age", "left")
        .withColumn("predicted", col("first_estimate") * (1 + expected_revision / 100))
        .select(
            *GVA_FEED.series,
            quarter(),
            "first_estimate",
            "latest_estimate",
            "predicted",
        )
    )
