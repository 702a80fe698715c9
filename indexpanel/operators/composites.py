"""Industry composites: unweighted sums of the series that belong to a group of sections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, lit

from indexpanel.operators.series import Keys

# Wildcard section for placeholder members, so that every industry gets a row even if it has no members of its own.
INDUSTRY_WILDCARD = " * "


def sum_members(members: DataFrame, keys: Keys, section_groups: DataFrame) -> DataFrame:
    """Sum ``members`` by industry, using ``section_groups`` to map each member's ``section`` to industries.

    A section may map to several industries, and ``INDUSTRY_WILDCARD`` maps to all of them. Returns ``member_count``
    and ``summed`` per key, industry and period; the sum is null, not zero, when no member has a value.
    """
    sections = explode(array("section_letter", lit(INDUSTRY_WILDCARD)))
    membership = section_groups.select("industry", sections.alias("section")).distinct()
    return (
        members.join(membership, "section")
        .groupBy(*keys, "industry", "period")
        .agg(count("value").alias("member_count"), F.sum("value").alias("summed"))
    )
