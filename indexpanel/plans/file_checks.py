"""Pre-build data quality checks for landed files and manually entered names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    row_number,
    sha2,
    struct,
    when,
)

from indexpanel.functions.numbers import rebase_index
from indexpanel.functions.periods import quarter
from indexpanel.operators.joins import adaptive_join, join_summary
from indexpanel.operators.linking import link_names
from indexpanel.operators.matching import MIN_FUZZY_MATCH_LENGTH, suggest_labels
from indexpanel.runtime import materialise
from indexpanel.sources import labelled, releases, workbooks
from indexpanel.sources.files import repartition_by_file, recency
from indexpanel.sources.store import JobOutput
from indexpanel.sources.tables import load


def validate_landed_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign a status to every release file and workbook before a build, and quarantine invalid files.

    The first matching status applies: ``empty``, ``unreadable``, ``missing_sheet``, ``repeat`` (duplicate of an earlier
    file), ``superseded`` (a newer file of the same country and kind has different content) or ``current``.
    """

    def build_manifest(source: str, files: DataFrame, problem: Column) -> DataFrame:
        # Compare files by hash to avoid shuffling their contents again.
        digest = coalesce(sha2("content", 256), lit("missing")).alias("digest")
        columns = (
            "file_id",
            "country",
            "kind",
            "file_name",
            recency().alias("recency"),
            digest,
        )
        return files.select(
            lit(source).alias("source"), *columns, problem.alias("problem")
        )

    release_files = releases.release_files(spark, data_dir)
    workbook_files = repartition_by_file(workbooks.workbook_files(spark, data_dir))
    files = materialise(
        build_manifest("release", release_files, releases.problem()).union(
            build_manifest("workbook", workbook_files, workbooks.problem())
        )
    )
    id_cols = ("source", "file_id", "country", "kind")
    invalid_files = files.filter(col("problem").isNotNull()).select(
        *id_cols, "file_name", col("problem").alias("status")
    )
    JobOutput(spark, out_dir).quarantine("landed_files", invalid_files)

    status = (
        when(col("problem").isNotNull(), col("problem"))
        .when(col("first_copy") < col("file_id"), "repeat")
        .when(col("newest_other") > col("recency"), "superseded")
        .otherwise("current")
    )
    return _with_duplicate_info(files).select(*id_cols, status.alias("status"))


def _with_duplicate_info(files: DataFrame) -> DataFrame:
    """Add ``first_copy`` (lowest file ID with the same digest) and ``newest_other`` (max recency of other digests).

    Avoids pairwise file comparisons: only the two most recent digests in each group are needed.
    """
    group_keys = ("source", "country", "kind")
    digest_stats = files.groupBy(*group_keys, "digest").agg(
        F.min("file_id").alias("first_copy"), F.max("recency").alias("newest")
    )
    latest_digests = (
        digest_stats.withColumn(
            "place",
            row_number().over(Window.partitionBy(*group_keys).orderBy(desc("newest"))),
        )
        .filter(col("place") <= 2)
        .groupBy(*group_keys)
        .agg(collect_list(struct("digest", "newest")).alias("leaders"))
    )
    other_digests = F.filter("leaders", lambda entry: entry.digest != col("digest"))
    with_first_copy = join_summary(
        files, digest_stats.drop("newest"), (*group_keys, "digest")
    )
    return join_summary(with_first_copy, latest_digests, group_keys).withColumn(
        "newest_other", array_max(other_digests.newest)
    )


def check_output_identity(
    spark: SparkSession, data_dir: str, *, tolerance: float = 0.25
) -> DataFrame:
    """Find release records whose productivity differs from output / labour * 100. ``tolerance`` allows for rounding."""
    implied = rebase_index(
        releases.parse_numeric_field(releases.OUTPUT),
        releases.parse_numeric_field(releases.LABOUR),
    )
    return (
        releases.data_records(
            releases.release_files(spark, data_dir, *releases.PRODUCTIVITY_KINDS)
        )
        .withColumns(
            {
                "published": releases.parse_numeric_field(releases.PRODUCTIVITY),
                "implied": implied,
            }
        )
        .withColumn("difference", col("published") - col("implied"))
        .filter(F.abs("difference") > tolerance)
        .select("file_id", "record_no", quarter(), "published", "implied", "difference")
    )


def suggest_area_matches(
    spark: SparkSession, data_dir: str, *, shortest: int = MIN_FUZZY_MATCH_LENGTH
) -> DataFrame:
    """Suggest a known country for each area name in the labelled files that is missing from ``area_codes``.

    Returns one row per unmapped ``area``, with its ``record_count``, ``suggested_country``, match ``evidence`` and name
    ``similarity`` (0 to 1). The last three are null for an area that appears to be new. Accepted suggestions can be
    added directly to the code list. Names with fewer than ``shortest`` letters are not fuzzy matched.
    """
    records = labelled.observations(labelled.labelled_files(spark, data_dir)).filter(
        col("area").isNotNull()
    )
    area_counts = (
        records.groupBy("area", "area_code").count().toDF("name", "code", "uses")
    )
    return suggest_labels(
        materialise(area_counts), load(spark, data_dir, "area_codes"), shortest
    ).withColumnsRenamed(
        {"name": "area", "uses": "record_count", "label": "suggested_country"}
    )


def link_typed_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each manually entered record to a country by its area name, so that it can be joined to the panels.

    Matched records have ``status`` ``linked``, with the ``country`` and the edit distance in ``edits``. The rest are
    ``ambiguous``, ``unknown`` or ``blank`` and need manual review. Each distinct name is looked up once.
    """
    records = load(spark, data_dir, "typed_areas").withColumn(
        "name", coalesce("area", lit(""))
    )
    links = link_names(
        materialise(records.select("name").distinct()),
        load(spark, data_dir, "area_codes"),
    )
    linked = adaptive_join(records, links, ["name"])
    return linked.select(
        "record_id", "area", "status", col("label").alias("country"), "edits"
    )
