"""Self-join a corpus on the Jaccard similarity of word shingles and cluster the near duplicates.

1. Texts with identical shingle sets are deduplicated, so exact duplicates add no further cost.
2. :mod:`indexpanel.llm.chosen_path` finds candidate clusters of similar sets using only their signatures.
3. :mod:`indexpanel.llm.exact_links` fetches only the candidate texts and computes their exact similarities.
4. The verified links are merged into connected components.

The number of links in a near-duplicate cluster is quadratic in its size, so links are counted but never enumerated.
Dropping near duplicates skips the count as well.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    lit,
    monotonically_increasing_id,
)

from indexpanel.llm.chosen_path import SimilarityConfig, find_candidate_clusters
from indexpanel.llm.components import connected_components
from indexpanel.llm.exact_links import compute_exact_links
from indexpanel.llm.rows import filter_by_keys, row_identity, unique_column_name
from indexpanel.llm.shingles import SKETCH_TYPE, sketch
from indexpanel.llm.texts import map_texts
from indexpanel.operators.joins import join_summary, with_group_summary
from indexpanel.runtime import materialise


def jaccard_join(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``key``, ``class_id``, ``class_size`` and ``n_links`` for each row.

    Two rows are linked if the Jaccard similarity of their lowercase word shingle sets meets the configured threshold.
    A class is a connected component, identified by its minimum key. Every link is verified exactly, and
    ``config.recall`` bounds the false negative rate.

    A text too short to form a shingle is linked only to texts with the same words. Texts that are null or contain no
    words are duplicates of each other. Long texts are not truncated. Repeated rows are treated like any other
    duplicates, null keys are kept, and other columns are ignored. Empty input returns no rows.
    """
    clustered_df = _cluster_documents(documents, config, key, text, count_links=True)
    return clustered_df.select(
        col("row.key").alias(key), "class_id", "class_size", "n_links"
    )


def drop_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep only the row with the minimum key in each :func:`jaccard_join` class, preserving all columns.

    Null keys sort first. If several rows share that row's key and text, exactly one of them is kept.
    """
    row_id = row_identity(key, text)
    duplicates_df = materialise(
        _cluster_documents(documents, config, key, text, count_links=False)
        .groupBy("row", (col("row") == col("keeper")).alias("stays"))
        .count()
        .filter(~col("stays") | (col("count") > 1))
    )
    unique_df = filter_by_keys(
        documents, row_id, duplicates_df.select("row"), "left_anti"
    )
    repeated_ids_df = duplicates_df.filter("stays").select("row")
    if not repeated_ids_df.count():
        return unique_df
    row_id_col = unique_column_name(documents, "row")
    repeated_rows_df = filter_by_keys(documents, row_id, repeated_ids_df, "left_semi")
    return unique_df.union(
        repeated_rows_df.withColumn(row_id_col, row_id)
        .dropDuplicates([row_id_col])
        .drop(row_id_col)
    )


def _cluster_documents(
    documents: DataFrame,
    config: SimilarityConfig,
    key: str,
    text: str,
    *,
    count_links: bool,
) -> DataFrame:
    texts_df = documents.select(
        row_identity(key, text).alias("row"), col(text).alias("text")
    )
    sketch_expr = map_texts(
        partial(sketch, config.shingle_words, config.seed), "text", SKETCH_TYPE
    )
    sketches_df = materialise(
        texts_df.select("row", sketch_expr.alias("sketch")).select("row", "sketch.*")
    )
    distinct_df = sketches_df.groupBy("digest").agg(
        F.min("row").alias("row"),
        F.min("row.key").alias("least_key"),
        count("*").alias("copies"),
        *(first(name).alias(name) for name in ("size", "signature")),
    )
    sets_df = materialise(distinct_df.withColumn("node", monotonically_increasing_id()))

    verified_df = materialise(
        compute_exact_links(
            materialise(find_candidate_clusters(sets_df, config)),
            sets_df,
            texts_df,
            config,
            count_links,
        )
    )
    link_counts_df = verified_df.groupBy("node").agg(F.sum("links").alias("links"))
    components_df = link_counts_df.join(
        connected_components(verified_df), "node", "left"
    )
    labelled_df = materialise(
        sets_df.drop("signature")
        .join(components_df, "node", "left")
        .withColumn("label", coalesce("label", "node"))
    )
    clusters_df = with_group_summary(
        labelled_df,
        ["label"],
        F.min("row").alias("keeper"),
        F.min("least_key").alias("class_id"),
        F.sum("copies").alias("class_size"),
    )
    n_links = (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links")
    set_summary_df = clusters_df.select(
        "digest",
        "keeper",
        "class_id",
        "class_size",
        *([n_links] if count_links else []),
    )
    return join_summary(sketches_df.select("row", "digest"), set_summary_df, ["digest"])
