"""Pipeline from raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Run it with ``python corpus_pipeline.py DATA_DIR OUT_DIR``, or pass the same arguments to ``spark-submit``.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from indexpanel.llm.decontamination import drop_contaminated
from indexpanel.llm.jaccard_join import drop_near_duplicates
from indexpanel.llm.mixing import mix_sources
from indexpanel.llm.quality_rules import drop_rejected
from indexpanel.llm.queries import MIX_CONFIG, load, write_and_check_tokens
from indexpanel.runtime import create_session, new_checkpoint_path
from indexpanel.sources.exports import export, is_export_complete, read_export


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text.

    Texts are never truncated. Rows are evaluated independently, so duplicates and null ids are kept. The schema is
    unchanged, and empty input produces empty output.
    """
    return drop_rejected(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each cluster of duplicate texts, near duplicates or duplicate rows.

    Null ids sort first, and ties are broken by a hash of the text. Null and empty texts count as duplicates of each
    other, and texts are never truncated. The schema is unchanged, and empty input produces empty output.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Null and empty texts never match on either side, and neither texts nor items are truncated. Duplicate rows are kept
    or dropped together, and null ids are kept. The schema is unchanged, and empty input produces empty output.
    """
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source, including the null source, reaches its target share.

    Copies keep their id. Within a source, rows with the same id (including null) are sampled the same number of times.
    Null text counts as zero words, and texts are never truncated. The schema is unchanged, and empty input produces
    empty output.
    """
    return mix_sources(docs, MIX_CONFIG)


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, token_dir: str | None = None
) -> DataFrame:
    """Write every row to token files in id order, and return a listing of the rows read back from them.

    Null text is treated as empty, and texts are never truncated. Null ids sort last. Rows that share an id are all
    written, ordered by a hash of their text. Other columns are ignored, and empty input produces empty output.
    """
    return write_and_check_tokens(docs, token_dir)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("token_output", encode),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final listing of encoded documents.

    Each stage writes its output under its own name in ``out_dir`` (by default a new shared directory), and the next
    stage reads it from there. Token files are written to ``tokens``. Rerunning with the same ``out_dir`` resumes from
    the first incomplete stage, so use a different directory for different input.
    """
    base_dir = out_dir or new_checkpoint_path(spark)
    is_complete = True
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{base_dir}/{name}"
        stage_fn = (
            partial(encode, token_dir=f"{base_dir}/tokens")
            if stage is encode
            else stage
        )
        is_complete = is_complete and is_export_complete(spark, path)
        docs = (
            read_export(spark, path, "parquet")
            if is_complete
            else export(stage_fn(spark, docs, sf_dir), path, "parquet")
        )
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token files for training."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "out_dir",
        help="folder for each stage's result and the token files; a stopped run resumes",
    )
    options = parser.parse_args()
    print(
        f"{run(create_session(), options.data_dir, options.out_dir).count()} documents encoded"
    )


if __name__ == "__main__":
    main()
