"""Queries that run each operator with its production settings on the full tables in a data directory."""

from __future__ import annotations

import hashlib
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    struct,
    transform,
)

from indexpanel.llm.chat import Template, format_chats
from indexpanel.llm.chat_digests import digest_chats
from indexpanel.llm.decontamination import mark_contaminated
from indexpanel.llm.html_text import extract_main_text
from indexpanel.llm.jaccard_join import jaccard_join
from indexpanel.llm.language import identify_language, fit_language_prototypes
from indexpanel.llm.mixing import Recipe, plan_mix
from indexpanel.llm.product_codes import encode_vectors, train_codebooks
from indexpanel.llm.quality_model import fit_quality_model, score_quality
from indexpanel.llm.quality_rules import apply_quality_rules
from indexpanel.llm.secrets import BASE_RULES, DEFAULT_RULES, find_secrets
from indexpanel.llm.spelling import group_spellings, extract_words
from indexpanel.llm.substring_dedup import remove_repeated_passages
from indexpanel.llm.text_measures import (
    n_dup_lines,
    n_repeat_words,
    n_symbols,
    n_words,
    word_chars,
)
from indexpanel.llm.token_files import read_documents, write_token_files
from indexpanel.llm.tokenising import load_vocabulary
from indexpanel.operators.joins import adaptive_join
from indexpanel.runtime import materialise, new_checkpoint_path
from indexpanel.sources.exports import new_edition
from indexpanel.sources.tables import table_path

MIX_CONFIG = Recipe(weights=(3, 1, 2), total_share=1.5, max_repeats=2)
QUALITY_THRESHOLD = 0.7
TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 1


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of those found by the base rules.

    Base rules report the whole match, so the span of an assignment starts at the variable name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    rules = [
        rule._replace(whole_match=rule.kind in base_kinds) for rule in DEFAULT_RULES
    ]
    return find_secrets(load(spark, data_dir, "documents"), rules).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (five-word shingles, Jaccard threshold 0.8)."""
    return jaccard_join(load(spark, data_dir, "documents")).select(
        "doc_id", "class_id", "n_links"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the data mix, with its source's size and target."""
    plan_df = plan_mix(load(spark, data_dir, "documents"), MIX_CONFIG)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the documents that overlap with the benchmark, and identify the closest matching item."""
    return mark_contaminated(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )


def chat_digests(turns: DataFrame, **options) -> DataFrame:
    """Format conversations, passing ``options`` to :func:`format_chats`, and return digests of the parsed output."""
    return digest_chats(
        format_chats(turns, **options), options.get("template", Template())
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit language prototypes on the 75% training split, and predict the language of every document."""
    documents = load(spark, data_dir, "documents")
    predictions_df = identify_language(
        documents, fit_language_prototypes(documents.filter(~_is_held_out()))
    )
    return predictions_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        col("language.name").alias("lang_pred"),
        "language.score",
    )


def predict_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality model on the 75% training split of the labels, and score every document."""
    documents = load(spark, data_dir, "documents")
    model = fit_quality_model(
        documents, load(spark, data_dir, "labels").filter(~_is_held_out())
    )
    score = col("quality_score")
    predicted = (score >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return score_quality(documents, model).select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score"), predicted
    )


def tokenise_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, length and checksum."""
    return write_and_check_tokens(load(spark, data_dir, "documents"))


def write_and_check_tokens(
    documents: DataFrame, out_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files to ``out_dir`` (by default a new shared directory) and list the documents read back from them.

    Existing token files are replaced. ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    spark = documents.sparkSession
    path = out_dir or new_checkpoint_path(spark)
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with new_edition(spark, path) as staging_path:
        write_token_files(
            documents,
            staging_path,
            load_vocabulary(tokenizer_path, END_ID, by_word=True),
        )
    stored_df = read_documents(spark, path, as_bytes=True)
    return stored_df.select(
        col("key").alias("doc_id"), "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    articles = extract_main_text(load(spark, data_dir, "pages"))
    return articles.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def check_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, whether it is too short or repetitive, and whether it passes all rules."""
    measures = (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)
    quality_df = apply_quality_rules(
        load(spark, data_dir, "documents"), report=measures
    ).select("doc_id", "quality.*")
    base_failed = (col("n_words") < 50) | (2 * col("n_repeat_words") > col("n_words"))
    measure_names = [measure.__name__ for measure in measures]
    return quality_df.select(
        "doc_id", *measure_names, base_failed.alias("base_failed"), "kept"
    )


def compress_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train codebooks on all embeddings, and return each one's code, quantisation error and its label's total error."""
    return code_report(load(spark, data_dir, "embeddings"))


def code_report(embeddings: DataFrame) -> DataFrame:
    """Quantise ``embeddings``, and return their hexadecimal codes, their errors and a digest of the codebooks."""
    codebooks = train_codebooks(embeddings)
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.entries.ravel())).encode()
    ).hexdigest()
    hex_code = array_join(
        transform("code.entries", lambda entry: lpad(lower(F.hex(entry)), 2, "0")), ""
    )
    encoded_df = encode_vectors(embeddings, codebooks)
    codes_df = materialise(
        encoded_df.select(
            "vec_id",
            hex_code.alias("code"),
            "code.error",
            struct("label").alias("group"),
        )
    )
    label_errors_df = codes_df.groupBy("group").agg(F.sum("error").alias("label_error"))
    return adaptive_join(codes_df, label_errors_df, ["group"]).select(
        "vec_id", "code", "error", "label_error", lit(digest).alias("codebooks_sha256")
    )


def deduplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word sequences that appear in an earlier document, and return a digest of each remaining text."""
    deduplicated_df = remove_repeated_passages(load(spark, data_dir, "documents"))
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every recurring word in the documents to its canonical spelling."""
    return group_spellings(extract_words(load(spark, data_dir, "documents")))


def _is_held_out() -> Column:
    """Flag the 25% of documents that are held out from training to evaluate model accuracy."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
