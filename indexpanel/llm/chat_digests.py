"""Parse formatted conversations and compute checksums for verifying their turns and loss masks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from indexpanel.llm.chat import Template, parse_turns, extract_loss_text

_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
_TEXT_COLUMNS = ("turns", "loss")


def digest_chats(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """Aggregate the segments from ``format_chats`` into one row per ``conv_id``, including null.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_sha256`` hashes all text
    covered by the loss mask. Segments are parsed before any shuffle, but partial SHA-256 digests can't be merged, so
    each hashed string must fit within Spark's 2 GB limit for a single value. Formatting itself has no such limit.
    """
    lines = transform(
        "parsed", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    segments = formatted.withColumns(
        {
            "parsed": parse_turns(col("text"), template, col("open_role")),
            "loss": extract_loss_text(col("text"), col("loss_spans"), template),
        }
    ).withColumns(
        {
            "n_turns": size("parsed").cast("bigint"),
            "turns": array_join(lines, ""),
            "loss_chars": length("loss").cast("bigint"),
            "formatted_chars": length("text").cast("bigint"),
        }
    )

    def concat_segments(name: str) -> Column:
        return array_join(sort_array(collect_list(struct("segment", name)))[name], "")

    # Single-segment conversations need no aggregation, which avoids a second shuffle for nearly all of the text.
    is_single_segment = col("n_segments") == 1
    merged = (
        segments.filter(~is_single_segment)
        .groupBy("conv_id")
        .agg(*map(F.sum, _COUNT_COLUMNS), *map(concat_segments, _TEXT_COLUMNS))
    )
    conversations = (
        segments.filter(is_single_segment)
        .select("conv_id", *_COUNT_COLUMNS, *_TEXT_COLUMNS)
        .union(merged)
    )
    turns_hash, loss_hash = (
        sha2(name, 256).alias(f"{name}_sha256") for name in _TEXT_COLUMNS
    )
    return conversations.select(
        "conv_id", "n_turns", turns_hash, "loss_chars", loss_hash, "formatted_chars"
    )
