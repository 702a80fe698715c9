"""Format conversations as training text with a loss mask, and parse that text back, using native Spark expressions.

Consecutive turns with the same role are merged into one block::

    <turn>user<text>Hello.<next>Anyone there?</turn>
    <turn>assistant<text>Yes.</turn>

Roles and texts are escaped by doubling each backslash and inserting a backslash after the first character of any
marker. This prevents content from being parsed as a marker, so the turns can be recovered exactly.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    floor,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
)

from indexpanel.llm.rows import filter_by_keys
from indexpanel.operators.ranking import rank_within_group
from indexpanel.runtime import materialise

# Each segment receives its own turns plus one adjacent turn on each side, to detect blocks that cross its boundaries.
_BEFORE, _OWN, _AFTER = -1, 0, 1


@dataclass(frozen=True)
class Template:
    """Markers that delimit a block: before the role, before the first text, between texts, and after the last text."""

    start: str = "<turn>"
    body: str = "<text>"
    separator: str = "<next>"
    end: str = "</turn>"

    def __post_init__(self):
        markers = astuple(self)
        if any(
            len(marker) < 2 or "\\" in marker or marker[0] == "\n" for marker in markers
        ):
            raise ValueError(
                "A marker needs two characters, no backslash and no line break at its start"
            )
        overlap = {marker[0] for marker in markers} & set(
            "".join(marker[1:] for marker in markers)
        )
        if overlap or any(
            marker in other for marker, other in permutations(markers, 2)
        ):
            raise ValueError(
                "No marker may contain another, or the character with which one begins"
            )

    def opening(self, role: Column) -> Column:
        return concat(lit(self.start), self.escape(role), lit(self.body))

    def escape(self, text: Column) -> Column:
        marker_patterns = (
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
            for marker in astuple(self)
        )
        return regexp_replace(text, "|".join([r"\\", *marker_patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")


def format_chats(
    turns: DataFrame,
    template: Template = Template(),
    *,
    trained_roles: Sequence[str] = ("assistant",),
    segment_turns: int = 1024,
) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` rows as ``(conv_id, segment, n_segments, open_role, text, loss_spans)``.

    ``loss_spans`` holds the half-open ``(start, end)`` code point offsets of every text whose role is in
    ``trained_roles``. Conversations are split into segments of ``segment_turns`` turns, so no task has to hold an
    entire long conversation. Concatenating the segments in order yields the same text for any segment size. If a
    segment continues the previous segment's last block, ``open_role`` is the role of that block.

    Null roles and texts are treated as empty strings, and texts are never truncated. Null turns sort last, ties are
    broken by role and text, and duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input returns no rows.
    """
    turn = struct(
        col("turn").isNull().alias("is_last"),
        "turn",
        *(coalesce(col(name), lit("")).alias(name) for name in ("role", "text")),
    )
    rows = _split_into_segments(
        turns.select(struct("conv_id").alias("chat"), turn.alias("turn")), segment_turns
    )
    prev_turn, own_turn, next_turn = (
        when(col("side") == side, col("turn")) for side in (_BEFORE, _OWN, _AFTER)
    )
    segments = rows.groupBy("chat", "segment", "n_segments").agg(
        _merge_consecutive_turns(sort_array(collect_list(own_turn))).alias("blocks"),
        F.max(prev_turn.role).alias("role_before"),
        F.max(next_turn.role).alias("role_after"),
    )

    def render_pieces(block: Column, index: Column) -> Column:
        is_open = (index == 0) & block.role.eqNullSafe(col("role_before"))
        stays_open = (index == size("blocks") - 1) & block.role.eqNullSafe(
            col("role_after")
        )
        return _render_block(block, is_open, stays_open, template, trained_roles)

    text = array_join(
        transform(
            "pieces", lambda piece: concat(piece.before, piece.text, piece.after)
        ),
        "",
    )
    return segments.withColumn(
        "pieces", flatten(transform("blocks", render_pieces))
    ).select(
        "chat.conv_id",
        "segment",
        "n_segments",
        when(col("blocks")[0].role == col("role_before"), col("role_before")).alias(
            "open_role"
        ),
        text.alias("text"),
        _compute_loss_spans(col("pieces")).alias("loss_spans"),
    )


def parse_turns(
    text: Column, template: Template = Template(), open_role: Column | None = None
) -> Column:
    """Parse text into an array of ``(role, text)``, one per original turn. Pass ``open_role`` for a single segment."""
    if open_role is not None:
        with_header = concat(
            template.opening(open_role), substr(text, lit(len(template.separator) + 1))
        )
        text = coalesce(with_header, text)

    def parse_block(block: Column) -> Column:
        content = substring_index(block, template.end, 1)
        role = template.unescape(substring_index(block, template.body, 1))
        texts = split(
            split(content, re.escape(template.body), 2)[1],
            re.escape(template.separator),
        )
        return transform(
            texts,
            lambda part: struct(
                role.alias("role"), template.unescape(part).alias("text")
            ),
        )

    blocks = F.filter(split(text, re.escape(template.start)), lambda block: block != "")
    return flatten(transform(blocks, parse_block))


def extract_loss_text(
    text: Column, loss_spans: Column, template: Template = Template()
) -> Column:
    """Unescape the text covered by the loss mask and concatenate it without a separator."""
    parts = transform(
        loss_spans,
        lambda span: template.unescape(
            text.substr(span.start + 1, span.end - span.start)
        ),
    )
    return array_join(parts, "")


def _split_into_segments(rows: DataFrame, segment_turns: int) -> DataFrame:
    unsplit = rows.selectExpr(
        "chat", "turn", "0L AS segment", "1L AS n_segments", f"{_OWN} AS side"
    )
    long_chats = materialise(
        rows.groupBy("chat").count().filter(col("count") > segment_turns).select("chat")
    )
    if not long_chats.count():
        return unsplit
    # Duplicate turns can be in any order; using the input partition ID as a tiebreaker lets the sort distribute them.
    long_rows = filter_by_keys(
        rows.withColumn("origin", spark_partition_id()),
        col("chat"),
        long_chats,
        "left_semi",
    )
    side = col("side")
    neighbour_pos = col("position") - col("side")
    own_segment, target_segment = (
        floor((pos - 1) / segment_turns) for pos in (col("position"), neighbour_pos)
    )
    segments = (
        rank_within_group(long_rows, ["chat"], ["turn", "origin"])
        .withColumn("side", explode(lit([_BEFORE, _OWN, _AFTER])))
        .filter(
            (side == _OWN)
            | (
                (target_segment != own_segment)
                & neighbour_pos.between(1, col("group_size"))
            )
        )
        .select(
            "chat",
            "turn",
            target_segment,
            ceil(col("group_size") / segment_turns),
            "side",
        )
    )
    return filter_by_keys(unsplit, col("chat"), long_chats, "left_anti").union(segments)


def _merge_consecutive_turns(turns: Column) -> Column:
    def append_turn(blocks: Column, turn: Column) -> Column:
        last_block = try_element_at(blocks, lit(-1))
        is_same_role = last_block.role == turn.role
        texts = when(
            is_same_role, concat(last_block.texts, array(turn.text))
        ).otherwise(array(turn.text))
        closed_blocks = when(
            is_same_role, F.slice(blocks, 1, size(blocks) - 1)
        ).otherwise(blocks)
        return concat(
            closed_blocks, array(struct(turn.role.alias("role"), texts.alias("texts")))
        )

    return aggregate(
        turns,
        array().cast("array<struct<role: string, texts: array<string>>>"),
        append_turn,
    )


def _render_block(
    block: Column,
    is_open: Column,
    stays_open: Column,
    template: Template,
    trained_roles: Sequence[str],
) -> Column:
    """Return each escaped text in a block with its leading and trailing markers."""

    def render_piece(text: Column, index: Column) -> Column:
        opens_block = (index == 0) & ~is_open
        closes_block = (index == size(block.texts) - 1) & ~stays_open
        return struct(
            when(opens_block, template.opening(block.role))
            .otherwise(template.separator)
            .alias("before"),
            template.escape(text).alias("text"),
            when(closes_block, template.end + "\n").otherwise("").alias("after"),
            block.role.isin(*trained_roles).alias("trained"),
        )

    return transform(block.texts, render_piece)


def _compute_loss_spans(pieces: Column) -> Column:
    def accumulate(acc: Column, piece: Column) -> Column:
        start = acc.length + length(piece.before)
        end = start + length(piece.text)
        span = array(struct(start.alias("start"), end.alias("end")))
        spans = when(piece.trained, concat(acc.spans, span)).otherwise(acc.spans)
        return struct((end + length(piece.after)).alias("length"), spans.alias("spans"))

    initial = struct(
        lit(0).alias("length"),
        array().cast("array<struct<start: int, end: int>>").alias("spans"),
    )
    return aggregate(pieces, initial, accumulate, lambda acc: acc.spans)
