"""Detect documents that contain an exact or approximate match of a benchmark item.

1. Index the benchmark items by their random-walk keys (:mod:`indexpanel.llm.passage_index`).
2. Scan the corpus once, regardless of benchmark size, keeping candidate documents whose keys may be in the index.
3. Join on the keys to find the candidate items and their approximate start positions in each document.
4. Verify each candidate by computing the exact edit distance between the full item and the text at those positions.

Clean texts are never shuffled, and the benchmark is never collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
)

from indexpanel.llm.arrays import list_array
from indexpanel.llm.cgk import Sequences, max_allowed_edits
from indexpanel.llm.edit_distance import bounded_edit_distance
from indexpanel.llm.passage_index import STRETCH, IndexProber, build_passage_index
from indexpanel.llm.rows import filter_by_keys, row_identity
from indexpanel.llm.texts import map_texts, split_words, sanitise_text
from indexpanel.operators.joins import (
    broadcast_if_small,
    join_summary,
    prefilter_by_keys,
)
from indexpanel.runtime import materialise

# Maximum index size for a broadcast join, in entries of 24 bytes each. A larger index is shuffled, after being
# prefiltered to the candidate documents' keys if there are few of them.
BROADCAST_ENTRIES = 1_000_000

_SUSPECT = "symbols array<bigint>, probes array<struct<stretch: bigint, key: bigint>>"

_IN_WORD = np.array([value >= 0x80 or chr(value).isalnum() for value in range(256)])

# Matches a character from a script written without spaces (tokenised as its own word), or a non-ASCII punctuation
# mark, symbol or space.
_WORD_BREAK = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])|[^\pL\pN\pM\x00-\x7f]"


@dataclass(frozen=True)
class MatchConfig:
    """Fuzzy matching parameters. A passage matches an item within ``max_edit_share`` word edits per word of the item.

    Case and punctuation are ignored, and items too short to allow an edit must match exactly. ``recall`` is the
    probability of finding a match with the maximum allowed edits; exact matches are always found.
    """

    max_edit_share: float = 0.2
    recall: float = 0.99
    seed: int = 0

    def __post_init__(self):
        if not (0 <= self.max_edit_share < 0.5 and 0 < self.recall < 1):
            raise ValueError(
                "The edit share must be in [0, 0.5) and the recall in (0, 1)"
            )


def mark_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``key``, ``contaminated`` and ``n_items``, plus the best match's ``item_id`` and ``edits``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Items are deduplicated by text, and ties are broken by
    the lowest ID. Null and empty texts never match on either side, and an empty benchmark leaves all rows clean. Texts
    and items are never truncated. Duplicate rows and rows with null keys are preserved, and other columns are ignored.
    """
    matches = _find_matches(documents, benchmark, config, key, text).distinct()
    summary = matches.groupBy("row").agg(
        count("*").alias("items"), F.min(struct("edits", "item_id")).alias("best")
    )
    return join_summary(
        documents.select(row_identity(key, text).alias("row")), summary, ["row"], "left"
    ).select(
        col("row.key").alias(key),
        col("items").isNotNull().alias("contaminated"),
        coalesce("items", lit(0)).alias("n_items"),
        "best.item_id",
        "best.edits",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Filter out the rows that :func:`mark_contaminated` would flag, leaving all columns unchanged."""
    matches = _find_matches(documents, benchmark, config, key, text)
    return filter_by_keys(
        documents, row_identity(key, text), matches.select("row"), "left_anti"
    )


def texts_to_symbols(texts: pa.Array) -> Sequences:
    """Tokenise each text into lower-case alphanumeric words and hash each word to a symbol."""
    words = split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), _WORD_BREAK, r" \1 "), _IN_WORD
    )
    return Sequences(words.hashes() | np.uint64(1), words.offsets)


def _find_matches(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig, key: str, text: str
) -> DataFrame:
    """Return ``(row, item, item_id, edits)``, where ``item`` is a surrogate key for each distinct benchmark text."""
    deduped = benchmark.groupBy(sanitise_text("text").alias("text")).agg(
        F.min("item_id").alias("item_id")
    )
    symbols = map_texts(
        lambda texts: texts_to_symbols(texts).to_lists(), "text", "array<bigint>"
    ).alias("symbols")
    items = materialise(
        deduped.select("item_id", symbols).withColumn(
            "item", monotonically_increasing_id()
        )
    )
    index = build_passage_index(
        items, config.max_edit_share, config.recall, config.seed
    )

    probe_result = map_texts(partial(_probe_index, index.prober), text, _SUSPECT).alias(
        "found"
    )
    hits = documents.select(row_identity(key, text).alias("row"), probe_result).filter(
        size("found.probes") > 0
    )
    candidate_docs = materialise(
        hits.select("row", "found.*", monotonically_increasing_id().alias("suspect"))
    )

    probes = candidate_docs.select("suspect", inline("probes"))
    is_small = index.size <= BROADCAST_ENTRIES
    entries = (
        broadcast(index.entries)
        if is_small
        else prefilter_by_keys(index.entries, probes, ["key"]).hint("merge")
    )
    collisions = join_summary(probes, entries, ["key"])
    starts = sort_array(
        collect_set(col("stretch") - ceil(col("offset") / STRETCH))
    ).alias("begins")
    candidates = join_summary(
        collisions.groupBy("suspect", "item").agg(starts),
        broadcast_if_small(items),
        ["item"],
    )

    # Union and sort so each document appears once, before its candidate items, rather than being copied for every item.
    combined = candidate_docs.drop("probes").unionByName(
        candidates, allowMissingColumns=True
    )
    sorted_df = combined.repartition("suspect").sortWithinPartitions(
        "suspect", asc_nulls_first("item")
    )
    schema = sorted_df.select(
        "row", "item", "item_id", lit(None).cast("bigint").alias("edits")
    ).schema
    return sorted_df.mapInArrow(
        partial(_verify_candidates, config.max_edit_share), schema
    )


def _probe_index(prober: IndexProber, texts: pa.Array) -> pa.Array:
    sequences = texts_to_symbols(texts)
    text_indices, window_ids, keys = prober.probes(sequences)
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    symbols = sequences.to_lists().take(
        pa.array(np.arange(len(texts)), mask=np.diff(offsets) == 0)
    )
    probes = list_array(
        offsets, pa.StructArray.from_arrays([window_ids, keys], ["stretch", "key"])
    )
    return pa.StructArray.from_arrays([symbols, probes], ["symbols", "probes"])


def _verify_candidates(
    max_edit_share: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    carryover = []
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch])
        symbols, offsets = Sequences.from_lists(rows["symbols"])
        sequences = np.split(symbols, offsets[1:-1])
        matches = []
        for i, starts in enumerate(rows["begins"].to_pylist()):
            if starts is None:
                doc_idx = i
            elif (
                edits := _min_match_distance(
                    sequences[i], sequences[doc_idx], starts, max_edit_share
                )
            ) is not None:
                matches.append((doc_idx, i, edits))
        carryover = [rows.slice(doc_idx, 1)]
        doc_indices, item_indices, edits = np.array(matches, np.int64).reshape(-1, 3).T
        item_cols = {
            name: rows[name].take(item_indices) for name in ("item", "item_id")
        }
        yield pa.record_batch(
            {"row": rows["row"].take(doc_indices), **item_cols, "edits": edits}
        )


def _min_match_distance(
    item: np.ndarray, text: np.ndarray, starts: list[int], max_edit_share: float
) -> int | None:
    """Return the minimum edit distance of a match beginning near one of the windows in ``starts``, or ``None``."""
    min_edits = None
    max_edits = max_allowed_edits(len(item), max_edit_share)
    for _, group in groupby(
        starts, lambda window_id: window_id // (len(item) // STRETCH + 2)
    ):
        group = list(group)
        margin = max_edits + STRETCH // 2
        start = group[0] * STRETCH - margin
        stop = (group[-1] + 2) * STRETCH + len(item) + margin
        if (
            edits := bounded_edit_distance(item, text[max(start, 0) : stop], max_edits)
        ) is not None:
            min_edits = max_edits = edits
        if min_edits == 0:
            break
    return min_edits
