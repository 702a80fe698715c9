"""Build a distributed index of passages by hash key (:mod:`indexpanel.llm.cgk`) and generate probes to query it.

Long passages are split into segments, since a match within the maximum edit ratio has at least one segment within that
ratio too. The index is a DataFrame of any size. Tasks receive only two bounded-size filters, which select the windows
to embed (:mod:`indexpanel.llm.window_filter`) and the keys to shuffle.

Passages with a common prompt share keys, so every text containing that prompt would join with all of them. These *hot
buckets* are refined using each segment's rarest unigrams and bigrams. A segment gets one more n-gram than its allowed
number of edits, so every match keeps at least one intact. A window that falls into a hot bucket joins only with
segments that have an indexed n-gram near that window.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, ceil, col, explode, floor, lit, sequence

from indexpanel.llm.arrays import (
    dense_ids,
    coalesce_batches,
    rolling_hashes,
    slice_by_size,
)
from indexpanel.llm.cgk import (
    MAX_PASSAGE_WORDS,
    LengthBand,
    Sequences,
    max_allowed_edits,
    build_length_bands,
)
from indexpanel.llm.sieve import BloomFilter
from indexpanel.llm.window_filter import WindowFilter
from indexpanel.operators.joins import broadcast_if_small, join_summary
from indexpanel.runtime import materialise, run_concurrently

# Probe positions within a text are quantised to blocks of this many words.
STRETCH = 64

# A bucket with more entries than this is considered hot.
CROWDED_BUCKET = 8

_WORDS_PER_TASK, _WORDS_AT_ONCE = 200_000, 20_000
_ENTRY = "key bigint, item bigint, piece bigint, offset bigint"

Batches = Iterator[pa.RecordBatch]


class IndexProber(NamedTuple):
    """Task-side filters over the index's short word n-grams and its keys. Hot bucket keys are stored bit-inverted."""

    windows: WindowFilter
    keys: BloomFilter
    has_crowds: bool

    def probes(self, texts: Sequences) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, position block and key of each distinct candidate match, sorted by text."""
        candidates = [
            _deduplicate_probes(texts, np.zeros(0, int), np.zeros(0, np.uint64))
        ]
        hot_starts = []
        for band, starts in self.windows.promising(texts):
            for chunk, keys in band.walks.keys(texts, starts):
                hits = self.keys.passing(keys.ravel())
                candidates.append(
                    _deduplicate_probes(
                        texts, starts[chunk][hits % keys.shape[1]], keys.take(hits)
                    )
                )
                if self.has_crowds:
                    hot_starts.append(
                        starts[chunk][
                            np.unique(self.keys.passing(~keys.ravel()) % keys.shape[1])
                        ]
                    )
        if hot_starts:
            positions = _expand_positions(
                np.concatenate(hot_starts), 2 * MAX_PASSAGE_WORDS, len(texts.symbols)
            )
            for ngram_hashes in (
                rolling_hashes(texts.symbols, ngram_size)[positions]
                for ngram_size in (1, 2)
            ):
                hits = self.keys.passing(ngram_hashes)
                candidates.append(
                    _deduplicate_probes(texts, positions[hits], ngram_hashes[hits])
                )
        positions, keys = _deduplicate_probes(
            texts, *map(np.concatenate, zip(*candidates))
        )
        text_ids = texts.owners(positions)
        return (
            text_ids,
            (positions - texts.offsets[text_ids]) // STRETCH,
            keys.view(np.int64),
        )


class PassageIndex(NamedTuple):
    """A passage index. ``entries`` has ``size`` rows of ``key``, ``item`` and word ``offset`` within the item."""

    entries: DataFrame
    size: int
    prober: IndexProber


def build_passage_index(
    items_df: DataFrame, max_edit_share: float, recall: float, seed: int
) -> PassageIndex:
    """Build an index from a materialised DataFrame of numeric ``item`` IDs and their ``symbols``."""
    segments_df = _split_into_segments(items_df)
    counts_by_length = dict(segments_df.groupBy(F.size("symbols")).count().collect())
    total_words = sum(length * count for length, count in counts_by_length.items())
    bands = build_length_bands(counts_by_length, max_edit_share, recall, seed)
    segments_df = segments_df.repartition(
        max(math.ceil(total_words / _WORDS_PER_TASK), 1)
    )

    entries = materialise(
        segments_df.mapInArrow(partial(_index_segments, bands), _ENTRY)
    )
    hot_keys_df = materialise(
        entries.groupBy("key")
        .count()
        .filter(col("count") > CROWDED_BUCKET)
        .select("key")
    )
    if has_hot_keys := hot_keys_df.count() > 0:
        entries = materialise(
            _refine_hot_buckets(
                entries, broadcast_if_small(hot_keys_df), segments_df, max_edit_share
            )
        )
    num_entries = entries.count()
    keys_df = entries.select("key").union(hot_keys_df.select(bitwise_not("key")))
    filter_builders = partial(
        WindowFilter.of, segments_df, counts_by_length, bands
    ), partial(BloomFilter.of, keys_df, num_entries)
    return PassageIndex(
        entries.drop("piece"),
        num_entries,
        IndexProber(
            *run_concurrently(items_df.sparkSession, filter_builders), has_hot_keys
        ),
    )


def _split_into_segments(items_df: DataFrame) -> DataFrame:
    """Split each item into evenly sized segments, each identified by the offset of its first word."""
    num_words = F.size("symbols").cast("bigint")
    num_segments = ceil(num_words / MAX_PASSAGE_WORDS)
    start, stop = (
        floor(boundary * num_words / num_segments)
        for boundary in (col("number") - 1, col("number"))
    )
    exploded_df = items_df.filter(num_words > 0).select(
        "item", "symbols", explode(sequence(lit(1), num_segments)).alias("number")
    )
    symbols = F.slice("symbols", (start + 1).cast("int"), (stop - start).cast("int"))
    return exploded_df.select("item", start.alias("piece"), symbols.alias("symbols"))


def _refine_hot_buckets(
    entries: DataFrame,
    hot_keys_df: DataFrame,
    segments_df: DataFrame,
    max_edit_share: float,
) -> DataFrame:
    """Replace hot bucket entries with rare n-gram entries.

    Segments are range-partitioned by bucket so that n-gram frequencies are measured among similar segments.
    """
    hot_entries_df, other_entries_df = (
        join_summary(entries, hot_keys_df, ["key"], how)
        for how in ("left_semi", "left_anti")
    )
    hot_segments_df = (
        hot_entries_df.groupBy("item", "piece")
        .agg(F.min("key").alias("crowd"))
        .join(segments_df, ["item", "piece"])
    )
    partitioned_df = hot_segments_df.repartitionByRange(
        "crowd", "item"
    ).sortWithinPartitions("crowd", "item", "piece")
    return other_entries_df.unionByName(
        partitioned_df.mapInArrow(partial(_index_rare_ngrams, max_edit_share), _ENTRY)
    )


def _build_entry_batch(
    rows: pa.RecordBatch, segments: Sequences, places: np.ndarray, keys: np.ndarray
) -> pa.RecordBatch:
    segment_ids = segments.owners(places)
    item_ids, segment_offsets = (
        rows[name].to_numpy()[segment_ids] for name in ("item", "piece")
    )
    word_offsets = segment_offsets + places - segments.offsets[segment_ids]
    return pa.record_batch(
        {
            "key": keys.view(np.int64),
            "item": item_ids,
            "piece": segment_offsets,
            "offset": word_offsets,
        }
    )


def _index_segments(bands: list[LengthBand], batches: Batches) -> Batches:
    for batch in batches:
        for row_slice in slice_by_size(
            batch["symbols"].value_lengths().to_numpy(), _WORDS_AT_ONCE
        ):
            segments = Sequences.from_lists(batch["symbols"][row_slice])
            lengths = np.diff(segments.offsets)
            for band in bands:
                segment_ids = np.flatnonzero(
                    (lengths >= band.width) & (lengths <= band.longest)
                )
                starts = np.union1d(
                    segments.offsets[segment_ids],
                    segments.offsets[segment_ids + 1] - band.width,
                )
                for chunk, keys in band.walks.keys(segments, starts):
                    yield _build_entry_batch(
                        batch[row_slice],
                        segments,
                        np.repeat(starts[chunk], len(keys)),
                        keys.T.ravel(),
                    )


def _deduplicate_probes(
    texts: Sequences, places: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Round each position down to its block start and return the distinct position-key pairs, sorted by position."""
    places = places - (places - texts.offsets[texts.owners(places)]) % STRETCH
    unique_indices = np.unique(places << 32 | dense_ids(keys), return_index=True)[1]
    return places[unique_indices], keys[unique_indices]


def _expand_positions(places: np.ndarray, radius: int, total: int) -> np.ndarray:
    start_counts, end_counts = (
        np.bincount(np.clip(places + shift, 0, total), minlength=total + 1)
        for shift in (-radius, radius)
    )
    return np.flatnonzero(np.cumsum(start_counts - end_counts))


def _index_rare_ngrams(max_edit_share: float, batches: Batches) -> Batches:
    for batch in coalesce_batches(batches, 8 * _WORDS_PER_TASK):
        segments = Sequences.from_lists(batch["symbols"])
        ngram_hashes = np.stack(
            [rolling_hashes(segments.symbols, ngram_size) for ngram_size in (1, 2)]
        )
        unigram_freqs, bigram_freqs = (
            np.bincount(ids)[ids] / len(ids) for ids in map(dense_ids, ngram_hashes)
        )
        # For a bigram seen only once, use the frequency expected if its two words were independent.
        bigram_freqs += unigram_freqs * np.roll(unigram_freqs, -1) - 1 / len(
            unigram_freqs
        )
        selected = [
            (start + position, is_bigram)
            for start, stop in pairwise(segments.offsets.tolist())
            for position, is_bigram in _select_rarest_ngrams(
                unigram_freqs[start:stop], bigram_freqs[start:stop], max_edit_share
            )
        ]
        positions, is_bigram = np.array(selected).T
        yield _build_entry_batch(
            batch, segments, positions, ngram_hashes[is_bigram, positions]
        )


def _select_rarest_ngrams(
    words: np.ndarray, bigram_freqs: np.ndarray, max_edit_share: float
) -> Iterator[tuple[int, int]]:
    """Yield ``(position, is_bigram)`` for the non-overlapping n-grams with the lowest total frequency.

    ``words`` holds the unigram frequency at each position.
    """
    cost_tables = []
    min_cost = np.zeros(len(words) + 1)
    for _ in range(max_allowed_edits(len(words), max_edit_share) + 1):
        cost_by_end = np.full((len(min_cost), 2), np.inf)
        cost_by_end[1:, 0], cost_by_end[2:, 1] = (
            min_cost[:-1] + words,
            min_cost[:-2] + bigram_freqs[:-1],
        )
        cost_tables.append(cost_by_end)
        min_cost = np.minimum.accumulate(cost_by_end.min(axis=1))
    position = len(words)
    for cost_by_end in reversed(cost_tables):
        end, is_bigram = divmod(int(cost_by_end[: position + 1].argmin()), 2)
        position = end - 1 - is_bigram
        yield position, is_bigram
