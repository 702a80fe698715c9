"""Prefilter a text's windows to those that could be part of a quotation, so that only candidates are embedded.

One edit changes at most n word n-grams, so a quotation shares a known minimum number of bigrams and trigrams with its
passage. A large benchmark contains almost every common bigram, so ordinary prose would meet that threshold by chance.
Passages are therefore hashed into groups, each for one length band, and a window must meet it within a single group.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from indexpanel.llm.arrays import (
    sizes_to_offsets,
    offsets_to_parent_indices,
    rolling_hashes,
)
from indexpanel.llm.cgk import MAX_PASSAGE_WORDS, LengthBand, Sequences
from indexpanel.llm.sieve import GROUPS, GroupedBloomFilter


class WindowFilter(NamedTuple):
    """Grouped Bloom filter of all passage n-grams. Band ``n`` uses groups ``edges[n]:edges[n + 1]``."""

    bands: list[LengthBand]
    edges: np.ndarray
    runs: GroupedBloomFilter

    @staticmethod
    def of(
        passages: DataFrame, length_counts: Mapping[int, int], bands: list[LengthBand]
    ) -> WindowFilter:
        """Build the filter from passage ``symbols`` and counts per length. Bands are allocated groups by word count."""
        band_words = [
            sum(
                n * length_counts.get(n, 0) for n in range(band.width, band.longest + 1)
            )
            for band in bands
        ]
        edges = sizes_to_offsets(band_words) * (GROUPS - len(bands)) // max(
            sum(band_words), 1
        ) + np.arange(len(bands) + 1)
        hashed = passages.select("symbols", xxhash64("symbols").alias("draw"))
        ngrams = hashed.mapInArrow(
            partial(_extract_ngrams, [band.longest for band in bands], edges),
            "hash long, group long",
        )
        return WindowFilter(
            bands, edges, GroupedBloomFilter.of(ngrams, 2 * sum(band_words))
        )

    def promising(self, texts: Sequences) -> Iterator[tuple[LengthBand, np.ndarray]]:
        """Yield each band with the start offsets of windows that match enough n-grams in one of its groups."""
        ngram_sizes = {n for band in self.bands for n in _ngram_sizes(band.width)}
        counts = {
            n: _NgramCounts.of(self.runs.groups(rolling_hashes(texts.symbols, n)))
            for n in ngram_sizes
        }
        for band, start, stop in zip(self.bands, self.edges, self.edges[1:]):
            yield band, _find_candidates(texts, counts, band, slice(start, stop))


class _NgramCounts(NamedTuple):
    """Prefix sums of n-gram hits: ``before`` (any group) is indexed by position, and ``by_group`` by hit count."""

    before: np.ndarray
    by_group: np.ndarray

    @staticmethod
    def of(group_masks: np.ndarray) -> _NgramCounts:
        is_hit = group_masks != 0
        flags = np.unpackbits(
            np.pad(group_masks[is_hit], (1, 0)).view(np.uint8), bitorder="little"
        )
        # Sum eight one-byte counters as a single uint64. Carries cancel out in the difference across a window.
        by_group = flags.reshape(-1, GROUPS).view(np.uint64).cumsum(axis=0)
        return _NgramCounts(
            np.cumsum(np.pad(is_hit, (1, MAX_PASSAGE_WORDS)), dtype=np.int32), by_group
        )

    def between(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Count n-gram hits per group in each window. Windows must span fewer than 256 positions."""
        at_start, at_stop = (
            self.by_group.take(self.before.take(positions), axis=0)
            for positions in (starts, stops)
        )
        return (at_stop - at_start).view(np.uint8)


def _ngram_sizes(width: int) -> range:
    return range(min(width, 2), min(width, 3) + 1)


def _find_candidates(
    texts: Sequences,
    counts: Mapping[int, _NgramCounts],
    band: LengthBand,
    groups: slice,
) -> np.ndarray:
    """Return candidate window starts. The cheap count across all groups runs first, then the per-group count."""
    num_symbols = len(texts.symbols)
    thresholds = {
        n: band.width - n + 1 - n * band.most_edits for n in _ngram_sizes(band.width)
    }
    passes_overall = np.ones(num_symbols, bool)
    for n, min_hits in thresholds.items():
        prefix_sums = counts[n].before
        passes_overall &= (
            prefix_sums[band.width - n + 1 :][:num_symbols] - prefix_sums[:num_symbols]
            >= min_hits
        )
    starts = np.flatnonzero(passes_overall)
    ends = np.minimum(starts + band.width, texts.offsets[texts.owners(starts) + 1])
    passes_by_group = True
    for n, min_hits in thresholds.items():
        passes_by_group &= (
            counts[n].between(starts, np.maximum(ends - n + 1, starts))[:, groups]
            >= min_hits
        )
    return starts[passes_by_group.any(axis=1)]


def _extract_ngrams(
    longest: list[int], edges: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        passages = Sequences.from_lists(batch["symbols"])
        lengths = np.diff(passages.offsets)
        parent_indices = offsets_to_parent_indices(passages.offsets)
        band_indices = np.searchsorted(longest, lengths)
        groups = (
            edges[band_indices]
            + batch["draw"].to_numpy() % np.diff(edges)[band_indices]
        )
        remaining = passages.offsets[parent_indices + 1] - np.arange(
            len(parent_indices)
        )
        for n, mask in (
            (1, lengths[parent_indices] == 1),
            (2, remaining >= 2),
            (3, remaining >= 3),
        ):
            hashes = rolling_hashes(passages.symbols, n)[mask].view(np.int64)
            yield pa.record_batch(
                {"hash": hashes, "group": groups[parent_indices[mask]]}
            )
