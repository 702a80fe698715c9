"""Substring deduplication: remove from each document the passages that appear in an earlier document.

The corpus is split into shards, each with its own index (:mod:`indexpanel.llm.fm_index`). Querying an index with a text
returns its matching statistics, and matches of at least ``window`` words are removed. Querying every shard with every
document would be quadratic, so shards are partitioned by content rather than by document:

1. Texts are split into segments such that equal windows have equal anchors (:mod:`indexpanel.llm.anchors`).
2. A segment whose anchor appears in no other document can't match anything, so it is not shuffled.
3. The remaining segments are shuffled to their anchor's shard, where they are both indexed and used as queries.

A *hot* anchor, such as one in licence boilerplate, would skew its shard. Its segments are therefore matched locally
within each batch of documents, and only the windows with no local match are shuffled, partitioned by their own hash.

Hashes are only used for partitioning. Removal is decided by comparing the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    struct,
    when,
    xxhash64,
)

from indexpanel.llm.anchors import ANCHOR_BITS, AnchoredSegments, split_into_segments
from indexpanel.llm.arrays import (
    dense_ids,
    coalesce_batches,
    list_array,
    sizes_to_offsets,
    concat_ranges,
    rolling_hashes,
    slice_by_size,
)
from indexpanel.llm.fm_index import MAX_STAMP, FMIndex
from indexpanel.llm.rows import materialise_and_release
from indexpanel.llm.texts import TokenisedBatch, iter_chunks, split_words, sanitise_text
from indexpanel.operators.joins import join_summary
from indexpanel.runtime import limit_arrow_batch_size, get_shuffle_partitions

# Approximate bytes of segments per index, and bytes of text segmented at a time.
SHARD_BYTES = 3 << 20
BATCH_BYTES = 2 << 20

# An anchor is hot if it appears in at least this many documents of one batch, or of the corpus, respectively.
CROWD_IN_BATCH, CROWD_IN_CORPUS = 8, 10_000

# A segment to shuffle, with all its spans in one document in ``places``. If ``words`` is null, the spans are matches.
# A span packs its start word index into the upper 32 bits and its exclusive end index into the lower 32.
_SEGMENT_SCHEMA = (
    "route bigint, key bigint, fingerprint bigint, places array<bigint>, words string"
)
_CLEANED_SCHEMA = "key bigint, text string, n_words bigint, n_removed bigint, removed array<struct<start:bigint, end:bigint>>"

Batches = Iterator[pa.RecordBatch]


def remove_repeated_passages(
    documents: DataFrame, window: int = 13, *, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return each row's integer ``key``, deduplicated ``text``, ``n_words``, ``n_removed`` and ``removed``.

    A word is removed if it is part of ``window`` consecutive words that also appear in a document with a smaller key.
    Matching is word for word, case-sensitive and against the original input. The remaining words are joined by single
    spaces. ``removed`` lists the removed spans as ``(start, end)`` word indices, zero-based and end-exclusive.

    A null text is treated as empty, and long texts are never truncated. Rows with the same key, including exact
    duplicates, are all kept and are not deduplicated against each other. Rows with a null key are excluded from
    matching in both directions. Other columns are ignored, and an empty input returns no rows.
    """
    if window < 2:
        raise ValueError("A window needs at least two words")
    spark = documents.sparkSession
    limit_arrow_batch_size(spark)
    texts = documents.select(
        col(key).cast("bigint").alias("key"), sanitise_text(text).alias("text")
    )
    texts = texts.withColumn("fingerprint", xxhash64("text"))

    candidates = _join_document_summary(
        texts, materialise_and_release(_find_shared_anchors(texts, window)), "inner"
    )
    segments = candidates.mapInArrow(
        partial(_extract_shared_segments, window), _SEGMENT_SCHEMA
    )
    shards = segments.repartition(
        get_shuffle_partitions(spark), "route"
    ).sortWithinPartitions("route", "key")
    matches = shards.mapInArrow(
        partial(_search_shards, window), _SEGMENT_SCHEMA
    ).withColumn("place", explode("places"))
    intervals = _aggregate_by_document(matches, collect_set("place").alias("intervals"))
    with_intervals = _join_document_summary(texts, intervals, "left").select(
        "key", "text", "intervals"
    )
    return with_intervals.mapInArrow(
        _remove_intervals, _CLEANED_SCHEMA
    ).withColumnRenamed("key", key)


def _aggregate_by_document(df: DataFrame, *aggregates: Column) -> DataFrame:
    summary = df.groupBy("key", "fingerprint").agg(*aggregates)
    return summary.withColumn("row", struct("key", "fingerprint")).drop(
        "key", "fingerprint"
    )


def _join_document_summary(texts: DataFrame, summary: DataFrame, how: str) -> DataFrame:
    """Join a per-document summary to the texts.

    Both calls reuse one shuffle of the texts. Row order is deterministic, so a retried task forms the same batches.
    """
    keyed_texts = texts.select(struct("key", "fingerprint").alias("row"), "text")
    return (
        join_summary(keyed_texts, summary.hint("merge"), ["row"], how)
        .select("row.*", "*")
        .drop("row")
    )


def _find_shared_anchors(texts: DataFrame, window: int) -> DataFrame:
    """Collect the anchors each document shares with others, split into ``ordinary`` and ``crowded`` (hot).

    Skew is bounded: each batch adds fewer than ``CROWD_IN_BATCH`` rows to an anchor's unsalted group.
    """
    keyed_texts = texts.filter(col("key").isNotNull())
    by_anchor = Window.partitionBy("salted")
    anchors = keyed_texts.mapInArrow(
        partial(_extract_anchors, window),
        "key bigint, fingerprint bigint, salted bigint",
    )
    with_counts = anchors.withColumns(
        {"rows": count("*").over(by_anchor), "holders": count("key").over(by_anchor)}
    )
    anchor = col("salted").bitwiseAND((1 << ANCHOR_BITS) - 1)
    doc_count = col("holders")
    is_hot = (
        (col("salted") != anchor)
        | (doc_count < col("rows"))
        | (doc_count >= CROWD_IN_CORPUS)
    )
    return _aggregate_by_document(
        with_counts.filter(col("key").isNotNull() & (col("rows") > 1)),
        collect_set(when(~is_hot, anchor)).alias("ordinary"),
        collect_set(when(is_hot, anchor)).alias("crowded"),
    )


def _tokenise_batches(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, TokenisedBatch]]:
    for batch in batches:
        for chunk in iter_chunks(batch["text"], BATCH_BYTES):
            yield batch[chunk], split_words(batch["text"][chunk])


def _extract_anchors(window: int, batches: Batches) -> Batches:
    """Yield each document's distinct anchors.

    Anchors that are hot within a batch are salted in their unused high bits. An unsalted marker row with a null key
    flags each of them as hot for the other documents that contain it.
    """
    for batch, words in _tokenise_batches(batches):
        segments = split_into_segments(words.hashes(), words.offsets, window)
        row_indices = np.searchsorted(words.offsets, segments.starts, "right") - 1
        anchors, anchor_ids = np.unique(segments.anchors, return_inverse=True)
        pairs = np.sort(row_indices << 32 | anchor_ids)
        row_indices, anchor_ids = np.divmod(
            pairs[np.diff(pairs, prepend=-1) != 0], 1 << 32
        )
        is_hot = np.bincount(anchor_ids, minlength=len(anchors)) >= CROWD_IN_BATCH
        salt = (_row_hashes(batch).sum() | 1) << ANCHOR_BITS
        yield pa.record_batch(
            {
                **_take_row_ids(batch, row_indices),
                "salted": (anchors | is_hot * salt)[anchor_ids],
            }
        )
        yield pa.record_batch(
            {
                **_take_row_ids(batch, pa.nulls(is_hot.sum(), pa.int64())),
                "salted": anchors[is_hot],
            }
        )


def _row_hashes(batch: pa.RecordBatch) -> np.ndarray:
    return batch["key"].to_numpy() ^ batch["fingerprint"].to_numpy()


def _take_row_ids(
    batch: pa.RecordBatch, indices: np.ndarray | pa.Array
) -> dict[str, pa.Array]:
    return {name: batch[name].take(indices) for name in ("key", "fingerprint")}


def _extract_shared_segments(window: int, batches: Batches) -> Batches:
    """Yield the segments that need shuffling, and the local matches among segments with hot anchors."""
    for batch, words in _tokenise_batches(batches):
        segments = split_into_segments(words.hashes(), words.offsets, window)
        documents = batch.append_column("places", pa.repeat([0], len(batch)))
        ordinary, hot = (
            _build_segment_batch(
                documents,
                words,
                segments.take(
                    np.asarray(pc.is_in(segments.anchors, batch[column].flatten()))
                ),
            )
            for column in ("ordinary", "crowded")
        )
        yield ordinary
        for shard in slice_by_size(
            pc.binary_length(hot["words"]).to_numpy(), SHARD_BYTES
        ):
            query_words, match_lengths = _compute_matching_statistics(hot[shard])
            yield _extract_maximal_matches(
                hot[shard], query_words, match_lengths, window
            )
            starts = concat_ranges(
                query_words.offsets[:-1], np.diff(query_words.offsets) - window + 1
            )
            starts = starts[match_lengths[starts] < window]
            routing_keys = rolling_hashes(query_words.hashes(), window)[starts].view(
                np.int64
            )
            yield _build_segment_batch(
                hot[shard],
                query_words,
                AnchoredSegments(routing_keys, starts, np.full(len(starts), window)),
            )


def _search_shards(window: int, batches: Batches) -> Batches:
    """Split segments sorted by ``route`` and ``key`` into shards, and yield their matches.

    A shard's last ``route`` may continue in the next shard, so the first copy of each of its segments is carried over.
    """
    carryover = []
    for batch in coalesce_batches(batches, SHARD_BYTES):
        yield batch.filter(batch["words"].is_null())
        if len(shard := pa.concat_batches([*carryover, batch.drop_null()])):
            yield _extract_maximal_matches(
                shard, *_compute_matching_statistics(shard), window
            )
            last_group = shard.filter(pc.equal(shard["route"], shard["route"][-1]))
            carryover = [
                last_group.take(
                    pc.index_in(last_group["words"].unique(), last_group["words"])
                )
            ]


def _compute_matching_statistics(
    shard: pa.RecordBatch,
) -> tuple[TokenisedBatch, np.ndarray]:
    """Index each distinct segment under its minimum key, and return all segments' words and matching statistics."""
    encoded = shard["words"].dictionary_encode()
    keys = shard["key"].to_numpy()
    words = split_words(encoded.dictionary)
    segment_ids = encoded.indices.to_numpy()
    min_keys = np.full(len(encoded.dictionary), MAX_STAMP)
    np.minimum.at(min_keys, segment_ids, keys)
    index = FMIndex(words.ids, words.offsets, min_keys)
    sizes = np.diff(words.offsets)[segment_ids]
    query_words = TokenisedBatch(
        words.ids.take(concat_ranges(words.offsets[segment_ids], sizes)),
        sizes_to_offsets(sizes),
        words.vocabulary,
    )
    return query_words, index.matching_statistics(
        query_words.ids, query_words.offsets, keys
    )


def _extract_maximal_matches(
    shard: pa.RecordBatch, words: TokenisedBatch, match_lengths: np.ndarray, window: int
) -> pa.RecordBatch:
    """Return the matches of at least ``window`` words, excluding any that is a suffix of another."""
    starts = np.flatnonzero(
        (match_lengths >= window) & (np.diff(match_lengths, prepend=0) >= 0)
    )
    matches = _build_segment_batch(
        shard,
        words,
        AnchoredSegments(starts, starts, match_lengths[starts]),
        with_words=False,
    )
    # Matches don't belong to a shard. For those that pass through the shard shuffle, any evenly distributed key works.
    return matches.set_column(0, "route", pa.array(_row_hashes(matches)))


def _build_segment_batch(
    batch: pa.RecordBatch,
    words: TokenisedBatch,
    segments: AnchoredSegments,
    with_words: bool = True,
) -> pa.RecordBatch:
    """Map ``segments`` of the batch's ``words`` to document spans. Identical segments in a document share one row."""
    row_indices = np.searchsorted(words.offsets, segments.starts, "right") - 1
    texts = pa.nulls(len(row_indices), pa.string())
    group_ids = dense_ids(_row_hashes(batch))[row_indices]
    if with_words:
        texts = words.joined(
            concat_ranges(segments.starts, segments.sizes),
            sizes_to_offsets(segments.sizes),
        )
        group_ids = group_ids << 32 | dense_ids(texts)
    order = np.argsort(group_ids, kind="stable")
    segments = segments.take(order)
    row_indices = row_indices[order]
    group_starts = np.flatnonzero(np.diff(group_ids[order], prepend=-1))

    parent_spans = batch["places"].take(row_indices)
    span_counts = parent_spans.value_lengths().to_numpy()
    starts = (parent_spans.flatten().to_numpy() >> 32) + np.repeat(
        segments.starts - words.offsets[row_indices], span_counts
    )
    spans = starts << 32 | starts + np.repeat(segments.sizes, span_counts)
    return pa.record_batch(
        {
            "route": segments.anchors[group_starts],
            **_take_row_ids(batch, row_indices[group_starts]),
            "places": list_array(
                np.append(sizes_to_offsets(span_counts)[group_starts], len(spans)),
                spans,
            ),
            "words": texts.take(order[group_starts]),
        }
    )


def _remove_intervals(batches: Batches) -> Batches:
    for batch, words in _tokenise_batches(batches):
        doc_starts = np.repeat(
            words.offsets[:-1],
            batch["intervals"].value_lengths().fill_null(0).to_numpy(),
        )
        bounds = np.divmod(batch["intervals"].flatten().to_numpy(), 1 << 32)
        start_counts, end_counts = (
            np.bincount(doc_starts + bound, minlength=len(words.ids) + 1)
            for bound in bounds
        )
        is_removed = np.cumsum(start_counts - end_counts) > 0
        retained_indices = np.flatnonzero(~is_removed[:-1])
        retained_offsets = np.searchsorted(retained_indices, words.offsets)

        boundaries = np.union1d(np.flatnonzero(np.diff(is_removed)) + 1, words.offsets)
        starts = boundaries[:-1][is_removed[boundaries[:-1]]]
        ends = boundaries[1:][is_removed[boundaries[:-1]]]
        span_offsets = np.searchsorted(starts, words.offsets)
        doc_starts = np.repeat(words.offsets[:-1], np.diff(span_offsets))
        removed_spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        yield pa.record_batch(
            {
                "key": batch["key"],
                "text": words.joined(retained_indices, retained_offsets),
                "n_words": np.diff(words.offsets),
                "n_removed": np.diff(words.offsets - retained_offsets),
                "removed": list_array(span_offsets, removed_spans),
            }
        )
