"""Write a corpus as one ordered stream of token ids in compressed blocks, and read it back.

Documents are range-partitioned and sorted, and each task encodes its partition as one *shard* of the stream. The blocks
(see :mod:`indexpanel.llm.pfor`) are stored in Parquet files, so that Spark's commit protocol makes task retries safe on
any file system::

    pages/    one row per few megabytes of text: its blocks, block offsets, and document keys and lengths
    shards/   each shard's stream offset and size; written last, so it also serves as the completion marker
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    spark_partition_id,
    xxhash64,
)

from indexpanel.llm.arrays import list_array, sizes_to_offsets
from indexpanel.llm.pfor import PackedArray, decode, encode
from indexpanel.llm.texts import iter_chunks, sanitise_text
from indexpanel.llm.tokenising import Encoder, Vocabulary
from indexpanel.runtime import limit_arrow_batch_size

_PAGE_TEXT_BYTES = 8 << 20

# The rows are large and already compressed, and a reader holds a whole row group in memory.
_PAGE_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    documents: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    *,
    percentile: float = 90,
    key: str = "doc_id",
    text: str = "text",
) -> None:
    """Tokenise and write every text in ascending ``key`` order, each followed by the end-of-document (EOD) token.

    Fails if the output already exists. A null or empty text is written as just the EOD token, and long texts are never
    truncated. Null keys sort last. Rows with the same key are all written, ordered by a hash of their text. Other
    columns are ignored, and an empty input produces an empty stream.
    """
    spark = documents.sparkSession
    limit_arrow_batch_size(spark)
    texts = documents.select(col(key).alias("key"), sanitise_text(text).alias("text"))
    # Including the input partition id in the sort key spreads even identical rows across shards.
    texts = texts.withColumns({"tie": xxhash64("text"), "origin": spark_partition_id()})
    sort_keys = [asc_nulls_last("key"), "tie", "origin"]
    schema = (
        f"shard bigint, offset bigint, n_tokens bigint, keys array<{texts.schema['key'].dataType.simpleString()}>, "
        "lengths array<bigint>, block_starts array<int>, blocks binary"
    )
    sorted_texts = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("key", "text")
    )
    # Python workers reuse broadcast values across tasks, so the encoder stored in this one keeps its word cache.
    workspace = spark.sparkContext.broadcast({"vocabulary": tuple(vocabulary)})
    pages = sorted_texts.mapInArrow(
        partial(_encode_pages, workspace, percentile), schema
    )
    pages.write.options(**_PAGE_WRITE_OPTIONS).parquet(f"{path}/pages")

    # The unpartitioned window is safe: it only has one row per write task.
    shard_sizes = (
        spark.read.parquet(f"{path}/pages")
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("size"))
    )
    shard_start = F.sum("size").over(Window.orderBy("shard")) - col("size")
    shard_sizes.withColumn("shard_start", shard_start).write.parquet(f"{path}/shards")


def read_documents(
    spark: SparkSession, path: str, *, as_bytes: bool = False
) -> DataFrame:
    """Return each document's ``key``, ``start`` offset in the stream, ``n_tokens`` and ``ids``, including the EOD token.

    ``ids`` is an array or, with ``as_bytes``, little-endian uint32 bytes in the layout a training loader memory-maps.
    """
    pages = _read_pages(spark, path)
    key_type = pages.schema["keys"].dataType.elementType.simpleString()
    schema = f"key {key_type}, start bigint, n_tokens bigint, ids {'binary' if as_bytes else 'array<bigint>'}"
    return pages.mapInArrow(partial(_decode_documents, as_bytes), schema)


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Return the tokens in ``[start, stop)`` as ``(start, ids)`` rows, decoding only the blocks needed."""

    def overlaps(start_col: str, size_col: str) -> Column:
        return (col(start_col) < stop) & (col(start_col) + col(size_col) > start)

    shards = spark.read.parquet(f"{path}/shards").filter(
        overlaps("shard_start", "size")
    )
    first_shard, last_shard = shards.agg(F.min("shard"), F.max("shard")).first()
    pages = _read_pages(spark, path).filter(
        col("shard").between(first_shard, last_shard) & overlaps("start", "n_tokens")
    )
    return pages.mapInArrow(
        partial(_decode_range, start, stop), "start bigint, ids array<bigint>"
    )


def _read_pages(spark: SparkSession, path: str) -> DataFrame:
    limit_arrow_batch_size(spark)
    pages = spark.read.parquet(f"{path}/pages").join(
        broadcast(spark.read.parquet(f"{path}/shards")), "shard"
    )
    return pages.withColumn("start", col("shard_start") + col("offset"))


def _encode_pages(
    workspace: Broadcast, percentile: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if "encoder" not in workspace.value:
        workspace.value["encoder"] = Encoder(Vocabulary(*workspace.value["vocabulary"]))
    encoder, offset = workspace.value["encoder"], 0
    for batch in batches:
        for chunk in iter_chunks(batch["text"], _PAGE_TEXT_BYTES):
            ids, lengths = encoder.encode(batch["text"][chunk])
            packed = encode(ids, percentile)
            page = {
                "shard": [TaskContext.get().partitionId()],
                "offset": [offset],
                "n_tokens": [packed.length],
                "keys": list_array(np.array([0, len(lengths)]), batch["key"][chunk]),
                "lengths": [lengths],
                "block_starts": [packed.block_starts.astype(np.int32)],
                "blocks": [packed.data],
            }
            yield pa.RecordBatch.from_pydict(page)
            offset += packed.length


def _iter_pages(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.StructScalar, PackedArray]]:
    for batch in batches:
        for page in batch.to_struct_array():
            yield page, PackedArray(
                page["n_tokens"].as_py(),
                page["block_starts"].values.to_numpy(),
                page["blocks"].as_py(),
            )


def _decode_documents(
    as_bytes: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for page, packed in _iter_pages(batches):
        flat_ids, lengths = decode(packed), page["lengths"].values
        offsets = sizes_to_offsets(lengths.to_numpy())
        if as_bytes:
            ids = pa.array(
                [
                    flat_ids[start:stop].astype("<u4").tobytes()
                    for start, stop in pairwise(offsets)
                ]
            )
        else:
            ids = list_array(offsets, flat_ids.astype(np.int64))
        starts = page["start"].as_py() + offsets[:-1]
        yield pa.RecordBatch.from_pydict(
            {
                "key": page["keys"].values,
                "start": starts,
                "n_tokens": lengths,
                "ids": ids,
            }
        )


def _decode_range(
    start: int, stop: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for page, packed in _iter_pages(batches):
        page_start = page["start"].as_py()
        slice_start = max(start, page_start)
        ids = decode(packed, slice_start - page_start, stop - page_start).astype(
            np.int64
        )
        yield pa.RecordBatch.from_pydict({"start": [slice_start], "ids": [ids]})
