"""Skew-resistant deduplication for streams in which a row may have very many duplicates."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from indexpanel.runtime import register_pickle_by_value

register_pickle_by_value(__name__)


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, however late its duplicates arrive.

    Streaming ``dropDuplicates`` has no map-side partial aggregation, so all duplicates of a row would be shuffled to
    one task. To avoid this skew, each Arrow batch is deduplicated locally before the shuffle.
    """
    return df.mapInArrow(_deduplicate_batches, df.schema).dropDuplicates()


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()
