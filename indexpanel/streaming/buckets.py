"""A hash-bucketed table that lets a stream look up series without a full table scan."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from indexpanel.operators.joins import broadcast_if_small
from indexpanel.operators.series import Keys
from indexpanel.runtime import materialise, get_shuffle_partitions
from indexpanel.sources import filesystem
from indexpanel.sources.store import VersionedTable, TableVersion

_BUCKET_FOLDER_PATTERN = re.compile(r"bucket=(\d+-of-(\d+))")


@dataclass
class BucketedTable(VersionedTable):
    """A versioned table partitioned by a hash of the ``series`` columns, into folders such as ``bucket=3-of-200``.

    As with Spark's streaming state, the bucket count is fixed to the number of shuffle partitions when the first rows
    are written. If a series can grow without bound, set ``order`` to range-partition its rows across several write
    tasks. An explicit ``schema`` is required.
    """

    series: Keys = ()
    order: Keys = ()
    only_buckets: frozenset[str] | None = None

    def with_stored_series(self, batch_df: DataFrame) -> DataFrame:
        """Union a batch with the stored rows of its series, using the batch's columns plus an ``is_stored`` flag."""
        incoming_df = batch_df.withColumn("is_stored", lit(False))
        if not self.exists():
            return incoming_df
        series_keys_df = materialise(batch_df.select(*self.series).distinct())
        buckets = frozenset(
            bucket
            for (bucket,) in series_keys_df.select(self._bucket).distinct().collect()
        )
        lookup_df = broadcast_if_small(series_keys_df)
        pruned_table = replace(self, only_buckets=buckets)
        stored_df = pruned_table.read(
            lambda df: df.join(lookup_df, list(self.series), "left_semi")
        )
        return incoming_df.union(stored_df.select(*batch_df.columns, lit(True)))

    @cached_property
    def _bucket(self) -> Column:
        stored_bucket_counts = (
            int(match[2])
            for version in self.current()
            for match in self._bucket_folders(version)
        )
        num_buckets = next(stored_bucket_counts, get_shuffle_partitions(self.spark))
        return concat(
            pmod(xxhash64(*self.series), lit(num_buckets)).cast("string"),
            lit(f"-of-{num_buckets}"),
        )

    def _bucket_folders(self, version: TableVersion) -> list[re.Match]:
        return list(
            filter(
                None,
                map(
                    _BUCKET_FOLDER_PATTERN.fullmatch,
                    filesystem.list_names(self.spark, version.folder),
                ),
            )
        )

    def _scan(
        self, versions: list[TableVersion], schema: StructType | str | None
    ) -> DataFrame:
        folders = [
            f"{version.folder}/{match[0]}"
            for version in versions
            for match in self._bucket_folders(version)
            if self.only_buckets is None or match[1] in self.only_buckets
        ]
        return self.spark.read.schema(schema).parquet(*folders)

    def _write(
        self,
        df: DataFrame,
        keys: tuple[str, ...],
        file_format: str,
        partition_by: Sequence[str],
        options: dict,
    ) -> TableVersion:
        bucketed_df = df.withColumn("bucket", self._bucket)
        if self.order:
            bucketed_df = bucketed_df.repartitionByRange(
                "bucket", *self.series, *self.order
            )
        else:
            bucketed_df = bucketed_df.hint("rebalance", "bucket")
        return super()._write(bucketed_df, keys, file_format, ["bucket"], options)
