"""Incremental state stored as an append-only Parquet changelog.

Each batch appends its changed rows with its batch ID, and readers take the latest row per key.
Nothing is rewritten. Replaying a batch after a crash is idempotent because its rows are deduplicated
on read. This suits streams that accept arbitrarily late data, where no watermark could bound
a state store.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.dates import week_start
from quotelake.operators.joins import join_lookup
from quotelake.operators.latest import first_per_key
from quotelake.operators.pruning import DateFilter
from quotelake.storage import Folder


def week_partition(event_time: Column) -> Column:
    """Return the weekly partition value for a date or timestamp."""
    return week_start(event_time.cast("date")).alias("period")


@dataclass(frozen=True)
class ChangeTable:
    """A changelog with the DDL schema `columns`, plus `batch_id` and the partition column `period`.

    Among rows with the same `keys`, the one with the highest `newest_by` is current. Streaming batch
    IDs are specific to a checkpoint, so the table must always be used with the same checkpoint.
    """

    spark: SparkSession
    location: str
    columns: str
    keys: Sequence[str]
    newest_by: Sequence[str] = ("batch_id",)

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch's changes."""
        self._write(rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")))

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self.newest(self.changes()).drop("batch_id", "period")

    def changes(self) -> DataFrame:
        """Return the full changelog, including superseded rows."""
        folder = Folder(self.spark, self.location).make()
        return self.spark.read.schema(
            f"{self.columns}, batch_id bigint, period date"
        ).parquet(folder.uri)

    def changes_like(self, lookup_df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Return the changes matching `lookup_df` on `join_keys`, scanning only its `period` partitions."""
        pruned_df = self.changes().filter(
            DateFilter.of(lookup_df, "period").include("period")
        )
        return join_lookup(
            pruned_df, lookup_df.select(*join_keys).distinct(), join_keys, "left_semi"
        )

    def newest(self, changes_df: DataFrame) -> DataFrame:
        """Return the latest row for each key in `changes_df`."""
        return first_per_key(changes_df, self.keys, *map(F.desc, self.newest_by))

    def compact_into(self, location: str) -> ChangeTable:
        """Write a copy without superseded rows. Call between runs; the stream can then resume with the copy."""
        compacted_table = replace(self, location=location)
        compacted_table._write(self.newest(self.changes()))
        return compacted_table

    def _write(self, rows: DataFrame) -> None:
        rebalanced_df = rows.select(self.changes().columns).hint("rebalance", "period")
        rebalanced_df.write.mode("append").partitionBy("period").parquet(self.location)
