"""Represent each symbol's returns as a unit vector with one dimension per day.

The vectors stay on the executors. The driver collects only aggregates over all vectors, or as
many individual vectors as a model has centroids.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.analytics.series import with_returns
from quotelake.functions.binding import with_columns_computed_once
from quotelake.models import kernels
from quotelake.storage import materialize_counted

MIN_RETURNS = 20


@dataclass(frozen=True)
class ReturnVectors:
    """Return vectors in `rows`, with columns symbol, days, returns and `shape` (a hash shared by equal vectors).

    `days` lists the dates, as days since the Unix epoch, on which any of the `count` symbols has a return.
    """

    rows: DataFrame
    days: np.ndarray
    count: int

    @classmethod
    def of(cls, bars_df: DataFrame, min_returns: int = MIN_RETURNS) -> ReturnVectors:
        """Build vectors for symbols with at least `min_returns` returns, excluding all-zero series."""
        series_df = (
            with_returns(bars_df)
            .filter("daily_return IS NOT NULL")
            .groupBy("symbol")
            .agg(
                F.sort_array(
                    F.collect_list(F.struct("trade_date", "daily_return"))
                ).alias("series")
            )
            .filter(F.size("series") >= min_returns)
        )
        l2_norm = F.aggregate(
            "series.daily_return", F.lit(0.0), lambda acc, value: F.hypot(acc, value)
        )
        normalized_df = with_columns_computed_once(
            with_columns_computed_once(series_df, length=l2_norm).filter("length > 0"),
            days=F.transform("series.trade_date", lambda day: F.unix_date(day)),
            returns=F.transform(
                "series.daily_return", lambda value: value / F.col("length")
            ),
        )
        nonzero_entries = F.filter(
            F.arrays_zip("days", "returns"), lambda entry: entry["returns"] != 0
        )
        vector_hash = F.xxhash64(
            nonzero_entries.cast("array<struct<days: int, returns: float>>")
        )
        df, count = materialize_counted(
            normalized_df.select(
                "symbol", "days", "returns", vector_hash.alias("shape")
            )
        )
        days = df.select(F.explode("days").alias("day")).distinct().toArrow()["day"]
        return cls(df, np.sort(days.to_numpy()), count)

    def sample(self, size: int) -> np.ndarray:
        """Return up to `size` distinct vectors. Both the selection and its order are deterministic."""
        sample_df = (
            self.rows.groupBy("shape")
            .agg(F.min("symbol").alias("symbol"))
            .orderBy("shape")
            .limit(size)
        )
        vectors = self.rows.join(
            F.broadcast(sample_df.select("symbol")), "symbol"
        ).toArrow()
        return kernels.to_matrix(vectors.sort_by("shape"), self.days)

    def best(
        self, score_fn: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> np.ndarray | None:
        """Return the vector that maximizes `score_fn(matrix, vector_hashes)`, or None if no score is positive."""
        days = self.days

        def select_top_scoring(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, matrix in kernels.iter_matrix_chunks(batches, days):
                scores = score_fn(matrix, batch["shape"].to_numpy())
                yield batch.append_column("score", pa.array(scores)).filter(
                    scores == scores.max()
                )

        scored_df = self.rows.mapInArrow(
            select_top_scoring, f"{self.rows.schema.toDDL()}, score double"
        ).filter("score > 0")
        top_row = scored_df.orderBy(F.desc("score"), "symbol").limit(1).toArrow()
        return kernels.to_matrix(top_row, days)[0] if len(top_row) else None

    def total(self, chunk_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Sum `chunk_fn` over all chunks of vectors, first within each partition and then across partitions."""
        days = self.days
        result = chunk_fn(np.zeros((0, len(days))))

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            values = np.ravel(
                sum(
                    chunk_fn(matrix)
                    for _, matrix in kernels.iter_matrix_chunks(batches, days)
                )
            )
            nonzero_idx = np.flatnonzero(values)
            yield pa.record_batch(
                {"cell": nonzero_idx, "value": values[nonzero_idx].astype(float)}
            )

        partial_sums_df = self.rows.select("days", "returns").mapInArrow(
            sum_partition, "cell bigint, value double"
        )
        sums = (
            partial_sums_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
        )
        result.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
        return result
