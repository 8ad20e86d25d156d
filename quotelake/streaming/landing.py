"""Read landing folders as streams and replay stored tables into them."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quotelake.functions.dates import timestamp_literal
from quotelake.sources.dataset import table_schema
from quotelake.storage import Folder, step_scope

# Each micro-batch reads files, oldest first, up to this size, so a backlog is processed incrementally.
MAX_BATCH_BYTES = 1 << 40


def read_landing(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a landing folder's Parquet files as a stream, using the schema of a dataset table."""
    reader = spark.readStream.schema(table_schema(table))
    return reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES).parquet(folder)


def run_to_end(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Run a stream from its checkpoint until it has processed all data available at startup."""
    query = (
        writer.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def drain(
    stream_df: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call `process_batch` with each micro-batch available since the checkpoint and its ID, then stop.

    Spark retries the unfinished batch after a crash, so `process_batch` must be idempotent. Any
    DataFrames it materializes are released after each batch.
    """
    run_to_end(
        stream_df.writeStream.foreachBatch(step_scope()(process_batch)), checkpoint
    )


@dataclass(frozen=True)
class ReplaySource:
    """Stored rows to replay, their arrival timestamp column and the target landing folder.

    For order-sensitive streams, `order` lists the columns that define the row order.
    """

    rows: DataFrame
    arrived_at: str
    folder: str
    order: Sequence[str] = ()


def replay(sources: Sequence[ReplaySource], waves: int) -> Iterator[int]:
    """Land every row once, unchanged, in `waves` equal time intervals, yielding after each."""
    times_df = reduce(
        DataFrame.union,
        (
            source.rows.select(F.col(source.arrived_at).alias("time"))
            for source in sources
        ),
    )
    min_time, max_time = times_df.agg(F.min("time"), F.max("time")).first()
    boundaries = (
        [min_time + (max_time - min_time) / waves * wave for wave in range(1, waves)]
        if min_time
        else []
    )
    for wave, (lower_bound, upper_bound) in enumerate(
        pairwise([None, *boundaries, None]), start=1
    ):
        for source in sources:
            df = source.rows
            arrival_time = F.col(source.arrived_at)
            df = (
                df.filter(arrival_time > timestamp_literal(lower_bound))
                if lower_bound
                else df
            )
            df = (
                df.filter(arrival_time <= timestamp_literal(upper_bound))
                if upper_bound
                else df
            )
            land(df, source.folder, source.order)
        yield wave


def land(rows: DataFrame, folder: str, order: Sequence[str] = ()) -> None:
    """Append rows to a landing folder while its stream is stopped.

    With `order`, the files are range-partitioned by those columns and given increasing modification
    times. A stream reads files oldest first, so its batches are in order regardless of their boundaries.
    """
    if not order:
        rows.write.mode("append").parquet(folder)
        return
    landing = Folder(rows.sparkSession, folder)
    existing_files = set(landing.names())
    rows.repartitionByRange(*order).write.mode("append").option(
        "maxRecordsPerFile", 0
    ).parquet(folder)
    landing.date_in_order(
        sorted(set(landing.names()) - existing_files, key=_parse_partition_id)
    )


def _parse_partition_id(name: str) -> int:
    return int(name.split("-")[1])
