"""Read landed text files as numbered lines.

Both readers return one row per non-empty line: `file_id`, `ticker` (for single-ticker files),
`line_no` (1-based), `line` (without its LF or CRLF) and `header` (the cells of line 1).
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.functions.binding import with_columns_computed_once

TICKER_IN_PATH = r"/ticker=([^/]+)/"


def split_files_into_lines(files_df: DataFrame, chunk_lines: int = 2_000) -> DataFrame:
    """Explode a DataFrame with one row per file (file_id, ticker, body) into one row per line.

    Files are split into chunks and repartitioned across all tasks, so a large file is parsed in parallel.
    Shuffling a line is much cheaper than parsing it.
    """
    num_partitions = max(
        files_df.rdd.getNumPartitions(),
        files_df.sparkSession.sparkContext.defaultParallelism,
    )
    files_df = with_columns_computed_once(files_df, lines=F.split("body", r"\r?\n"))
    chunk_starts = F.sequence(F.lit(1), F.array_size("lines"), F.lit(chunk_lines))

    def build_chunk(start: Column) -> Column:
        return F.struct(
            start.alias("start"), F.slice("lines", start, chunk_lines).alias("chunk")
        )

    return (
        with_columns_computed_once(files_df, header=F.split(F.get("lines", 0), ","))
        .select(
            "file_id",
            "ticker",
            "header",
            F.inline(F.transform(chunk_starts, build_chunk)),
        )
        .repartition(num_partitions, "file_id", "start")
        .select("*", F.posexplode("chunk").alias("offset", "line"))
        .select(
            "file_id",
            "ticker",
            "header",
            (F.col("start") + F.col("offset")).alias("line_no"),
            "line",
        )
        .filter("line != ''")
    )


def read_file_lines(
    spark: SparkSession, path: str, ticker_pattern: str = TICKER_IN_PATH
) -> DataFrame:
    """Read the lines of all files under a path or glob, using each file's path as its `file_id`.

    The ticker is extracted from the path by the first capture group of `ticker_pattern`. Large files
    are read in parallel splits; a first pass computes each split's line number offset and header.
    """
    lines_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"),
        F.regexp_replace("value", r"\r\z", "").alias("line"),
    )
    file_window = Window.partitionBy("file_id").orderBy("split")
    decoded_path = F.url_decode(F.replace("file_id", F.lit("+"), F.lit("%2B")))
    splits_df = (
        lines_df.groupBy("file_id", "split")
        .agg(
            F.count("*").alias("lines"),
            F.max("row").alias("last_row"),
            F.min_by("line", "row").alias("first_line"),
        )
        .select(
            "file_id",
            "split",
            (F.sum("lines").over(file_window) - F.col("last_row")).alias("shift"),
            F.split(F.first("first_line").over(file_window), ",").alias("header"),
            F.nullif(
                F.regexp_extract(decoded_path, ticker_pattern, 1), F.lit("")
            ).alias("ticker"),
        )
    )
    line_no = (F.col("row") + F.col("shift")).alias("line_no")
    return (
        lines_df.join(splits_df, ["file_id", "split"])
        .select("file_id", "ticker", "header", line_no, "line")
        .filter("line != ''")
    )
