"""Ingestion jobs that run against a dataset directory.

The directory is read-only. Jobs that need a populated target use a working copy of `stock_prices`
in the shared scratch space, so each job previews the effect of its load on the real table.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.ingest.backlog import replay_backlog
from quotelake.ingest.concurrent import load_concurrently
from quotelake.ingest.daily import evaluate_requests, load_requests
from quotelake.ingest.files import load_long_feed, load_lines, get_rejected_lines
from quotelake.ingest.gaps import fill_gaps, backfill_from_responses, load_downloads
from quotelake.ingest.load import Branch, create_working_copy
from quotelake.ingest.scheduled import run_schedule
from quotelake.ingest.upkeep import maintain_table
from quotelake.operators.frames import spread
from quotelake.operators.joins import join_lookup
from quotelake.plans.schedule import RUN_KEY, market_lists, expand_run_symbols
from quotelake.schema import KEY, QUOTE_COLUMNS
from quotelake.sources.dataset import read_with_inferred_schema, read_table
from quotelake.sources.long_feed import ACCEPTED
from quotelake.sources.providers import Provider, bars_from_feed, recorded_provider
from quotelake.sources.text_bars import parse_csv_lines, parse_json_lines
from quotelake.sources.text_lines import split_files_into_lines
from quotelake.storage import materialize
from quotelake.tables.catalog import BY_MONTH, scratch_table_name, write_scratch_table
from quotelake.versioning.table import create_working_table


def daily_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all ingest requests in a single append and return the inserted bars.

    A request is skipped if any of its tickers already exists for its date, so reruns are idempotent. The
    remaining requests use their first parseable response, filtered to the requested date. Duplicate bars
    are resolved in favor of the lowest request ID.
    """
    requests = read_table(spark, sf_dir, "ingest_requests")
    report = load_requests(
        requests, create_working_copy(spark, sf_dir), _build_provider(spark, sf_dir)
    )
    return report.load.added_rows()


def branch_daily_ingest(
    spark: SparkSession, sf_dir: str, branch: str = "main"
) -> DataFrame:
    """Run the daily load against a branch and return the inserted bars.

    The idempotency check uses the rows visible on the branch. New bars are written in a single commit,
    so readers never see a partial load and the load can be rolled back.
    """
    requests = read_table(spark, sf_dir, "ingest_requests")
    report = load_requests(
        requests,
        Branch(create_working_table(spark, sf_dir), branch),
        _build_provider(spark, sf_dir),
    )
    return report.load.added_rows()


def ingest_run_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dry-run each request independently and report its outcome.

    `status` distinguishes the cases that add no rows: a provider outage (failed), a holiday (empty), a
    rerun (skipped) and bad arguments (invalid). `attempt` shows whether the response required a retry.
    """
    requests = read_table(spark, sf_dir, "ingest_requests")
    existing_prices = read_table(spark, sf_dir, "stock_prices")
    response_counts = (
        read_table(spark, sf_dir, "feed_responses").groupBy("request_id").count()
    )
    outcomes = evaluate_requests(
        requests, existing_prices, _build_provider(spark, sf_dir)
    )
    return outcomes.join(response_counts, "request_id", "left").select(
        "request_id",
        "status",
        F.size("tickers").alias("ticker_count"),
        "existing_rows",
        F.coalesce("count", F.lit(0)).alias("responses"),
        "attempt",
        F.coalesce(F.array_size("fetched"), F.lit(0)).alias("fetched"),
    )


def scheduled_weekday_ingest(
    spark: SparkSession,
    sf_dir: str,
    start: date = date(2025, 5, 5),
    end: date = date(2025, 11, 7),
) -> DataFrame:
    """Backfill scheduled runs from `start` to `end` and return the inserted bars.

    Each market's symbols form one ticker list, scheduled Monday to Friday. A list is skipped on dates
    that already have data for any of its symbols; otherwise the feed's final bars are loaded. A failure
    is retried once, then raised.
    """
    ticker_lists = market_lists(read_table(spark, sf_dir, "listings"))
    feed = read_table(spark, sf_dir, "feed_bars")
    result = run_schedule(
        ticker_lists,
        start,
        end,
        create_working_copy(spark, sf_dir),
        feed,
        retry_seconds=0,
    )
    if not result.succeeded:
        raise result.error
    return result.load.added_rows()


def scheduled_provider_ingest(
    spark: SparkSession,
    sf_dir: str,
    start: date = date(2025, 5, 5),
    end: date = date(2025, 11, 7),
) -> DataFrame:
    """Run the schedule against a provider and return one row per run and symbol.

    The provider is simulated from the feed as of each run's start time. A symbol's status is 'skipped'
    (its entire run was skipped), 'no_bar' or 'loaded'. Loaded rows include the stored measures.
    """
    ticker_lists = market_lists(read_table(spark, sf_dir, "listings"))
    provider = bars_from_feed(read_table(spark, sf_dir, "feed_bars"))
    result = run_schedule(
        ticker_lists,
        start,
        end,
        create_working_copy(spark, sf_dir),
        provider,
        retry_seconds=0,
    )
    if not result.succeeded:
        raise result.error
    run_symbols = expand_run_symbols(
        materialize(result.outcomes().select(*RUN_KEY, "run_at", "status")),
        ticker_lists,
    )
    bars = run_symbols.join(
        result.load.added_rows().withColumn("is_loaded", F.lit(True)), KEY, "left"
    )
    status = (
        F.when(F.col("status") == "skipped", "skipped")
        .when(F.col("is_loaded"), "loaded")
        .otherwise("no_bar")
    )
    return bars.select(
        F.col("list_name").alias("market"),
        "run_at",
        status.alias("status"),
        *QUOTE_COLUMNS,
    )


def plain_table_upkeep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the feed into a table with only the eight quote columns, compact it and return all rows.

    Each row includes the `action` for its key: 'inserted' or 'updated' from the feed, or 'kept'.
    """
    table = write_scratch_table(
        read_table(spark, sf_dir, "stock_prices").select(QUOTE_COLUMNS),
        "stock_prices",
        BY_MONTH,
    )
    result = maintain_table(table.name, read_table(spark, sf_dir, "feed_bars"))
    return join_lookup(table.read(), result.changed_keys, KEY).fillna(
        {"action": "kept"}
    )


def gap_fill_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Insert and return requested bars that are in the feed but missing from the table.

    Existence is checked per bar, so this completes partial days that the daily load would always skip.
    """
    requests = read_table(spark, sf_dir, "ingest_requests")
    feed = read_table(spark, sf_dir, "feed_bars")
    return fill_gaps(requests, create_working_copy(spark, sf_dir), feed).added_rows()


def wide_feed_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Insert and return missing bars from the watch list downloads.

    Where downloads overlap, the bar comes from the latest valid one.
    """
    return load_downloads(
        read_with_inferred_schema(spark, sf_dir, "feed_wide"),
        create_working_copy(spark, sf_dir),
    ).added_rows()


def response_window_harvest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill missing bars from recorded responses and return them.

    A response covers a week, but the daily load keeps only one day. Each bar comes from the latest
    response that contains it; `sightings` is the number of responses that contain it.
    """
    requests = read_table(spark, sf_dir, "ingest_requests")
    return backfill_from_responses(
        requests, create_working_copy(spark, sf_dir), _read_responses(spark, sf_dir)
    )


def ingest_sequential_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load a backlog as if its requests had run sequentially in submission order.

    Returns one row per request with its status and `rows_added`. Unlike in `daily_ingest`, rows inserted
    by an earlier request can also cause a later one to be skipped.
    """
    requests = read_table(spark, sf_dir, "ingest_requests")
    return replay_backlog(
        requests, create_working_copy(spark, sf_dir), _build_provider(spark, sf_dir)
    )


def concurrent_branch_writers(
    spark: SparkSession, sf_dir: str, branch: str = "main"
) -> DataFrame:
    """Load scheduled and manual requests concurrently into the same branch.

    Returns the inserted bars with the commit and writer that added each one. If both writers fetch
    the same bar, it is inserted only once, but which writer inserts it is nondeterministic.
    """
    requests = read_table(spark, sf_dir, "ingest_requests")
    is_scheduled = F.col("run_kind") == "scheduled"
    requests_by_writer = {
        "scheduled": requests.filter(is_scheduled),
        "manual": requests.filter(~is_scheduled),
    }
    table = create_working_table(spark, sf_dir)
    head_before = table.catalog().head(branch)
    load_concurrently(
        requests_by_writer, Branch(table, branch), _build_provider(spark, sf_dir)
    )

    catalog = table.catalog()
    inserted_bars = catalog.graph.flag(table.read(branch), old=head_before).filter(
        "NOT old"
    )
    writers = catalog.commits.select("commit_id", F.col("author").alias("writer"))
    return inserted_bars.join(writers, "commit_id").select(
        *QUOTE_COLUMNS, "commit_id", "writer"
    )


def csv_feed_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the landed CSV files into a typed table and return its rows with their `file_id`.

    Columns are resolved from each file's header, falling back to the file's ticker if there is no symbol
    column. Duplicates are retained. Invalid lines are quarantined without blocking the rest of the file.
    """
    return _load_files(spark, sf_dir, "csv")


def jsonl_feed_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the landed JSON Lines files into a typed table and return its rows with their `file_id`.

    A missing symbol defaults to the file's ticker. Types are enforced strictly, so a line with a quoted
    price is quarantined.
    """
    return _load_files(spark, sf_dir, "jsonl")


def csv_line_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine and return rejected CSV lines for manual correction.

    Each row includes the source file, the line number and the first failed validation check.
    """
    rejected = get_rejected_lines(
        parse_csv_lines(_read_feed_lines(spark, sf_dir, "csv"))
    )
    return write_scratch_table(rejected, "quarantine").read()


def jsonl_line_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine and return rejected JSON lines for manual correction.

    Each row includes the source file, the line number and the first failed validation check.
    """
    rejected = get_rejected_lines(
        parse_json_lines(_read_feed_lines(spark, sf_dir, "jsonl"))
    )
    return write_scratch_table(rejected, "quarantine").read()


def conform_long_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split the long feed into a day-partitioned table and a quarantine table, and return their union.

    Each record appears once, with NaN converted to null and a `verdict`: accepted, or missing its symbol,
    date or all measures. Implausible values are accepted; detecting them is left to the quality reports.
    """
    table_name = scratch_table_name(spark, "deliveries")
    feed = read_with_inferred_schema(spark, sf_dir, "feed_bars")
    accepted, rejected = load_long_feed(feed, table_name, f"{table_name}_quarantine")
    accepted_rows = accepted.table.read().withColumn("verdict", F.lit(ACCEPTED))
    return rejected.table.read().unionByName(accepted_rows)


def _read_responses(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spread(read_table(spark, sf_dir, "feed_responses"), "response_id")


def _build_provider(spark: SparkSession, sf_dir: str) -> Provider:
    return recorded_provider(_read_responses(spark, sf_dir))


def _read_feed_lines(spark: SparkSession, sf_dir: str, file_format: str) -> DataFrame:
    files = read_table(spark, sf_dir, "feed_files")
    return split_files_into_lines(files.filter(F.col("file_format") == file_format))


def _load_files(spark: SparkSession, sf_dir: str, file_format: str) -> DataFrame:
    table_name = scratch_table_name(spark, "landed_quotes")
    lines = _read_feed_lines(spark, sf_dir, file_format)
    accepted, _ = load_lines(lines, file_format, table_name, f"{table_name}_quarantine")
    return accepted.table.read()
