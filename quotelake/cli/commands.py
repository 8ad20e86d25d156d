"""CLI command handlers. The first line of each handler's docstring is used as its help text."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.errors import (
    RefUpdateRejected,
    ProviderFailure,
    QuoteLakeError,
    TableNotFound,
)
from quotelake.ingest.daily import load_day, load_requests
from quotelake.ingest.files import load_lines
from quotelake.ingest.load import Branch, Target
from quotelake.ingest.scheduled import run_schedule
from quotelake.ingest.upkeep import maintain_table
from quotelake.jobs import discover_jobs
from quotelake.metadata.documents import list_members, read_documents
from quotelake.plans.schedule import ticker_lists
from quotelake.sources.providers import (
    bars_from_provider,
    recorded_provider,
    remote_provider,
)
from quotelake.sources.text_lines import read_file_lines
from quotelake.storage import Folder
from quotelake.streaming.bars import stream_new_bars
from quotelake.tables import inspection, maintenance
from quotelake.tables.catalog import BY_MONTH, Table, infer_partition_columns
from quotelake.versioning.compare import bar_changes
from quotelake.versioning.promotion import REJECTION_STATUSES, promote_through
from quotelake.versioning.reports import build_commit_log
from quotelake.versioning.table import VersionedTable

VIEW_NAME = "stock_prices"


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Load one day for a list of tickers, skipping the load if any is already stored for that day."""
    provider = remote_provider(args.client)
    print(
        load_day(
            spark,
            args.trade_date,
            args.tickers,
            _resolve_target(spark, args),
            provider,
            args.fill_gaps,
        )
    )


def ingest_requests(spark: SparkSession, args: Namespace) -> None:
    """Process a Parquet table of requests as a single batch load."""
    provider = (
        remote_provider(args.client)
        if args.client
        else recorded_provider(spark.read.parquet(args.responses))
    )
    report = load_requests(
        spark.read.parquet(args.requests),
        _resolve_target(spark, args),
        provider,
        args.fill_gaps,
    )
    print(report)
    if "failed" in report.statuses:
        raise ProviderFailure(
            f"{report.statuses['failed']} request(s) got no readable answer; run them again"
        )


def schedule(spark: SparkSession, args: Namespace) -> None:
    """Load every weekday in a date range from a provider or the long-format feed, retrying once."""
    ticker_lists_df = ticker_lists(
        spark,
        {f"list {index}": tickers for index, tickers in enumerate(args.tickers, 1)},
    )
    # The scheduler retries a failed run after a delay, so provider-level retries are unnecessary.
    source = (
        bars_from_provider(remote_provider(args.client, 1))
        if args.client
        else spark.read.parquet(args.feed)
    )
    result = run_schedule(
        ticker_lists_df,
        args.start,
        args.end,
        _resolve_target(spark, args),
        source,
        retry_seconds=args.retry_seconds,
    )
    if not result.succeeded:
        raise QuoteLakeError(f"failed after {result.attempts} attempts: {result.error}")
    print(f"{result.load.appended_rows} rows appended")


def stream(spark: SparkSession, args: Namespace) -> None:
    """Append the new bars that have landed since the last run."""
    result = stream_new_bars(
        spark, args.landing, _resolve_target(spark, args), args.checkpoint
    )
    print(f"{result.appended_rows} rows appended")


def load_files(spark: SparkSession, args: Namespace) -> None:
    """Load a folder of CSV or JSON Lines files, quarantining invalid lines."""
    accepted, rejected = load_lines(
        read_file_lines(spark, args.landing), args.format, args.table, args.quarantine
    )
    print(f"{accepted.rows} rows loaded, {rejected.rows} lines in quarantine")


def preview(spark: SparkSession, args: Namespace) -> None:
    """Show a table's schema and a few of its rows."""
    quotes = _read_quotes(spark, args)
    quotes.printSchema()
    _write_or_show(quotes.limit(args.rows), args)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL query against a table, exposed as the view stock_prices."""
    _write_or_show(
        inspection.run_sql(
            _read_quotes(spark, args), VIEW_NAME, args.text, dict(args.param)
        ),
        args,
    )


def describe(spark: SparkSession, args: Namespace) -> None:
    """Show a table's columns, data types, non-null counts and properties."""
    table = _get_existing_table(spark, args)
    inspection.describe(table).show(
        len(table.schema) + len(table.properties()), truncate=False
    )


def metadata(spark: SparkSession, args: Namespace) -> None:
    """List the contents of the metadata documents matching a path pattern."""
    _write_or_show(list_members(read_documents(spark, args.pattern)), args)


def upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert late and corrected bars into a table, rewriting only the affected partitions."""
    counts = maintenance.upsert_in_place(
        _get_existing_table(spark, args), spark.read.parquet(args.feed)
    )
    print(f"{counts['inserted']} bars inserted, {counts['updated']} updated")


def upkeep(spark: SparkSession, args: Namespace) -> None:
    """Run in-place table maintenance: append missing bars, update changed bars and compact."""
    print(
        maintain_table(
            _get_existing_table(spark, args).name, spark.read.parquet(args.feed)
        ).figures
    )


def restate(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a date range in a table with the final bars from the long-format feed."""
    table = _get_existing_table(spark, args)
    feed = spark.read.parquet(args.feed)
    print(
        f"{maintenance.restate_days(table, feed, args.start, args.end)} bars restated"
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Write a deduplicated, compacted copy of a table under a new name."""
    print(
        maintenance.compact(
            _get_existing_table(spark, args).read(), args.new_table
        ).figures
    )


def refs(spark: SparkSession, args: Namespace) -> None:
    """List the branches and tags of a versioned table."""
    _write_or_show(
        VersionedTable(spark, args.location).catalog().live_refs().orderBy("ref_name"),
        args,
    )


def diff(spark: SparkSession, args: Namespace) -> None:
    """List the bars added, removed or changed between two refs."""
    table = VersionedTable(spark, args.location)
    old_head, new_head = (
        table.catalog().require_head(ref_name) for ref_name in (args.old, args.new)
    )
    _write_or_show(
        bar_changes(
            table.history(table.newer_schema(old_head, new_head)), args.old, args.new
        ),
        args,
    )


def log(spark: SparkSession, args: Namespace) -> None:
    """Show the commit history of a branch or tag, newest first."""
    table = VersionedTable(spark, args.location)
    history = table.history(table.catalog().require_head(args.ref))
    _write_or_show(
        build_commit_log(history, args.ref).orderBy(F.desc("commit_id")), args
    )


def fork(spark: SparkSession, args: Namespace) -> None:
    """Create a branch from another ref without copying data."""
    table = VersionedTable(spark, args.location)
    table.create_branch(args.name, table.catalog().require_head(args.source))


def tag(spark: SparkSession, args: Namespace) -> None:
    """Create a tag at a ref's current commit."""
    table = VersionedTable(spark, args.location)
    table.create_tag(args.name, table.catalog().require_head(args.source))


def delete_ref(spark: SparkSession, args: Namespace) -> None:
    """Delete a branch or tag. Its commits remain readable by id."""
    VersionedTable(spark, args.location).delete_ref(args.name)


def rollback(spark: SparkSession, args: Namespace) -> None:
    """Roll back a branch to a commit in its history."""
    VersionedTable(spark, args.location).rollback(args.branch, args.commit)


def promote(spark: SparkSession, args: Namespace) -> None:
    """Validate each branch in a chain and merge it into the next, failing on the first rejection."""
    table = VersionedTable(spark, args.location)
    table.catalog().require_head(args.source)
    for stage in promote_through(table, [args.source, *args.targets]):
        if stage.outcome in REJECTION_STATUSES:
            raise RefUpdateRejected(str(stage))
        print(stage)


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in job on a dataset folder."""
    _write_or_show(discover_jobs()[args.job](spark, args.data, **args.arguments), args)


def _resolve_target(spark: SparkSession, args: Namespace) -> Target:
    if args.ref:
        return Branch(VersionedTable(spark, args.location), args.ref)
    return _ensure_table_at_location(spark, args).name if args.location else args.table


def _get_existing_table(spark: SparkSession, args: Namespace) -> Table:
    if not args.location:
        return Table.open(spark, args.table)
    if not Folder(spark, args.location).exists():
        raise TableNotFound(f"there is no table at {args.location}")
    return _ensure_table_at_location(spark, args)


def _ensure_table_at_location(spark: SparkSession, args: Namespace) -> Table:
    partition_cols = infer_partition_columns(Folder(spark, args.location))
    return Table.ensure(
        spark,
        args.table,
        partition_by=BY_MONTH if partition_cols is None else partition_cols,
        location=args.location,
    )


def _read_quotes(spark: SparkSession, args: Namespace) -> DataFrame:
    if not args.ref:
        return _get_existing_table(spark, args).read()
    table = VersionedTable(spark, args.location)
    return table.read_commit(table.catalog().require_head(args.ref, args.as_of))


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=60)
