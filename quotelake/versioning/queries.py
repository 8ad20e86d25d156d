"""Time travel, branching and promotion queries on a dataset folder's versioned table.

The dataset folder is read-only. Jobs that create commits extend its history in the shared scratch
space, without copying existing rows.
"""

import logging
from dataclasses import astuple
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quotelake.errors import RefUpdateRejected, QuoteLakeError, UnknownVersion
from quotelake.operators.frames import create_local_dataframe
from quotelake.operators.joins import join_lookup, anti_join_keys
from quotelake.schema import KEY, QUOTE_COLUMNS
from quotelake.sources.dataset import read_table
from quotelake.sources.long_feed import final_bars, usable_deliveries
from quotelake.storage import scratch_folder
from quotelake.versioning import compare, reports
from quotelake.versioning.history import History
from quotelake.versioning.migration import migrate
from quotelake.versioning.promotion import promote, promote_through, stage_and_publish
from quotelake.versioning.repair import replace_faulty_bars
from quotelake.versioning.summary import SUMMARY_KEY, MonthlySummary
from quotelake.versioning.table import create_working_table
from quotelake.versioning.trunks import compute_trunk_totals
from quotelake.versioning.upkeep import PartitionedHistoryCopy, recover_failed_writes

log = logging.getLogger(__name__)

_STAGE_SCHEMA = (
    "stage int, source_ref string, target_ref string, new_rows bigint, failed_rows bigint, "
    "conflict_keys bigint, outcome string, target_rows bigint"
)


def snapshot_history(spark: SparkSession, sf_dir: str, ref: str = "main") -> DataFrame:
    """Return a ref's commit log, with one row per reachable commit, including merged commits.

    Each row has the author, message, number of rows added and a running total ordered by commit id.
    """
    return reports.build_commit_log(History.read(spark, sf_dir), ref)


def read_as_of_version(
    spark: SparkSession, sf_dir: str, commit_id: int | None = None
) -> DataFrame:
    """Read the table as of a commit, defaulting to the latest merge commit.

    Only rows from the commit and its ancestors are visible, so failed writes and other branches are
    excluded even if their ids are lower. An unknown `commit_id` raises an error.
    """
    history = History.read(spark, sf_dir)
    if commit_id is not None:
        return history.at_commit(commit_id)
    merge_commits = history.catalog.commits.filter("merge_parent_id IS NOT NULL")
    return history.shown_by(merge_commits.agg(F.max("commit_id")).first()[0])


def read_as_of_time(
    spark: SparkSession,
    sf_dir: str,
    ref: str = "main",
    as_of: datetime = datetime(2025, 8, 1, 9),
) -> DataFrame:
    """Read a ref's snapshot at the UTC timestamp `as_of`.

    The lookup uses ref update times rather than commit timestamps, so it respects rollbacks. If `as_of`
    precedes the ref's first update, log a warning and return an empty DataFrame.
    """
    history = History.read(spark, sf_dir)
    try:
        return history.at_time(ref, as_of)
    except UnknownVersion as error:
        log.warning("%s", error)
        return history.shown_by(None)


def tag_read(spark: SparkSession, sf_dir: str, tag: str = "train_v1") -> DataFrame:
    """Read a tag's snapshot, which later commits cannot change.

    If no live tag has this name, log a warning and return an empty DataFrame.
    """
    history = History.read(spark, sf_dir)
    try:
        return history.at_tag(tag)
    except UnknownVersion as error:
        log.warning("%s", error)
        return history.shown_by(None)


def rollback_branch(
    spark: SparkSession, sf_dir: str, branch: str = "main", to_ref: str = "eom_2025_08"
) -> DataFrame:
    """Roll a branch back to `to_ref` and return the rows visible before the rollback.

    `still_visible` flags the rows that remain visible. No data is deleted. A target outside the branch's
    lineage is rejected with a warning, leaving the branch unchanged.
    """
    table = create_working_table(spark, sf_dir)
    old_head = table.catalog().head(branch)
    try:
        table.rollback(branch, table.catalog().head(to_ref))
    except RefUpdateRejected as error:
        log.warning("%s", error)
    history = table.history(old_head)
    rows = history.flagged(before=old_head, still_visible=history.catalog.head(branch))
    return rows.filter(F.col("before")).drop("before")


def branch_isolation(
    spark: SparkSession, sf_dir: str, branch: str = "main", fork: str = "sandbox"
) -> DataFrame:
    """Append the feed's new bars to a fork and return the rows of both branches.

    The fork replaces any ref with the same name and shares all existing rows, so only the new bars are
    written. They are not visible on the original branch.
    """
    table = create_working_table(spark, sf_dir)
    feed_bars = _read_feed_bars(spark, sf_dir)
    if table.catalog().head(fork) is not None:
        table.delete_ref(fork)
    table.fork(fork, branch)
    table.append(
        fork,
        lambda existing_rows: anti_join_keys(feed_bars, existing_rows, KEY),
        "load new bars",
    )
    branch_rows, fork_rows = (
        table.read(name).select(F.lit(name).alias("branch"), *QUOTE_COLUMNS)
        for name in (branch, fork)
    )
    return branch_rows.union(fork_rows)


def branch_schema_change(
    spark: SparkSession, sf_dir: str, branch: str = "main", fork: str = "schema_trial"
) -> DataFrame:
    """Evolve the schema on a fork, append the feed's new bars and return the fork's rows.

    Rename `adj_close` to `adjusted_close`, drop `open` and add `channel`. Existing rows are converted on
    read. The job fails if the original branch has changed.
    """
    table = create_working_table(spark, sf_dir)
    original_state = (table.catalog().head(branch), table.read(branch).dtypes)
    column_renames = {"adj_close": "adjusted_close"}
    feed_bars = _read_feed_bars(spark, sf_dir).withColumnsRenamed(column_renames)

    table.fork(fork, branch, replace=True)
    table.alter(
        fork,
        "try a new schema",
        rename=column_renames,
        drop=["open"],
        add={"channel": StringType()},
    )
    table.append(
        fork,
        lambda existing_rows: anti_join_keys(feed_bars, existing_rows, KEY),
        "load new bars",
    )

    # Commits are immutable, so an unchanged head implies unchanged rows.
    if (table.catalog().head(branch), table.read(branch).dtypes) != original_state:
        raise QuoteLakeError(f"{branch!r} has changed along with {fork!r}")
    return table.read(fork).drop("commit_id")


def branch_row_delete(
    spark: SparkSession, sf_dir: str, branch: str = "main"
) -> DataFrame:
    """Delete a branch's incomplete and inverted bars, reload valid ones from the feed and return each row's state.

    Previously visible rows are labelled 'kept' or 'deleted', and new rows 'reloaded'. Earlier commits and
    other refs are unaffected.
    """
    table = create_working_table(spark, sf_dir)
    old_head = table.catalog().head(branch)
    replace_faulty_bars(table, branch, read_table(spark, sf_dir, "feed_bars"))
    before, after = F.col("before"), F.col("after")
    rows = (
        table.history(old_head)
        .flagged(before=old_head, after=table.catalog().head(branch))
        .filter(before | after)
    )
    state = F.when(~after, "deleted").when(before, "kept").otherwise("reloaded")
    return rows.select(state.alias("state"), *QUOTE_COLUMNS)


def promote_branch(
    spark: SparkSession, sf_dir: str, source: str = "dev", target: str = "main"
) -> DataFrame:
    """Merge `source` into `target` if it passes validation, and return the target's rows.

    `promoted` flags the rows added by the merge. The whole merge is rejected, and the reason logged, if any
    new row has low > high or both branches wrote the same key.
    """
    table = create_working_table(spark, sf_dir)
    old_head = table.catalog().head(target)
    promote(table, source, target)
    rows = table.catalog().graph.flag(table.read(target), before=old_head)
    return rows.withColumn("promoted", ~F.col("before")).drop("before")


def staged_promotion(
    spark: SparkSession,
    sf_dir: str,
    branches: tuple[str, ...] = ("dev", "staging", "prod"),
) -> DataFrame:
    """Promote each branch in `branches` to the next and return one row per stage.

    Each row has the counts of new rows, failed rows and conflicting keys, the `outcome` and the target's
    resulting row count. Stages after a rejection still report their counts but are marked 'blocked'.
    """
    table = create_working_table(spark, sf_dir)
    stages = promote_through(table, branches)
    heads = {f"stage_{index}": stage.target_head for index, stage in enumerate(stages)}
    row_counts = (
        table.history().flagged(**heads).agg(*map(F.count_if, heads)).first()
        if stages
        else []
    )
    rows = (
        (index + 1, *astuple(stage)[:-1], row_counts[index])
        for index, stage in enumerate(stages)
    )
    return create_local_dataframe(spark, rows, _STAGE_SCHEMA)


def write_audit_publish(
    spark: SparkSession, sf_dir: str, branch: str = "main", work_branch: str = "audit"
) -> DataFrame:
    """Stage the feed's new bars on a work branch and publish the symbols that pass the audit.

    Return one row per staged symbol. If any bar has low > high, all of that symbol's staged bars stay on
    the work branch, so no series is published with a gap.
    """
    table = create_working_table(spark, sf_dir)
    audit = stage_and_publish(
        table, _read_feed_bars(spark, sf_dir), branch, work_branch
    )
    row_counts = (
        table.read(branch).groupBy("symbol").agg(F.count("*").alias("main_rows"))
    )
    return (
        audit.drop("held_on")
        .join(row_counts, "symbol", "left")
        .fillna({"main_rows": 0})
    )


def promotion_gate_report(
    spark: SparkSession, sf_dir: str, target: str = "main"
) -> DataFrame:
    """Dry-run the promotion of every live branch to `target`.

    Return one row per branch, with a `verdict` of 'ready', 'up_to_date', 'failed_check' or 'conflict'.
    """
    return compare.evaluate_promotion_gates(History.read(spark, sf_dir), target)


def merge_conflict_keys(
    spark: SparkSession, sf_dir: str, target: str = "main"
) -> DataFrame:
    """List the keys that block a promotion because both a branch and `target` wrote them.

    Each row has the close at the merge base and on each branch. `same_values` flags conflicts where both
    branches wrote identical values, which need no manual resolution.
    """
    return compare.conflicts(History.read(spark, sf_dir), target)


def version_diff(
    spark: SparkSession, sf_dir: str, old_ref: str = "main", new_ref: str = "dev"
) -> DataFrame:
    """List the bars whose current values differ between two refs, for review before a promotion.

    Each bar is labelled 'added', 'removed' or 'changed', and changed bars list the columns that differ.
    Bars rewritten with identical values are excluded.
    """
    return compare.bar_changes(History.read(spark, sf_dir), old_ref, new_ref)


def changes_between_tags(
    spark: SparkSession,
    sf_dir: str,
    old_ref: str = "eom_2025_07",
    new_ref: str = "eom_2025_09",
) -> DataFrame:
    """Return the inserts and deletes needed to sync a replica from one version to another.

    This lets downstream systems avoid a full reload. Deletes occur if there was a rollback between the versions.
    """
    return compare.row_changes(History.read(spark, sf_dir), old_ref, new_ref)


def metrics_by_tag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute monthly metrics for every tag to show how historical data was restated.

    Return one row per tag and month, using the latest row for each bar in that version. `restated_bars`
    counts the bars written by more than one commit.
    """
    return reports.compute_monthly_metrics_by_tag(History.read(spark, sf_dir))


def quality_by_ref(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run data quality checks on every branch and tag to identify which versions are safe to use.

    Return one row per live ref, with a violation count for each rule in `quote_quality_report`.
    """
    return reports.count_violations_by_ref(History.read(spark, sf_dir))


def bar_provenance(spark: SparkSession, sf_dir: str, ref: str = "main") -> DataFrame:
    """Trace each of a ref's current bars to the commit and author that wrote it.

    `first_commit_id` is the commit that first wrote the bar, and `restatements` counts later rewrites.
    """
    return reports.get_bar_provenance(History.read(spark, sf_dir), ref)


def expire_unreachable_data(
    spark: SparkSession, sf_dir: str, cutoff: datetime = datetime(2025, 10, 1)
) -> DataFrame:
    """Delete unreachable data from a stored copy of the table and report the result for each commit id.

    Rows are kept if they are reachable from a ref now ('live') or were after `cutoff` ('retained'). Rows
    from 'expired' commits and 'uncommitted' writes are deleted.
    """
    return PartitionedHistoryCopy(History.read(spark, sf_dir)).expire(cutoff)


def failed_write_recovery(
    spark: SparkSession, sf_dir: str, branch: str = "main"
) -> DataFrame:
    """Recover and return the uncommitted bars left by failed writes.

    Bars missing from the branch are appended in a single commit, using the latest failed write for each key.
    """
    return recover_failed_writes(create_working_table(spark, sf_dir), branch)


def migrate_to_versioned(
    spark: SparkSession, sf_dir: str, branch: str = "main"
) -> DataFrame:
    """Migrate the stored quotes to a new versioned table, with one commit per past load, and return its rows.

    Each row has its commit id, load timestamp and the `version_no` in which it first appears. The new table
    supports time travel back to the first load.
    """
    location = scratch_folder(spark, "migrated").uri
    table = migrate(
        read_table(spark, sf_dir, "stock_prices"), "loaded_at", location, branch
    )
    catalog = table.catalog()
    increments = catalog.graph.first_sightings.withColumn("version_no", F.lit(1))
    version_numbers = compute_trunk_totals(
        increments, ["version_no"], catalog.graph.size()
    )
    versions = version_numbers.join(catalog.commits, "commit_id").select(
        "commit_id", "version_no", "committed_at"
    )
    return join_lookup(table.read(branch), versions, ["commit_id"]).select(
        *versions.columns, *QUOTE_COLUMNS
    )


def incremental_summary_refresh(
    spark: SparkSession,
    sf_dir: str,
    old_ref: str = "eom_2025_07",
    new_ref: str = "main",
) -> DataFrame:
    """Materialize the monthly summary at `old_ref`, incrementally refresh it to `new_ref` and return it.

    Only the (symbol, month) keys written by added or removed commits are recomputed. `action` records
    whether the refresh 'inserted', 'updated' or 'kept' each row.
    """
    history = History.read(spark, sf_dir)
    summary = MonthlySummary(spark, scratch_folder(spark, "summary").uri)
    summary.refresh(history, old_ref)
    changed_keys = summary.refresh(history, new_ref).changed_keys
    return (
        summary.read()
        .join(changed_keys, SUMMARY_KEY, "left")
        .fillna({"action": "kept"})
    )


def _read_feed_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    return final_bars(usable_deliveries(read_table(spark, sf_dir, "feed_bars")))
