"""Promotion of validated data between branches."""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.measures import is_low_above_high
from quotelake.operators.joins import anti_join_keys
from quotelake.operators.pruning import prune_by_dates
from quotelake.schema import KEY
from quotelake.storage import materialize, materialize_counted
from quotelake.versioning.table import VersionedTable

log = logging.getLogger(__name__)

REJECTION_STATUSES = ("failed_check", "conflict", "blocked")


@dataclass(frozen=True)
class PromotionResult:
    """The metrics and outcome of a promotion.

    Metrics cover only commits exclusive to one ref. `new_rows` and `failed_rows` count rows in the
    source's exclusive commits; `conflict_keys` counts keys written by the exclusive commits of both.
    `target_head` is the target's head afterwards. `outcome` is 'promoted', 'up_to_date' or one of
    `REJECTION_STATUSES`. A deletion counts as a row of the deleting commit.
    """

    source_ref: str
    target_ref: str
    new_rows: int
    failed_rows: int
    conflict_keys: int
    outcome: str
    target_head: int | None


def gate_verdict() -> Column:
    """Derive a branch's promotion status from its `new_rows`, `failed_rows` and `conflict_keys` columns."""
    return (
        F.when(F.col("new_rows") == 0, "up_to_date")
        .when(F.col("failed_rows") > 0, "failed_check")
        .when(F.col("conflict_keys") > 0, "conflict")
        .otherwise("ready")
    )


def promote(
    table: VersionedTable,
    source: str,
    target: str,
    keys: Sequence[str] = KEY,
    fails: Column | None = None,
    blocked: bool = False,
) -> PromotionResult:
    """Merge `source` into `target`, unless a new row matches `fails` or the branches conflict on `keys`.

    By default, a row fails validation if its low exceeds its high. The merge is atomic and copies no
    rows. Only commits exclusive to one branch are read. If `blocked`, compute metrics without merging.
    """
    catalog = table.catalog()
    source_head = catalog.head(source)
    target_head = catalog.head(target)
    schema_head = table.newer_schema(target_head, source_head)
    history = table.history(schema_head)
    writes_df = history.rows.withColumn(
        "_fails", is_low_above_high() if fails is None else fails
    )
    if history.deletions is not None:
        writes_df = writes_df.unionByName(history.deletions, allowMissingColumns=True)

    in_source = F.col("_source")
    key_metrics_df = (
        history.catalog.graph.flag(writes_df, _source=source_head, _target=target_head)
        .filter("_source AND NOT _target OR _target AND NOT _source")
        .groupBy(*keys)
        .agg(
            F.count_if(in_source).alias("_new"),
            F.count_if(in_source & F.col("_fails")).alias("_failed"),
            (F.bool_or(in_source) & F.bool_or(~in_source)).alias("_on_both"),
        )
    )
    counts_df = key_metrics_df.agg(
        F.sum("_new").alias("new_rows"),
        F.sum("_failed").alias("failed_rows"),
        F.count_if("_on_both").alias("conflict_keys"),
    )
    metrics = counts_df.fillna(0).withColumn("outcome", gate_verdict()).first()
    result = PromotionResult(
        source, target, target_head=target_head, **metrics.asDict()
    )

    is_schema_only_change = (
        result.outcome == "up_to_date" and schema_head != target_head
    )
    if blocked:
        result = replace(result, outcome="blocked")
    elif result.outcome == "ready" or is_schema_only_change:
        merge_id = table.merge(
            target, target_head, source_head, f"promote {source} to {target}"
        )
        result = replace(result, outcome="promoted", target_head=merge_id)
    log.log(
        logging.WARNING if result.outcome in REJECTION_STATUSES else logging.INFO,
        "%s",
        result,
    )
    return result


def promote_through(
    table: VersionedTable,
    branches: Sequence[str],
    keys: Sequence[str] = KEY,
    fails: Column | None = None,
) -> list[PromotionResult]:
    """Promote each branch to the next in order. A rejection blocks all downstream promotions."""
    results = []
    for source, target in pairwise(branches):
        blocked = bool(results) and results[-1].outcome in REJECTION_STATUSES
        results.append(promote(table, source, target, keys, fails, blocked))
    return results


def stage_and_publish(
    table: VersionedTable,
    bars_df: DataFrame,
    branch: str,
    staging_branch: str,
    fails: Column | None = None,
) -> DataFrame:
    """Run write-audit-publish: stage the bars missing from `branch` and publish the symbols that pass.

    The audit reads the staged data back from storage. Symbols with no rows matching `fails` are
    published to `branch` in one commit. The rest are quarantined on `staging_branch` for repair; if
    there are none, it is deleted. If `staging_branch` still exists from an earlier run, this run adds
    a random suffix to the name.

    Returns one audit row per symbol. For unpublished symbols, `held_on` names the staging branch.
    """
    if table.catalog().head(staging_branch) is not None:
        staging_branch = f"{staging_branch}-{uuid.uuid4().hex[:8]}"
    table.fork(staging_branch, branch)
    fork_commit_id = table.catalog().head(staging_branch)
    staged_df = table.added_by(
        table.append_missing(staging_branch, materialize(bars_df), "stage new bars")
    )
    failed_row_count = F.count_if(is_low_above_high() if fails is None else fails)
    metrics_df = staged_df.groupBy("symbol").agg(
        F.count("*").alias("staged_rows"),
        failed_row_count.alias("failed_rows"),
        (failed_row_count == 0).alias("published"),
        F.when(failed_row_count > 0, staging_branch).alias("held_on"),
    )
    audit_df, quarantined_count = materialize_counted(metrics_df, ~F.col("published"))
    valid_df = staged_df.join(audit_df.filter("NOT published"), "symbol", "left_anti")

    def get_unpublished_rows(snapshot_df: DataFrame) -> DataFrame:
        head_changed = table.catalog().head(branch) != fork_commit_id
        return (
            anti_join_keys(valid_df, prune_by_dates(snapshot_df, staged_df), KEY)
            if head_changed
            else valid_df
        )

    table.append(branch, get_unpublished_rows, f"publish from {staging_branch}")
    if not quarantined_count and table.catalog().head(staging_branch) is not None:
        table.delete_ref(staging_branch)
    return audit_df
