"""Replace faulty bars on a branch without modifying its earlier versions."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.measures import rule_violation_conditions, nullify_nan_prices
from quotelake.operators.joins import join_lookup
from quotelake.operators.pruning import prune_by_dates
from quotelake.schema import KEY
from quotelake.sources.long_feed import final_bars, usable_deliveries
from quotelake.storage import materialize
from quotelake.versioning.history import current_bars
from quotelake.versioning.table import VersionedTable

log = logging.getLogger(__name__)

_DELETE_MESSAGE = "delete faulty bars"


@dataclass(frozen=True)
class RepairResult:
    """Counts of the rows deleted and reloaded by a repair."""

    deleted_rows: int
    reloaded_rows: int


def replace_faulty_bars(
    table: VersionedTable, branch: str, feed: DataFrame, is_faulty: Column | None = None
) -> RepairResult:
    """Delete every key whose current bar matches `is_faulty`, then reload valid replacements from the feed.

    NaN is treated as null when evaluating the condition, which defaults to a missing measure or low > high.
    All rows for a key are deleted so that an older row cannot become current. Each step creates one commit,
    or none if it is a no-op. If a run is interrupted between the steps, the next run completes the reload.
    """
    if is_faulty is None:
        is_faulty = (
            rule_violation_conditions()["incomplete_rows"]
            | rule_violation_conditions()["inverted_rows"]
        )
    is_faulty = F.coalesce(is_faulty, F.lit(False))
    delete_commit = table.delete(
        branch,
        lambda df: nullify_nan_prices(current_bars(df)).filter(is_faulty),
        _DELETE_MESSAGE,
    )

    history, reload_commit = table.history(), None
    if history.deletions is not None:
        catalog = history.catalog
        commits = catalog.graph.flag(catalog.commits, on_branch=catalog.head(branch))
        repair_commits = commits.filter(
            F.col("on_branch") & (F.col("message") == _DELETE_MESSAGE)
        )
        deleted_keys = materialize(
            history.deletions.join(repair_commits, "commit_id", "left_semi")
            .select(KEY)
            .distinct()
        )
        feed_bars = final_bars(
            join_lookup(
                prune_by_dates(usable_deliveries(feed), deleted_keys),
                deleted_keys,
                KEY,
                "left_semi",
            )
        )
        reload_commit = table.append_missing(
            branch, materialize(feed_bars.filter(~is_faulty)), "reload deleted bars"
        )
    result = RepairResult(
        delete_commit.rows if delete_commit else 0,
        reload_commit.rows if reload_commit else 0,
    )
    log.info("%s: %s", branch, result)
    return result
