"""Read-only comparisons between versions and branches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.measures import is_low_above_high, nullify_nan_prices
from quotelake.operators.latest import latest_per_key
from quotelake.operators.pruning import prune_by_dates
from quotelake.schema import KEY, MEASURES
from quotelake.versioning.history import BRANCH, History
from quotelake.versioning.promotion import gate_verdict

_SYMMETRIC_DIFF_PREDICATE = "old AND NOT new OR new AND NOT old"


def row_changes(history: History, old_ref: str, new_ref: str) -> DataFrame:
    """Return the rows to 'insert' and 'delete' to get from `old_ref` to `new_ref`, without a shuffle."""
    diff_df = _flag_ref_membership(history, old_ref, new_ref).filter(
        _SYMMETRIC_DIFF_PREDICATE
    )
    change_type = F.when(F.col("new"), "insert").otherwise("delete")
    return diff_df.select(change_type.alias("change"), *history.rows.columns)


def bar_changes(history: History, old_ref: str, new_ref: str) -> DataFrame:
    """Return the symbols and dates whose latest bar is 'added', 'removed' or 'changed' between two refs.

    Only dates with rows exclusive to one ref can differ, so other dates are pruned before the shuffle.
    """
    flagged_df = nullify_nan_prices(_flag_ref_membership(history, old_ref, new_ref))
    in_old, in_new = F.col("old"), F.col("new")
    bars_df = (
        prune_by_dates(
            flagged_df.filter(in_old | in_new),
            flagged_df.filter(_SYMMETRIC_DIFF_PREDICATE),
        )
        .groupBy(KEY)
        .agg(
            *_latest_bar_aggregates("old", in_old),
            *_latest_bar_aggregates("new", in_new),
        )
    )
    changed_columns = F.concat_ws(
        ",", *(F.when(~_sides_equal(name, "old", "new"), name) for name in MEASURES)
    )
    change_type = (
        F.when(F.col("old_commit_id").isNull(), "added")
        .when(F.col("new_commit_id").isNull(), "removed")
        .when(changed_columns != "", "changed")
    )
    return (
        bars_df.withColumn("change", change_type)
        .filter("change IS NOT NULL")
        .withColumn(
            "changed_columns", F.when(F.col("change") == "changed", changed_columns)
        )
        .select(
            *KEY,
            "change",
            "changed_columns",
            "old_close",
            "new_close",
            "old_volume",
            "new_volume",
        )
    )


def conflicts(history: History, main_branch: str) -> DataFrame:
    """Return the bars written on both a live branch and `main_branch` since they diverged."""
    return _BranchComparison(history, main_branch).conflicts()


def evaluate_promotion_gates(
    history: History, main_branch: str, fails: Column | None = None
) -> DataFrame:
    """Return the gate metrics and verdict for promoting each live branch to `main_branch`."""
    comparison = _BranchComparison(history, main_branch)
    new_df = comparison.own_rows.groupBy("branch").agg(
        F.count("*").alias("new_rows"),
        F.count_if(is_low_above_high() if fails is None else fails).alias(
            "failed_rows"
        ),
    )
    conflicts_df = (
        comparison.conflicts()
        .groupBy("branch")
        .agg(F.count("*").alias("conflict_keys"))
    )
    counts_df = (
        comparison.heads.select("branch")
        .join(new_df, "branch", "left")
        .join(conflicts_df, "branch", "left")
    )
    return counts_df.fillna(0).withColumn("verdict", gate_verdict())


class _BranchComparison:
    """Compares every other live branch with the main branch and exposes each one's unmerged rows."""

    def __init__(self, history: History, main_branch: str):
        history.require_no_deletions()
        catalog = history.catalog
        branches_df = catalog.live_refs(BRANCH).withColumnRenamed("ref_name", "branch")
        flagged_df = nullify_nan_prices(
            history.flagged(on_main=catalog.head(main_branch))
        )
        self.heads = branches_df.filter(F.col("branch") != main_branch)
        self.lineages = catalog.graph.lineages(self.heads)
        self.main_rows = flagged_df.filter("on_main")
        self.off_main = flagged_df.filter("NOT on_main").drop("on_main")
        self.own_rows = self.off_main.join(self.lineages, "commit_id")

    def conflicts(self) -> DataFrame:
        """Return conflicting bars, deduplicating each branch by key first to avoid join fan-out."""
        renames = {name: f"branch_{name}" for name in ["commit_id", *MEASURES]}
        branch_latest_df = latest_per_key(
            self.own_rows, ["branch", *KEY], "commit_id"
        ).withColumnsRenamed(renames)
        shared_commits_df = self.lineages.withColumn("shared", F.lit(True))
        compared_df = (
            prune_by_dates(self.main_rows, self.off_main)
            .join(branch_latest_df, KEY)
            .join(shared_commits_df, ["branch", "commit_id"], "left")
            .groupBy(*branch_latest_df.columns)
            .agg(
                *_latest_bar_aggregates("main", F.col("shared").isNull()),
                *_latest_bar_aggregates("base", F.col("shared")),
            )
        )
        measure_matches = F.array(
            *(_sides_equal(name, "branch", "main") for name in MEASURES)
        )
        return compared_df.filter("main_commit_id IS NOT NULL").select(
            "branch",
            *KEY,
            "branch_commit_id",
            "main_commit_id",
            "base_close",
            "branch_close",
            "main_close",
            (~F.array_contains(measure_matches, False)).alias("same_values"),
        )


def _flag_ref_membership(history: History, old_ref: str, new_ref: str) -> DataFrame:
    return history.flagged(
        old=history.catalog.head(old_ref), new=history.catalog.head(new_ref)
    )


def _latest_bar_aggregates(prefix: str, condition: Column) -> list[Column]:
    """Build `<prefix>_<column>` aggregates for the commit ID and measures of the latest row matching `condition`."""
    version = F.when(condition, F.col("commit_id"))
    return [
        F.max_by(name, version).alias(f"{prefix}_{name}")
        for name in ["commit_id", *MEASURES]
    ]


def _sides_equal(column: str, left_prefix: str, right_prefix: str) -> Column:
    return F.col(f"{left_prefix}_{column}").eqNullSafe(
        F.col(f"{right_prefix}_{column}")
    )
