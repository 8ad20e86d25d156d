"""Commit log, provenance, metrics and data quality reports for a versioned table's branches and tags."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.dates import is_weekday, month_start
from quotelake.functions.measures import (
    rule_violation_conditions,
    turnover,
    nullify_nan_prices,
)
from quotelake.operators.latest import latest_per_key
from quotelake.operators.ordered import OrderedGroups, running_sum
from quotelake.schema import KEY
from quotelake.versioning.history import TAG, History, current_bars


def build_commit_log(history: History, ref: str) -> DataFrame:
    """Return the commits in a ref's lineage, with the number of rows each added and a running total."""
    catalog = history.catalog
    commits = (
        catalog.graph.flag(catalog.commits, shown=catalog.head(ref))
        .filter("shown")
        .join(history.commit_sizes(), "commit_id", "left")
        .withColumn("rows_added", F.coalesce("rows", F.lit(0)))
    )
    ordered_commits = OrderedGroups.of(
        commits, ["shown"], ["commit_id"], size_bound=catalog.graph.size()
    )
    return (
        ordered_commits.add(total_rows=running_sum(F.col("rows_added")))
        .rows()
        .withColumn("is_merge", F.col("merge_parent_id").isNotNull())
        .select(
            "commit_id",
            "parent_id",
            "committed_at",
            "author",
            "message",
            "is_merge",
            "rows_added",
            "total_rows",
        )
    )


def get_bar_provenance(history: History, ref: str) -> DataFrame:
    """Return each current bar's close, latest commit, first commit and restatement count."""
    writes = history.at_ref(ref).select(*KEY, "close", "commit_id").distinct()
    bars = current_bars(
        writes,
        F.min("commit_id").alias("first_commit_id"),
        (F.count("*") - 1).alias("restatements"),
    )
    commits = history.catalog.commits.select("commit_id", "committed_at", "author")
    return bars.join(commits, "commit_id").select(
        *bars.columns, "committed_at", "author"
    )


def compute_monthly_metrics_by_tag(history: History) -> DataFrame:
    """Compute monthly metrics for every live tag to show how published values have changed.

    Rows are repartitioned by symbol before the join with tag lineages, so the shuffle size does
    not grow with the number of tags.
    """
    history.require_no_deletions()
    catalog = history.catalog
    lineages = catalog.graph.lineages(
        catalog.live_refs(TAG).withColumnRenamed("ref_name", "tag")
    )
    tagged_rows = history.rows.join(lineages, "commit_id", "left_semi")
    writes = (
        tagged_rows.select("commit_id", *KEY, "close", "volume")
        .distinct()
        .repartition("symbol")
    )
    bars = latest_per_key(
        writes.join(lineages, "commit_id"),
        ["tag", *KEY],
        "commit_id",
        F.count("*").alias("writers"),
    )
    symbol_metrics = bars.groupBy(
        "tag", month_start(F.col("trade_date")).alias("month_start"), "symbol"
    ).agg(
        F.count("*").alias("bars"),
        F.lit(1).alias("symbols"),
        F.count_if(F.col("writers") > 1).alias("restated_bars"),
        F.sum("volume").alias("total_volume"),
        F.sum(turnover()).alias("turnover"),
    )
    metric_cols = ["bars", "symbols", "restated_bars", "total_volume", "turnover"]
    return symbol_metrics.groupBy("tag", "month_start").agg(
        *(F.sum(name).alias(name) for name in metric_cols)
    )


def count_violations_by_ref(history: History) -> DataFrame:
    """Return each live ref's row count, violation count per rule and overall `passed` flag.

    Each row is validated once, even if several refs share it. `surplus_rows` counts duplicates beyond
    the first row per key, both within and across commits.
    """
    history.require_no_deletions()
    catalog = history.catalog
    rules = rule_violation_conditions() | {
        "weekend_rows": ~is_weekday(F.col("trade_date"))
    }
    counts_by_commit = (
        nullify_nan_prices(history.rows)
        .groupBy("commit_id")
        .agg(
            F.count("*").alias("shown_rows"),
            *(F.count_if(rule).alias(name) for name, rule in rules.items())
        )
    )
    refs = catalog.live_refs()
    count_cols = ["shown_rows", *rules]
    lineages = catalog.graph.lineages(refs)
    sum_exprs = (F.sum(name).alias(name) for name in count_cols)
    row_counts = (
        lineages.join(counts_by_commit, "commit_id").groupBy("ref_name").agg(*sum_exprs)
    )
    writer_sets = (
        lineages.join(history.writer_sets(), "commit_id").drop("commit_id").distinct()
    )
    key_counts = writer_sets.groupBy("ref_name").agg(F.sum("keys").alias("keys"))
    report = (
        refs.join(row_counts, "ref_name", "left")
        .join(key_counts, "ref_name", "left")
        .fillna(0, [*count_cols, "keys"])
    )
    report = report.withColumn(
        "surplus_rows", F.col("shown_rows") - F.col("keys")
    ).drop("keys")
    return report.withColumn("passed", F.greatest("surplus_rows", *rules) == 0)
