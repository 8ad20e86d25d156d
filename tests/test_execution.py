"""Tests for job execution: file scans, shuffles and storage of intermediate results."""

import re
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from quotelake.jobs import discover_jobs
from quotelake.operators import asof, frames, joins, ordered
from quotelake.operators.ordered import OrderedGroups
from quotelake.plans import schedule
from quotelake.session import clone_session
from quotelake.sources import providers
from quotelake.sources.dataset import read_table
from quotelake.sources.text_bars import parse_csv_lines, parse_json_lines
from quotelake.sources.text_lines import split_files_into_lines
from quotelake.storage import Folder, materialize, release_materialized, step_scope
from quotelake.tables import maintenance
from quotelake.tables.catalog import Table
from quotelake.versioning import summary
from tests.building import MONDAY, bar, feed, quotes, values
from tests.comparing import assert_matches_sql, get_job_sql

JOBS = discover_jobs()


@pytest.fixture
def plan(capsys):
    def get_plan_text(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan_text


def max_rows_per_task(df):
    # Hash every column so that column pruning cannot change the plan being measured.
    task_stats_df = df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"), F.max(F.xxhash64(*df.columns))
    )
    return max(task.rows for task in task_stats_df.collect())


def make_ticker_list_and_runs(spark, symbols, weeks):
    """Return a synthetic ticker list and its scheduled weekday runs."""
    lists_df = (
        spark.range(symbols)
        .coalesce(1)
        .selectExpr("'all' AS list_name", "string(id) AS symbol")
    )
    return lists_df, materialize(
        schedule.weekday_runs(lists_df, MONDAY, MONDAY + timedelta(7 * weeks - 1))
    )


def capture_return_values(monkeypatch, target, name):
    """Patch a function and return a list that collects the results of subsequent calls."""
    original, results = getattr(target, name), []

    def wrapper(*args, **kwargs):
        results.append(original(*args, **kwargs))
        return results[-1]

    monkeypatch.setattr(target, name, wrapper)
    return results


def test_load_prunes_partitions_by_trade_date(spark, table_name, plan):
    table = Table.create(spark, table_name)
    table.append(quotes(spark, bar("A"), bar("A", MONDAY + timedelta(60))))
    plan_text = plan(table.read_days_of(quotes(spark, bar("B"))))
    (partition_filters,) = (
        line for line in plan_text.splitlines() if line.startswith("PartitionFilters")
    )
    assert "2025-06-01" in partition_filters
    assert "EqualTo(trade_date,2025-06-02)" in plan_text


@pytest.mark.parametrize(
    "name",
    ["read_as_of_version", "read_as_of_time", "tag_read", "changes_between_tags"],
)
def test_version_filter_is_pushed_down_to_scan(spark, small_data, plan, name):
    plan_text = plan(JOBS[name](spark, small_data))
    assert "In(commit_id" in plan_text
    assert "Exchange" not in plan_text


@pytest.mark.parametrize("name", ["normalize_requests", "unpivot_wide_feed"])
def test_reshaping_needs_no_shuffle(spark, small_data, plan, name):
    assert "Exchange" not in plan(JOBS[name](spark, small_data))


@pytest.mark.parametrize(
    "name",
    ["daily_returns", "rolling_price_stats", "exponential_averages", "max_drawdown"],
)
def test_series_is_preaggregated_and_windows_share_one_shuffle(
    spark, small_data, plan, name
):
    plan_text = plan(JOBS[name](spark, small_data))
    assert (
        "struct<trade_date:date,adj_close:double,symbol:string,loaded_at:timestamp_ntz>"
        in plan_text
    )
    assert "partial_max_by" in plan_text
    assert plan_text.count("hashpartitioning") == 2


@pytest.mark.parametrize("name", ["feed_store_reconciliation", "daily_top_movers"])
def test_partial_top_k_runs_before_shuffle(spark, small_data, plan, name):
    assert ", Partial" in plan(JOBS[name](spark, small_data))


@pytest.mark.parametrize(
    "name",
    [
        "requested_quotes_lookup",
        "count_existing",
        "skip_if_loaded",
        "provider_window_fetch",
    ],
)
def test_requested_keys_are_broadcast_only_within_limit(
    spark, awkward_data, plan, monkeypatch, name
):
    # Materializing the timeline would hide its upstream joins from the plan.
    monkeypatch.setattr(asof, "materialize_counted", lambda df: (df, df.count()))
    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert "BroadcastExchange" in plan(JOBS[name](session, awkward_data))
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 10)
    result_df = JOBS[name](session, awkward_data)
    assert "BroadcastExchange" not in plan(result_df)
    assert_matches_sql(result_df, awkward_data, get_job_sql(name))


@pytest.mark.parametrize(
    ("keys", "kept", "gathered"),
    [(100, 100, [100]), (101, 1000, [101]), (500, 1000, [])],
)
def test_keys_far_above_broadcast_limit_are_not_materialized(
    spark, monkeypatch, keys, kept, gathered
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 100)
    keys_df = spark.range(2000).withColumn("id", F.col("id") % keys)
    with step_scope() as steps:
        assert values(
            joins.prefilter_by_keys(spark.range(1000), keys_df, ["id"]), "id"
        ) == list(range(kept))
        assert [step.count() for step in steps] == gathered


@pytest.mark.parametrize("hot_rows", [0, 300_000])
def test_task_size_is_bounded_with_many_small_groups(spark, hot_rows):
    df = spark.range(-hot_rows, 1_500_000).withColumn("key", F.greatest("id", F.lit(0)))
    assert max_rows_per_task(OrderedGroups.of(df, ["key"], ["id"]).whole) < 300_000


def test_small_request_file_is_exploded_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(providers, "join_as_of", lambda probes_df, *_: probes_df)
    lists_df, runs_df = make_ticker_list_and_runs(spark, symbols=1000, weeks=24)
    requests_df = materialize(
        schedule.build_run_requests(runs_df, lists_df, tickers_per_call=200).coalesce(1)
    )
    probes_df = providers.bars_from_feed(feed(spark, bar("0")))(requests_df).bars
    assert probes_df.count() == 1000 * 120 * 7
    assert max_rows_per_task(probes_df) < 300_000


def test_runs_of_large_ticker_list_are_distributed_across_tasks(spark):
    lists_df, runs_df = make_ticker_list_and_runs(spark, symbols=15_000, weeks=20)
    run_symbols_df = schedule.expand_run_symbols(runs_df, lists_df)
    assert run_symbols_df.count() == 15_000 * 100
    assert max_rows_per_task(run_symbols_df) < 300_000


@pytest.mark.parametrize("name", ["scheduled_provider_ingest", "provider_window_fetch"])
def test_small_task_size_does_not_change_fetched_rows(
    spark, awkward_data, monkeypatch, name
):
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 200)
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 10)
    assert_matches_sql(JOBS[name](spark, awkward_data), awkward_data, get_job_sql(name))


def test_compaction_shuffles_and_sorts_once(spark, small_data, plan, monkeypatch):
    captured_results = capture_return_values(monkeypatch, Table, "_arranged")
    JOBS["compact_quote_table"](spark, small_data)
    ((written_df, _),) = captured_results
    assert re.findall(r"\(\d+\) (Exchange|Sort|HashAggregate)\b", plan(written_df)) == [
        "Exchange",
        "Sort",
    ]


def test_compaction_task_size_is_bounded_with_skewed_date_and_hot_key(
    spark, table_name, monkeypatch
):
    monkeypatch.setattr(ordered, "MAX_GROUP_ROWS", 100)
    monkeypatch.setattr(maintenance, "MAX_RANGE_ROWS", 100)
    shuffled_dfs = capture_return_values(monkeypatch, maintenance, "_in_ranges_of_days")
    quotes_df = quotes(spark, *(bar(str(max(i, 0))) for i in range(-500, 2000)))
    assert maintenance.compact(quotes_df, table_name).figures["rows_after"] == 2000
    assert max_rows_per_task(*shuffled_dfs) < 200


@pytest.mark.parametrize("broadcast", [True, False])
def test_summary_refresh_shuffles_daily_rows_once(
    spark, small_data, plan, monkeypatch, broadcast
):
    session = clone_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "10m" if broadcast else "-1"}
    )
    steps = []
    monkeypatch.setattr(
        summary, "materialize", lambda df: steps.append(df) or materialize(df)
    )
    result_df = JOBS["incremental_summary_refresh"](session, small_data)
    plan_text = plan(steps[-1])
    (daily_exchange,) = re.finditer(
        r"\) Exchange\nInput .*(trade_date|count#)", plan_text
    )
    assert ("Join type: LeftSemi" in plan_text[: daily_exchange.start()]) == broadcast
    assert "adj_close" not in plan_text
    assert_matches_sql(
        result_df, small_data, get_job_sql("incremental_summary_refresh")
    )


def test_skewed_month_is_deduplicated_before_summary_shuffle(spark, monkeypatch):
    monkeypatch.setattr(ordered, "MAX_GROUP_ROWS", 100)
    shuffled_dfs = capture_return_values(monkeypatch, summary, "deal_out")
    df = quotes(spark, bar("A"), *(bar("HOT", volume=i) for i in range(500)))
    df = df.withColumns(
        {"commit_id": F.col("volume"), "month_start": F.trunc("trade_date", "month")}
    )
    bars_df = summary._get_current_bars_for_months(
        materialize(df.filter("volume = 0")), df
    )
    assert values(bars_df, "symbol", "volume") == [("HOT", 499)]
    assert values(*shuffled_dfs, "symbol") == ["A", "HOT"]


@pytest.mark.parametrize("parse", [parse_csv_lines, parse_json_lines])
def test_line_parser_codegen_stays_below_jit_method_size_limit(
    spark, small_data, capsys, parse
):
    session = clone_session(spark, {"spark.sql.adaptive.enabled": "false"})
    parse(
        split_files_into_lines(read_table(session, small_data, "feed_files"))
    ).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_cloned_session_inherits_config_without_modifying_parent(spark):
    parent = clone_session(spark, {"spark.sql.shuffle.partitions": "3"})
    child = clone_session(parent, {"spark.sql.ansi.enabled": "false"})
    assert child.conf.get("spark.sql.shuffle.partitions") == "3"
    assert (
        spark.conf.get("spark.sql.shuffle.partitions"),
        parent.conf.get("spark.sql.ansi.enabled"),
    ) == ("4", "true")


def test_materialize_writes_to_checkpoint_directory(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files
    assert all(spark.conf.get("spark.checkpoint.dir") in file for file in files)


def test_release_deletes_only_files_materialized_by_library(spark, tmp_path):
    def all_files_exist(files):
        return all(Folder(spark, file).exists() for file in files)

    spark.range(3).write.parquet(str(tmp_path / "given"))
    input_df = spark.read.parquet(str(tmp_path / "given"))
    outer_df = materialize(input_df)
    released_df = materialize(input_df)
    files = [df.inputFiles() for df in (input_df, outer_df, released_df)]
    with step_scope():
        files.append(materialize(outer_df).inputFiles())
        release_materialized(input_df, released_df)
    assert list(map(all_files_exist, files)) == [True, True, False, False]


def test_exactly_one_concurrent_claim_succeeds(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    with ThreadPoolExecutor(8) as pool:
        claim_results = list(pool.map(lambda i: folder.claim("1", str(i)), range(8)))
    assert claim_results.count(True) == 1
    assert (folder.names(), folder.claimed_text("1")) == (
        ["1"],
        str(claim_results.index(True)),
    )
