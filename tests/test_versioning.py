import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quotelake.errors import (
    CommitConflict,
    RefUpdateRejected,
    QuoteLakeError,
    SchemaMismatch,
    UnknownVersion,
)
from quotelake.functions.dates import utc_now
from quotelake.operators import ordered
from quotelake.storage import Folder
from quotelake.versioning import history, journal, queries, sql
from quotelake.versioning.compare import evaluate_promotion_gates
from quotelake.versioning.history import History
from quotelake.versioning.migration import migrate
from quotelake.versioning.promotion import promote, promote_through, stage_and_publish
from quotelake.versioning.summary import MonthlySummary
from quotelake.versioning.table import VersionedTable
from quotelake.versioning.upkeep import (
    PartitionedHistoryCopy,
    recover_failed_writes,
    find_unreachable_folders,
)
from tests.building import NAN, NOON, TUESDAY, bar, feed, quotes, values

INVERTED_PRICES = {"low": 2.0, "high": 1.0}


@pytest.fixture
def table(spark, tmp_path):
    """Return a versioned table whose main branch contains one bar for symbol BASE, added in commit 1."""
    table = VersionedTable(spark, str(tmp_path))
    add(table, "main", "BASE")
    return table


def add(table, branch, symbol, **measures):
    return table.append(
        branch, quotes(table.spark, bar(symbol, **measures)), f"add {symbol}"
    ).commit_id


def symbols(table, ref):
    return values(table.read(ref), "symbol")


def crash(*_, **__):
    raise OSError("a made-up crash")


def test_fork_is_zero_copy_and_isolated(spark, table, tmp_path):
    table.fork("dev", "main")
    assert len(list(tmp_path.rglob("*.parquet"))) == 1
    add(table, "dev", "NEW")
    reopened_table = VersionedTable(spark, str(tmp_path))
    assert (symbols(reopened_table, "main"), symbols(reopened_table, "dev")) == (
        ["BASE"],
        ["BASE", "NEW"],
    )


def test_tags_are_immutable(table):
    table.create_tag("v1", 1)
    new_commit_id = add(table, "main", "NEW")
    for update_tag in (
        lambda: table.create_tag("v1", new_commit_id),
        lambda: table.fork("v1", "main", replace=True),
        lambda: table.rollback("v1", 1),
        lambda: add(table, "v1", "NEW"),
    ):
        with pytest.raises(RefUpdateRejected):
            update_tag()
    assert values(table.history().at_tag("v1"), "symbol") == ["BASE"]


def test_unknown_versions_are_rejected(table):
    for operation in (
        lambda: table.read_commit(99),
        lambda: table.create_tag("v1", 99),
        lambda: table.delete_ref("unknown"),
        lambda: table.history().at_tag("main"),
        lambda: table.history().at_time("main", datetime(2000, 1, 1)),
    ):
        with pytest.raises(UnknownVersion):
            operation()


def test_rolled_back_commit_remains_readable_by_id_and_timestamp(table):
    new_commit_id = add(table, "main", "NEW")
    before_rollback = utc_now()
    table.rollback("main", 1)
    assert symbols(table, "main") == ["BASE"]
    assert values(table.read_commit(new_commit_id), "symbol") == ["BASE", "NEW"]
    assert values(table.history().at_time("main", before_rollback), "symbol") == [
        "BASE",
        "NEW",
    ]
    with pytest.raises(RefUpdateRejected):
        table.rollback("main", new_commit_id)


def test_deleted_branch_reads_empty_and_can_be_recreated(table):
    table.delete_ref("main")
    assert symbols(table, "main") == []
    table.create_branch("main", 1)
    assert symbols(table, "main") == ["BASE"]


def test_empty_batch_creates_no_commit(spark, table):
    assert table.append("main", quotes(spark), "nothing") is None
    assert table.catalog().head("main") == 1


def test_uncommitted_write_is_invisible_and_recovered_exactly_once(table, monkeypatch):
    with monkeypatch.context() as patcher, pytest.raises(OSError):
        patcher.setattr(VersionedTable, "_commit", crash)
        add(table, "main", "LOST")
    assert symbols(table, "main") == ["BASE"]
    assert values(
        recover_failed_writes(table, "main"), "symbol", "failed_commit_id"
    ) == [("LOST", 2)]
    assert recover_failed_writes(table, "main").isEmpty()
    assert values(table.read("main"), "symbol", "commit_id") == [
        ("BASE", 1),
        ("LOST", 3),
    ]


def test_append_retries_on_commit_conflict(spark, table, tmp_path):
    concurrent_writer = VersionedTable(spark, str(tmp_path))
    symbols_per_attempt = []

    def build_batch_with_conflict(snapshot_df):
        symbols_per_attempt.append(values(snapshot_df, "symbol"))
        if len(symbols_per_attempt) == 1:
            add(concurrent_writer, "main", "RIVAL")
        return quotes(spark, bar("OURS"))

    assert table.append("main", build_batch_with_conflict, "race").attempts == 2
    assert symbols_per_attempt == [["BASE"], ["BASE", "RIVAL"]]
    assert symbols(table, "main") == ["BASE", "OURS", "RIVAL"]
    with pytest.raises(CommitConflict):
        table.merge("main", 1, 1, "checked against a head that has moved on")


def test_writer_sees_concurrent_changes_between_its_commits(spark, table, tmp_path):
    table.fork("dev", "main")
    assert symbols(table, "dev") == ["BASE"]
    concurrent_writer = VersionedTable(spark, str(tmp_path))
    concurrent_writer.alter("dev", "drop", drop=["open"])
    add(concurrent_writer, "dev", "RIVAL")
    add(table, "main", "OURS")
    assert (symbols(table, "main"), symbols(table, "dev")) == (
        ["BASE", "OURS"],
        ["BASE", "RIVAL"],
    )
    assert "open" not in table.read("dev").columns


def test_chained_promotion_is_zero_copy_and_idempotent(table, tmp_path):
    table.fork("dev", "main")
    add(table, "dev", "NEW")
    files_before = set(tmp_path.rglob("*.parquet"))
    assert [
        stage.outcome for stage in promote_through(table, ["dev", "main", "prod"])
    ] == ["promoted"] * 2
    assert symbols(table, "prod") == ["BASE", "NEW"]
    assert set(tmp_path.rglob("*.parquet")) == files_before
    assert promote(table, "dev", "main").outcome == "up_to_date"


def test_rejected_promotion_reports_reason_and_leaves_heads_unchanged(table):
    table.fork("dev", "main")
    add(table, "dev", "BOTH", **INVERTED_PRICES)
    main_head = add(table, "main", "BOTH")
    assert [
        stage.outcome for stage in promote_through(table, ["dev", "main", "prod"])
    ] == ["failed_check", "blocked"]
    assert promote(table, "dev", "main", fails=F.col("close") < 0).outcome == "conflict"
    assert (table.catalog().head("main"), table.catalog().head("prod")) == (
        main_head,
        None,
    )


def test_schema_change_is_isolated_to_branch_until_promoted(table):
    for branch in ("trial", "other"):
        table.fork(branch, "main")
    table.alter(
        "trial", "rename", rename={"close": "last"}, add={"channel": StringType()}
    )
    table.alter("other", "drop", drop=["open"])
    assert "close" in table.read("main").columns
    assert promote(table, "trial", "main").outcome == "promoted"
    assert values(table.read("main"), "last", "channel") == [(1.0, None)]
    with pytest.raises(SchemaMismatch):
        promote(table, "other", "main")


def test_publish_quarantines_entire_symbol_if_any_bar_fails_audit(spark, table):
    bars = quotes(
        spark,
        bar("BASE"),
        bar("GOOD"),
        bar("BAD"),
        bar("BAD", TUESDAY, **INVERTED_PRICES),
    )
    audit_rows = values(stage_and_publish(table, bars, "main", "audit"))
    assert audit_rows == [("BAD", 2, 1, False, "audit"), ("GOOD", 1, 0, True, None)]
    ((*rerun_audit, quarantine_branch),) = values(
        stage_and_publish(table, bars, "main", "audit")
    )
    assert rerun_audit == ["BAD", 2, 1, False]
    stage_and_publish(table, quotes(spark, bar("LATER")), "main", "audit")
    assert values(table.catalog().live_refs(), "ref_name") == [
        "audit",
        quarantine_branch,
        "main",
    ]
    assert symbols(table, "main") == ["BASE", "GOOD", "LATER"]
    assert symbols(table, "audit") == ["BAD", "BAD", "BASE", "GOOD"]


def test_publish_skips_bar_committed_concurrently_during_audit(
    spark, table, monkeypatch
):
    original_added_by = table.added_by

    def added_by_with_concurrent_write(commit):
        add(table, "main", "BOTH")
        return original_added_by(commit)

    monkeypatch.setattr(table, "added_by", added_by_with_concurrent_write)
    stage_and_publish(table, quotes(spark, bar("BOTH"), bar("OURS")), "main", "audit")
    assert symbols(table, "main") == ["BASE", "BOTH", "OURS"]


def test_expiry_and_promotion_gates_handle_branch_with_evolved_schema(spark, table):
    table.fork("dev", "main")
    table.alter("dev", "rename", rename={"low": "bottom"}, drop=["open"])
    renamed_df = quotes(spark, bar("NEW", **INVERTED_PRICES)).withColumnRenamed(
        "low", "bottom"
    )
    retained_id, rolled_back_id = (
        table.append("dev", renamed_df, "load").commit_id for _ in range(2)
    )
    table.rollback("dev", retained_id)
    assert values(evaluate_promotion_gates(table.history(), "main")) == [
        ("dev", 1, 1, 0, "failed_check")
    ]
    assert [
        folder.rpartition("=")[2]
        for folder in find_unreachable_folders(table, utc_now())
    ] == [str(rolled_back_id)]

    history_copy = PartitionedHistoryCopy(table.history())
    files_before = set(history_copy.history().rows.inputFiles())
    commit_states = values(history_copy.expire(utc_now()))
    assert commit_states == [
        (1, "live", 1, 1),
        (2, "live", 0, 0),
        (3, "live", 1, 1),
        (4, "expired", 1, 0),
    ]
    assert values(history_copy.history().at_ref("dev"), "symbol", "low") == [
        ("BASE", None),
        ("NEW", 2.0),
    ]
    assert all(
        Folder(spark, file).exists() == ("commit_id=4" not in file)
        for file in files_before
    )


def test_migration_is_idempotent_and_returns_writable_table(
    spark, tmp_path, monkeypatch
):
    next_day = NOON + timedelta(1)
    location = str(tmp_path)
    source_df = quotes(spark, bar("A"), bar("A"), bar("B", loaded_at=next_day))
    with monkeypatch.context() as patcher, pytest.raises(OSError):
        patcher.setattr(Folder, "claim", crash)
        migrate(source_df, "loaded_at", location)
    assert symbols(VersionedTable(spark, location), "main") == []
    assert add(migrate(source_df, "loaded_at", location), "main", "C") == 3
    table = migrate(source_df, "loaded_at", location)
    assert symbols(table, "main") == ["A", "A", "B", "C"]
    assert values(
        table.history().at_time("main", next_day - timedelta(seconds=1)), "symbol"
    ) == ["A", "A"]
    with pytest.raises(QuoteLakeError, match="differ"):
        migrate(source_df.distinct(), "loaded_at", location)


def test_summary_drops_stale_rows_after_failed_refresh_and_rollback(
    spark, table, tmp_path, monkeypatch
):
    summary = MonthlySummary(spark, str(tmp_path / "summary"))
    add(table, "main", "GONE")
    summary.refresh(table.history(), "main")
    add(table, "main", "HALF")
    with monkeypatch.context() as patcher, pytest.raises(OSError):
        patcher.setattr(summary, "_log_refresh", crash)
        summary.refresh(table.history(), "main")
    assert values(summary.read(), "symbol") == ["BASE", "GONE"]
    table.rollback("main", 1)
    add(table, "main", "BASE", close=2.0)
    assert summary.refresh(table.history(), "main").counts == {
        "inserted": 0,
        "updated": 1,
        "removed": 1,
    }
    assert values(summary.read(), "symbol", "bars", "close") == [("BASE", 1, 2.0)]


@pytest.mark.parametrize("max_group_rows", [2, ordered.MAX_GROUP_ROWS])
def test_summary_ignores_null_keys_duplicates_and_missing_values(
    spark, table, tmp_path, monkeypatch, max_group_rows
):
    monkeypatch.setattr(ordered, "MAX_GROUP_ROWS", max_group_rows)
    summary = MonthlySummary(spark, str(tmp_path / "summary"))
    assert summary.refresh(table.history(), "absent").counts == {
        "inserted": 0,
        "updated": 0,
        "removed": 0,
    }
    initial_bars = [
        bar("A", volume=2),
        bar("A", TUESDAY, 9.0, high=9.0, volume=9),
        bar("", close=None),
        bar("A", None),
    ]
    table.append(
        "main",
        quotes(spark, *initial_bars, *initial_bars, bar(None), bar(None), bar(None)),
        "load twice",
    )
    assert summary.refresh(table.history(), "main").counts == {
        "inserted": 3,
        "updated": 0,
        "removed": 0,
    }
    table.append(
        "main", quotes(spark, bar("A", TUESDAY, NAN), bar(None, close=2.0)), "restate"
    )
    assert summary.refresh(table.history(), "main").counts == {
        "inserted": 0,
        "updated": 1,
        "removed": 0,
    }
    monthly_rows = values(summary.read(), "symbol", "bars", "high", "close", "volume")
    assert monthly_rows == [
        ("", 1, None, None, None),
        ("A", 2, None, 1.0, 2),
        ("BASE", 1, None, 1.0, None),
    ]


def test_ref_updates_are_metadata_only(spark, small_data, tmp_path):
    base_history = History.read(spark, small_data)
    unreadable_df = base_history.rows.filter(
        F.raise_error("the rows were read").isNull()
    )
    table = VersionedTable(
        spark, str(tmp_path), base=History(unreadable_df, base_history.catalog)
    )
    table.fork("copy", "main")
    table.rollback("copy", base_history.catalog.head("eom_2025_08"))
    assert table.catalog().head("copy") == base_history.catalog.head("eom_2025_08")


def test_long_log_is_read_from_few_files_despite_incomplete_compaction(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(journal, "FOLD_EVERY", 4)
    for seq in range(2, 30):
        table.fork("dev", "main", replace=True)
        if seq == 8:
            (tmp_path / "folds" / "8" / "rows" / "_SUCCESS").unlink()
    reopened_table = VersionedTable(spark, str(tmp_path))
    assert add(reopened_table, "dev", "NEW") == 2
    assert values(reopened_table.catalog().refs, "seq") == list(range(1, 31))
    assert len(reopened_table.catalog().refs.inputFiles()) == 5
