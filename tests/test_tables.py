from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

from quotelake.errors import QuoteLakeError, SchemaMismatch, TableNotFound
from quotelake.operators import ordered
from quotelake.schema import QUOTE_COLUMNS
from quotelake.sources.dataset import read_table
from quotelake.tables import queries
from quotelake.tables.catalog import (
    BY_DAY,
    BY_MONTH,
    BY_SYMBOL_AND_DAY,
    FORMAT_PROPERTY,
    Table,
)
from quotelake.tables.evolution import SchemaVersion, upgrade
from quotelake.tables.inspection import partition_profile, preview, run_sql
from quotelake.tables.maintenance import compact, restate_days, upsert, upsert_in_place
from quotelake.tables.sql import PARTITION_FIGURES_SQL
from tests.building import (
    MONDAY,
    NAN,
    NOON,
    TUESDAY,
    WEDNESDAY,
    bar,
    closes,
    feed,
    make_df,
    quotes,
    values,
)
from tests.comparing import assert_matches_sql

NEXT_MONTH = MONDAY + timedelta(35)


@pytest.mark.parametrize(
    ("layout", "file_format"),
    [(BY_MONTH, "orc"), (BY_DAY, "parquet"), (BY_SYMBOL_AND_DAY, "parquet")],
)
def test_edge_case_symbols_round_trip_in_every_partition_layout(
    spark, table_name, layout, file_format
):
    df = quotes(
        spark,
        *(
            bar(symbol, volume=2**63 - 1)
            for symbol in ["0041937", "K'X", "L/W", "G=F", "^ZQX"]
        ),
    )
    Table.create(
        spark, table_name, partition_by=layout, file_format=file_format
    ).append(df)
    table = Table.open(spark, f"spark_catalog.{table_name}")
    assert (table.partition_by, table.properties()[FORMAT_PROPERTY]) == (
        layout,
        file_format,
    )
    assert all(file.endswith(file_format) for file in table.read().inputFiles())
    assert values(table.read(), *df.columns) == values(df)


def test_append_resolves_columns_by_name_and_requires_all_columns(spark, table_name):
    table = Table.create(spark, table_name)
    df = quotes(spark, bar("A", open=5.0))
    assert table.append(df.select(sorted(df.columns))) == {"rows": 1}
    assert values(table.read()) == values(df)
    with pytest.raises(SchemaMismatch):
        table.append(df.drop("close"))


def test_ensure_registers_existing_files_at_location(spark, table_name, tmp_path):
    Table.ensure(spark, table_name, location=str(tmp_path)).append(
        quotes(spark, bar("A"))
    )
    assert values(
        Table.ensure(spark, f"{table_name}_again", location=str(tmp_path)).read(),
        "symbol",
    ) == ["A"]


def test_ensure_rejects_files_with_different_partition_layout(
    spark, table_name, tmp_path
):
    table = Table.create(
        spark, table_name, partition_by=BY_SYMBOL_AND_DAY, location=str(tmp_path)
    )
    table.append(quotes(spark, bar("L/W")))
    with pytest.raises(SchemaMismatch, match="'symbol', 'trade_date'"):
        Table.ensure(spark, f"{table_name}_again", location=str(tmp_path))


def test_preview_raises_for_missing_table(spark, table_name):
    with pytest.raises(TableNotFound):
        preview(spark, table_name, "stock_prices")


def test_sql_parameters_are_bound_not_interpolated(spark):
    df = quotes(spark, bar("K'X"), bar("A"))
    sql = "SELECT symbol FROM held WHERE symbol = :wanted"
    assert values(run_sql(df, "held", sql, {"wanted": "K'X"}), "symbol") == ["K'X"]


def test_preview_returns_ten_stored_rows(spark, awkward_data):
    preview_counts = Counter(
        map(repr, queries.catalog_table_preview(spark, awkward_data).collect())
    )
    stored_counts = Counter(
        map(
            repr,
            read_table(spark, awkward_data, "stock_prices")
            .select(QUOTE_COLUMNS)
            .collect(),
        )
    )
    assert preview_counts.total() == 10
    assert preview_counts <= stored_counts


def test_partition_stats_match_sql(spark, awkward_data):
    stats_df = queries.partition_stats(spark, awkward_data).drop("file_count")
    assert_matches_sql(stats_df, awkward_data, PARTITION_FIGURES_SQL)


def test_partition_profile_counts_rows_and_files(spark, table_name):
    table = Table.create(spark, table_name, partition_by=BY_DAY)
    table.append(quotes(spark, bar("A"), bar("B"), bar("A", TUESDAY)))
    table.append(quotes(spark, bar("C")))
    stats_df = partition_profile(table).filter("column_name = 'close'")
    assert values(stats_df, "trade_date", "row_count", "file_count") == [
        (MONDAY, 3, 2),
        (TUESDAY, 1, 1),
    ]


def test_restate_days_overwrites_only_affected_partitions(spark, table_name):
    table = Table.create(spark, table_name, partition_by=BY_DAY)
    table.append(
        quotes(
            spark, bar("A"), bar("A", TUESDAY), bar("B", TUESDAY), bar("A", WEDNESDAY)
        )
    )
    unaffected_files = {
        file for file in table.read().inputFiles() if str(TUESDAY) not in file
    }
    for _ in range(2):
        assert (
            restate_days(
                table,
                feed(spark, bar("A", MONDAY, 2.0), bar("A", TUESDAY, 2.0)),
                TUESDAY,
                WEDNESDAY,
            )
            == 1
        )
    assert closes(table.read()) == [
        ("A", MONDAY, 1.0),
        ("A", TUESDAY, 2.0),
        ("A", WEDNESDAY, 1.0),
    ]
    assert unaffected_files < set(table.read().inputFiles())


def test_restate_days_preserves_other_days_in_monthly_partition(spark, table_name):
    table = Table.create(spark, table_name)
    table.append(
        quotes(spark, bar("A"), bar("A"), bar("B", TUESDAY), bar("A", NEXT_MONTH))
    )
    assert (
        restate_days(table, feed(spark, bar("A", TUESDAY, 2.0)), MONDAY, NEXT_MONTH)
        == 1
    )
    assert restate_days(table, feed(spark), MONDAY, NEXT_MONTH) == 0
    assert closes(table.read()) == [
        *[("A", MONDAY, 1.0)] * 2,
        ("A", TUESDAY, 2.0),
        ("A", NEXT_MONTH, 1.0),
    ]


def test_restate_days_rejects_table_partitioned_by_symbol(spark, table_name):
    table = Table.create(spark, table_name, partition_by=BY_SYMBOL_AND_DAY)
    with pytest.raises(QuoteLakeError, match="not partitioned by day"):
        restate_days(table, feed(spark, bar("A")), MONDAY, MONDAY)


@pytest.mark.parametrize("layout", [BY_MONTH, BY_DAY, BY_SYMBOL_AND_DAY])
def test_upsert_in_place_rewrites_only_changed_partitions(spark, table_name, layout):
    table = Table.create(spark, table_name, partition_by=layout)
    table.append(
        quotes(
            spark, bar("A"), bar("A"), bar("B"), bar("B", TUESDAY), bar("B", NEXT_MONTH)
        )
    )
    unaffected_files = {
        file for file in table.read().inputFiles() if f"{NEXT_MONTH:=%Y-%m}" in file
    }
    updates_df = feed(spark, bar("A", close=2.0), bar("LATE"), bar("B", NEXT_MONTH))

    counts = [upsert_in_place(table, updates_df) for _ in range(2)]
    assert counts == [{"inserted": 1, "updated": 1}, {"inserted": 0, "updated": 0}]
    assert values(table.read(), "symbol", "close") == [
        ("A", 2.0),
        *[("B", 1.0)] * 3,
        ("LATE", 1.0),
    ]
    assert len(unaffected_files & set(table.read().inputFiles())) == 1


def test_upsert_reports_change_counts_and_is_idempotent(spark, table_name):
    stored_df = quotes(
        spark,
        bar("CORRECTED"),
        bar("SAME"),
        bar("NEWER", loaded_at=NOON + timedelta(1)),
    )
    updates_df = feed(
        spark,
        bar("CORRECTED", close=2.0),
        bar("SAME"),
        bar("NEWER", close=2.0),
        bar("LATE"),
    )
    result = upsert(stored_df, updates_df, table_name)
    assert result.figures == {"rows": 4, "inserted": 1, "updated": 1}
    assert upsert(result.table.read(), updates_df, f"{table_name}_2").figures == {
        "rows": 4,
        "inserted": 0,
        "updated": 0,
    }


def test_compaction_reports_metrics_and_preserves_source_table(spark, table_name):
    source_table = Table.create(spark, table_name, partition_by=BY_SYMBOL_AND_DAY)
    source_table.append(quotes(spark, bar("A"), bar("A"), bar("B"), bar("A", TUESDAY)))
    metrics = compact(source_table.read(), f"{table_name}_compact").figures
    assert metrics == {
        "rows_before": 4,
        "rows_after": 3,
        "files_before": 3,
        "files_after": 1,
    }
    assert source_table.read().count() == 4


@pytest.mark.parametrize("max_group_rows", [0, 2, ordered.MAX_GROUP_ROWS])
def test_compaction_handles_edge_cases_regardless_of_key_skew(
    spark, table_name, monkeypatch, max_group_rows
):
    monkeypatch.setattr(ordered, "MAX_GROUP_ROWS", max_group_rows)
    next_day = NOON + timedelta(1)
    stored_df = quotes(
        spark,
        *(bar("COPIES"), bar("COPIES"), bar("COPIES", close=None, loaded_at=next_day)),
        *(bar("TIE"), bar("TIE", close=2.0), bar("TIE", close=3.0, loaded_at=next_day)),
        *(
            bar("NAN", close=NAN),
            bar("NAN", close=NAN),
            bar("ZERO", close=0.0),
            bar("ZERO", close=-0.0),
        ),
        *(
            bar("UNTIMED", loaded_at=None),
            bar("PARTLY"),
            bar("PARTLY", close=2.0, loaded_at=None),
        ),
        *(bar(None), bar(None), bar("", None)),
    )
    compacted_df = (
        compact(stored_df, table_name)
        .table.read()
        .withColumn("close", F.col("close").cast("string"))
    )
    assert values(
        compacted_df,
        "symbol",
        "trade_date",
        "close",
        "loaded_at",
        "stored_rows",
        "loads",
    ) == [
        (None, MONDAY, "1.0", NOON, 2, 1),
        ("", None, "1.0", NOON, 1, 1),
        ("COPIES", MONDAY, None, next_day, 3, 2),
        ("NAN", MONDAY, "NaN", NOON, 2, 1),
        ("PARTLY", MONDAY, "1.0", NOON, 2, 2),
        ("TIE", MONDAY, "3.0", next_day, 3, 3),
        ("UNTIMED", MONDAY, None, None, 1, 1),
        ("ZERO", MONDAY, "0.0", NOON, 2, 1),
    ]


def test_readding_dropped_column_does_not_restore_old_values(spark):
    df = make_df(spark, "vol int, origin string", {"vol": 2**31 - 1, "origin": "desk"})
    schema_v2 = SchemaVersion(df.schema).changed(
        rename={"vol": "volume"}, widen={"vol": LongType()}, drop=["origin"]
    )
    upgraded_df = upgrade(
        df, [schema_v2, schema_v2.changed(add={"origin": StringType()})]
    )
    assert values(upgraded_df.select(F.col("volume") + 1, "origin")) == [(2**31, None)]


@pytest.mark.parametrize(
    "change",
    [
        {"widen": {"volume": IntegerType()}},
        {"drop": ["unknown"]},
        {"rename": {"volume": "origin"}},
        {"drop": ["origin"], "add": {"origin": StringType()}},
    ],
)
def test_lossy_or_ambiguous_schema_change_is_rejected(spark, change):
    with pytest.raises(SchemaMismatch):
        SchemaVersion(StructType.fromDDL("volume bigint, origin string")).changed(
            **change
        )
