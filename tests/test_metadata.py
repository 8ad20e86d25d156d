"""Tests for metadata parsing and search. All documents, including the malformed ones, are synthetic."""

import json
import re

import pytest

from quotelake.metadata import queries
from quotelake.metadata.documents import list_members, read_documents
from quotelake.metadata.search import find_columns, index_tables, rank_tables
from quotelake.metadata.snapshots import trace_ancestry
from quotelake.operators.frames import create_local_dataframe
from quotelake.sources.dataset import read_table
from tests.building import values

JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    list: "array",
    dict: "object",
}


def make_metadata_files_df(spark, **documents):
    files = (
        (f"db/{name}/metadata/00001.metadata.json", json.dumps(body))
        for name, body in documents.items()
    )
    return create_local_dataframe(spark, files, "file_path string, body string")


def make_table_metadata(*columns, comment=""):
    fields = [
        {"id": field_id, "name": name, "type": "double"}
        for field_id, name in enumerate(columns)
    ]
    return {
        "current-schema-id": 0,
        "schemas": [{"schema-id": 0, "fields": fields}],
        "properties": {"comment": comment},
    }


def parse_expected_json_members(body):
    try:
        document = json.loads(body or "")
    except ValueError:
        document = None
    if not isinstance(document, dict):
        return {"": ("unreadable", None, None, None, None)}
    return {
        name: (
            JSON_TYPES.get(type(value), "null"),
            value if isinstance(value, str) else None,
            value if type(value) is int and -(2**63) <= value < 2**63 else None,
            len(value) if isinstance(value, list | dict) else None,
            value,
        )
        for name, value in document.items()
    }


@pytest.mark.parametrize("dataset", ["awkward_data", "medium_data"])
def test_metadata_scan_matches_json_parser(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    files = read_table(spark, data_dir, "metadata_files").collect()
    expected = {
        (file.file_path, name): attrs
        for file in files
        for name, attrs in parse_expected_json_members(file.body).items()
    }
    rows = queries.metadata_json_scan(spark, data_dir).collect()
    assert len(rows) == len(expected)
    assert {
        row[:2]: (*row[2:6], row.value_json and json.loads(row.value_json))
        for row in rows
    } == expected


def test_reads_multiline_json_and_reports_unreadable_files(spark, tmp_path):
    bodies = {
        "indented": '{\n  "name": "größe"\n}'.encode(),
        "cut off": b'{"a',
        "empty": b"",
        "latin": b'{"a":"\xf6"}',
    }
    for name, body in bodies.items():
        (tmp_path / f"{name}.json").write_bytes(body)
    members = list_members(read_documents(spark, f"{tmp_path}/*.json"))
    assert values(members, "value_type", "text_value") == [
        ("string", "größe"),
        *[("unreadable", None)] * 3,
    ]


def test_trace_ancestry_follows_long_chain_and_stops_at_cycle(spark):
    cycle = [
        {"snapshot-id": i, "parent-snapshot-id": (i + 1) % 500} for i in range(500)
    ]
    document = {
        "current-snapshot-id": 0,
        "snapshots": [*cycle, {"snapshot-id": 900, "parent-snapshot-id": 0}],
    }
    depths = values(
        trace_ancestry(make_metadata_files_df(spark, quotes=document)),
        "snapshot_id",
        "steps_back",
    )
    assert depths == [*((i, i) for i in range(500)), (900, None)]


def test_find_columns_treats_search_term_as_literal(spark):
    files = make_metadata_files_df(
        spark, quotes=make_table_metadata("Gain_%", "gain_x", "net gain_% today")
    )
    matches = values(find_columns(files, "GAIN_%"), "column_name", "matched_on")
    assert matches == [("Gain_%", "exact_name"), ("net gain_% today", "name")]


def test_rank_tables_matches_questions_semantically(spark):
    files = make_metadata_files_df(
        spark,
        equity_bars=make_table_metadata(
            "symbol", "adjClose", comment="End of day figures"
        ),
        fx_rates=make_table_metadata("pair", "bid_size"),
        wheat_weekly=make_table_metadata("turnover"),
        staff=make_table_metadata("name", comment="The people of the firm"),
        sp100=make_table_metadata("level"),
        sp500=make_table_metadata("level"),
    )
    entries = [("stocks", "equity"), ("grain", "wheat"), ("of the", None)]
    entries += [("foreign exchange", "fx"), ("exchange foreign", "staff")]
    expected = {
        "Where are the closing prices of stocks?": "db/equity_bars",
        "FOREIGN\u00a0exchange": "db/fx_rates",
        "grain volume": "db/wheat_weekly",
        "levels of the SP500": "db/sp500",
    }
    questions = create_local_dataframe(
        spark,
        enumerate([*expected, "the penguins", None]),
        "question_id bigint, question string",
    )
    glossary = create_local_dataframe(spark, entries, "phrase string, meaning string")
    ranked = rank_tables(index_tables(files), questions, glossary, top=1)
    assert dict(values(ranked, "question", "table_dir")) == expected


def test_semantic_search_top_results_are_relevant_for_labeled_questions(
    spark, large_data
):
    expected_patterns = {
        "Where are the daily stock prices?": "/stock_prices_",
        "Where are the daily closing prices of stocks?": "/stock_(prices|closes)_",
        "Do we have a history of foreign exchange quotes with bid sizes?": "/currency_(history|prices)_",
        "Which tables hold bond features for risk models?": "/bond_features_",
        "derivatives key figures": "/option_summary_",
        "Do we have any research data on unit trusts?": "^research/fund_",
        "candles for government debt": "/bond_bars_",
        "past values of wheat": "/grain_history_",
        "index model inputs": "/index_features_",
        "show me Aktien and the traded value": "/stock_",
    }
    ranked = values(
        queries.lake_semantic_search(spark, large_data, list(expected_patterns), top=3),
        "question",
        "table_dir",
    )
    assert len(ranked) == 3 * len(expected_patterns)
    assert [
        (question, table)
        for question, table in ranked
        if not re.search(expected_patterns[question], table)
    ] == []


def test_semantic_search_ranks_results_by_descending_score(spark, medium_data):
    results = queries.lake_semantic_search(spark, medium_data, top=5).toPandas()
    by_question = results.sort_values("place").groupby("question_id")
    assert len(by_question) > 50
    for _, matches in by_question:
        assert list(matches["place"]) == [1, 2, 3, 4, 5][: len(matches)]
        assert matches["score"].is_monotonic_decreasing
