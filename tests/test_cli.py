import re
from pathlib import Path

import pytest

from quotelake.cli import main
from quotelake.functions.dates import utc_now
from quotelake.jobs import discover_jobs, get_job_parameters, parse_job_arguments
from quotelake.tables.catalog import BY_DAY, Table
from tests.building import (
    MONDAY,
    TUESDAY,
    bar,
    closes,
    feed,
    quotes,
    requests,
    responses,
    values,
    make_wide_response_body,
)

README = Path(__file__).parents[1] / "README.md"


@pytest.fixture
def run(spark, capsys):
    """Provide a helper that runs a CLI command, checks its exit status and returns its output."""

    def run_command(command, *extra_args, status=0):
        assert main([*command.split(), *extra_args]) == status
        return "".join(capsys.readouterr())

    return run_command


def test_schedule_populates_table_queryable_by_sql(spark, run, table_name, tmp_path):
    feed(spark, bar("A", close=12.25), bar("B")).write.parquet(str(tmp_path / "feed"))
    table_args = f"--table {table_name}"
    assert "no table" in run(f"preview {table_args}", status=1)
    assert "2 rows" in run(
        f"schedule {table_args} --start {MONDAY} --end {TUESDAY} --tickers a,b --feed {tmp_path}/feed"
    )
    assert "adj_close: double" in run(f"preview {table_args}")
    assert "12.25" in run(
        f"sql {table_args} --param s=A",
        "SELECT close FROM stock_prices WHERE symbol = :s",
    )


def test_ingest_fails_on_invalid_date(run, table_name):
    command = f"ingest --table {table_name} --trade-date 2025-02-30 --tickers A --client builtins:print"
    assert "bad_date" in run(command, status=1)


def test_missing_response_fails_run_but_other_requests_are_loaded(
    spark, run, table_name, tmp_path
):
    requests(spark, (MONDAY, "A"), (MONDAY, "B")).write.parquet(f"{tmp_path}/requests")
    responses(spark, (1, make_wide_response_body(MONDAY, A=2.0))).write.parquet(
        f"{tmp_path}/responses"
    )
    run(
        f"ingest-requests {tmp_path}/requests --responses {tmp_path}/responses --table {table_name}",
        status=1,
    )
    assert closes(Table.open(spark, table_name).read()) == [("A", MONDAY, 2.0)]


def test_reading_missing_location_fails_without_creating_it(run, table_name, tmp_path):
    assert "no table at" in run(
        f"preview --table {table_name} --location {tmp_path}/mistyped", status=1
    )
    assert not (tmp_path / "mistyped").exists()


def test_table_maintenance_commands(spark, run, table_name, tmp_path):
    daily_table = Table.create(
        spark, f"{table_name}_daily", partition_by=BY_DAY, location=f"{tmp_path}/prices"
    )
    daily_table.append(quotes(spark, bar("A"), bar("B"), bar("B")))
    feed(spark, bar("A", close=2.0), bar("A", TUESDAY)).write.parquet(
        f"{tmp_path}/feed"
    )
    table_args = f"--table {table_name} --location {tmp_path}/prices"
    assert "1 bars inserted, 1 updated" in run(
        f"upsert {table_args} --feed {tmp_path}/feed"
    )
    assert "1 bars restated" in run(
        f"restate {table_args} --feed {tmp_path}/feed --start {TUESDAY} --end {TUESDAY}"
    )
    assert "'rows_before': 4, 'rows_after': 3" in run(
        f"compact {table_args} {table_name}_compact"
    )
    assert "write.format.default" in run(f"describe {table_args}")


def test_versioning_commands(spark, run, tmp_path):
    feed(spark, bar("GOOD"), bar("BAD", low=2.0, high=1.0)).write.parquet(
        str(tmp_path / "feed")
    )
    location_args = f"--location {tmp_path}/lake"
    load_command = f"schedule {location_args} --start {MONDAY} --end {MONDAY} --feed {tmp_path}/feed"
    run(f"{load_command} --ref main --tickers GOOD")
    assert "no ref 'dev'" in run(f"promote dev main {location_args}", status=1)
    run(f"fork dev {location_args}")
    run(f"{load_command} --ref dev --tickers BAD")
    assert "failed_check" in run(f"promote dev main {location_args}", status=1)
    assert re.search(r"BAD.*added", run(f"diff main dev {location_args}"))

    before_rollback = utc_now().isoformat()
    run(f"rollback dev 1 {location_args}")
    run(f"tag v1 --source dev {location_args}")
    assert "BAD" not in run(f"preview {location_args} --ref v1")
    assert "BAD" in run(f"preview {location_args} --ref dev --as-of {before_rollback}")
    assert run(f"log dev {location_args}").count("load quotes") == 1
    run(f"delete-ref dev {location_args}")
    assert re.findall("dev|main|v1", run(f"refs {location_args}")) == ["main", "v1"]


def test_lists_jobs_and_writes_job_output(spark, run, small_data, tmp_path):
    assert "normalize_requests" in run("jobs")
    run(f"run normalize_requests --data {small_data} --output {tmp_path}/result")
    assert "ok" in values(spark.read.parquet(f"{tmp_path}/result"), "verdict")


def test_job_parameters_are_parsed_and_validated(spark, run, small_data, tmp_path):
    command = f"run weekday_requests --data {small_data}"
    run(f"{command} --set start={MONDAY} --set end={MONDAY} --output {tmp_path}/result")
    assert set(values(spark.read.parquet(f"{tmp_path}/result"), "trade_date")) == {
        MONDAY
    }
    for setting in ("start=someday", "unknown=1"):
        with pytest.raises(SystemExit):
            run(f"{command} --set {setting}")


def test_all_job_parameters_can_be_parsed_from_strings():
    for job in discover_jobs().values():
        # This value is valid as a number, a date and a string.
        raw_args = {parameter.name: "20250602" for parameter in get_job_parameters(job)}
        assert parse_job_arguments(job, raw_args).keys() == raw_args.keys()


def test_readme_lists_every_job():
    assert [
        name for name in discover_jobs() if f"`{name}`" not in README.read_text()
    ] == []


def test_readme_examples_run(spark, tmp_path):
    examples = "\n".join(
        re.findall(r"```python\n(.*?)```", README.read_text(), re.DOTALL)
    )
    exec(examples.replace('"lake/', f'"{tmp_path}/'), {"__name__": "__main__"})
