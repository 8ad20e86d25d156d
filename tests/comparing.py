"""Comparing a query's result with a DuckDB statement over the same dataset folder."""

import importlib
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quotelake.jobs import discover_jobs


def get_job_sql(job_name: str) -> str:
    """The statement of a job's result, from the `sql` module beside the job."""
    module = importlib.import_module(
        discover_jobs()[job_name].__module__.replace(".queries", ".sql")
    )
    return getattr(module, f"{job_name.upper()}_SQL")


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run `sql` with each of the folder's tables as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def assert_matches_sql(
    result: DataFrame, data_dir: str, sql: str, expect_rows: bool = True
) -> None:
    """Same columns, types and rows, in any order. Doubles may differ in their last digits.

    A comparison of no rows with no rows proves little, so a test must say that it means one.
    """
    actual = result.toArrow()
    expected = run_sql(data_dir, sql)
    assert (expected.num_rows > 0) == expect_rows
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    doubles_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    order = [(field.name, "ascending") for field in doubles_last]
    actual = actual.sort_by(order)
    expected = expected.sort_by(order)
    for field in doubles_last:
        ours, theirs = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert ours.is_null().equals(theirs.is_null()), field.name
            np.testing.assert_allclose(
                ours, theirs, rtol=1e-9, atol=1e-12, err_msg=field.name
            )
        elif not ours.equals(theirs):
            row = next(row for row in range(len(ours)) if ours[row] != theirs[row])
            assert (
                actual.slice(row, 1).to_pylist() == expected.slice(row, 1).to_pylist()
            )
