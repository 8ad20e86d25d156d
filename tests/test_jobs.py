"""Check that every job with a DuckDB reference query returns the same results as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from quotelake.jobs import discover_jobs
from tests.comparing import assert_matches_sql, get_job_sql

JOBS = discover_jobs()

# These jobs have partly unspecified or approximate results, so their packages' tests validate them separately.
WITHOUT_SQL = {
    "approx_correlated_symbols",
    "approx_feed_cardinality",
    "approx_heavy_symbols",
    "approx_measure_quantiles",
    "bar_revision_model",
    "catalog_table_preview",
    "concurrent_branch_writers",
    "lake_semantic_search",
    "metadata_json_scan",
    "notebook_sample",
    "partition_stats",
    "return_factor_model",
    "stream_branch_commits",
    "symbol_return_clusters",
    "volume_forecast_model",
}

# These jobs return no rows on the edge-case dataset.
JOBS_USING_REALISTIC_ROWS = {
    "duplicate_landed_files",
    "merge_conflict_keys",
    "tagged_feature_table",
}


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_data, medium_data):
    """Run the selected jobs' comparisons concurrently, since one job on small tables leaves most cores idle."""

    def compare(name):
        data_dir = medium_data if name in JOBS_USING_REALISTIC_ROWS else awkward_data
        assert_matches_sql(JOBS[name](spark, data_dir), data_dir, get_job_sql(name))

    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(compare, name) for name in job_names}


@pytest.mark.parametrize("name", [name for name in JOBS if name not in WITHOUT_SQL])
def test_job_matches_reference_sql_on_edge_case_data(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize(
    "name",
    [
        "daily_ingest",
        "promote_branch",
        "metrics_by_tag",
        "incremental_summary_refresh",
    ],
)
def test_job_matches_reference_sql_on_realistic_data(spark, small_data, name):
    assert_matches_sql(JOBS[name](spark, small_data), small_data, get_job_sql(name))


@pytest.mark.parametrize(
    "name",
    ["daily_ingest", "branch_isolation", "compact_quote_table", "stream_upsert_bars"],
)
def test_write_job_accepts_empty_tables(spark, empty_data, name):
    assert_matches_sql(
        JOBS[name](spark, empty_data), empty_data, get_job_sql(name), expect_rows=False
    )
