"""Concurrent loads that commit to the same branch of a versioned table."""

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from quotelake.ingest.daily import LoadReport, load_requests
from quotelake.ingest.load import Branch
from quotelake.sources.providers import Provider


def load_concurrently(
    requests_by_writer: Mapping[str, DataFrame], branch: Branch, provider: Provider
) -> dict[str, LoadReport]:
    """Load each writer's requests concurrently and return a report per writer.

    Each writer fetches once and checks for existing bars key by key, so the keys added to the branch
    do not depend on commit order. On a commit conflict, the writer rechecks its bars against the new
    branch head and retries. No locks are taken, so the writers could also be separate applications.
    """

    def run_writer(writer: str) -> LoadReport:
        return load_requests(
            requests_by_writer[writer],
            replace(branch, author=writer),
            provider,
            fill_gaps=True,
        )

    with ThreadPoolExecutor(max(1, len(requests_by_writer))) as pool:
        inherit_session = inheritable_thread_target(branch.table.spark)
        futures = {
            writer: pool.submit(inherit_session(run_writer), writer)
            for writer in requests_by_writer
        }
    return {writer: future.result() for writer, future in futures.items()}
