"""Daily load: parse the request, skip it if already loaded, then fetch, reshape, cast and append.

All requests are processed in one query plan and one append. A single request is a one-row DataFrame.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quotelake.errors import InvalidRequest, ProviderFailure
from quotelake.functions.binding import with_columns_computed_once
from quotelake.ingest.load import Load, Target, start_load
from quotelake.operators.latest import first_per_key
from quotelake.plans.guard import is_loaded, with_existing_rows
from quotelake.plans.requests import validate_requests, requested_days, single_request
from quotelake.schema import KEY
from quotelake.sources.providers import Provider
from quotelake.sources.responses import (
    bars_in_window,
    first_response_per_request,
    readable_responses,
)
from quotelake.storage import materialize

log = logging.getLogger(__name__)

STATUSES = ["invalid", "skipped", "failed", "empty", "loaded"]


@dataclass(frozen=True)
class LoadReport:
    """Request counts by status, and the number of bars fetched and appended."""

    load: Load
    statuses: dict[str, int]
    fetched_rows: int

    @property
    def appended_rows(self) -> int:
        return self.load.appended_rows

    def __str__(self) -> str:
        return f"requests {self.statuses}: {self.fetched_rows} rows fetched, {self.appended_rows} appended"


def evaluate_requests(
    requests: DataFrame,
    existing: DataFrame,
    provider: Provider,
    fill_gaps: bool = False,
) -> DataFrame:
    """Evaluate each request independently, fetching only those that are valid and not already loaded.

    Returns the validated requests with `existing_rows`, the response's `attempt`, `day_bars` (its bars
    for the trade date), `fetched` (the requested tickers in those bars) and the first matching `status`:

    - invalid: the date is invalid or there are no tickers;
    - skipped: any of its tickers already exists for that date (all of them, with `fill_gaps`);
    - failed: the provider returned no parseable response;
    - empty: the response has no data for that date, e.g. on a holiday;
    - loaded.
    """
    validated = materialize(with_existing_rows(validate_requests(requests), existing))
    is_valid = F.col("verdict") == "ok"
    is_skipped = is_loaded(fill_gaps)
    responses = first_response_per_request(
        readable_responses(provider(validated.filter(is_valid & ~is_skipped)))
    )
    day_bars = bars_in_window(days=1, first_ticker=F.get("tickers", 0))
    joined = with_columns_computed_once(
        validated.join(responses, "request_id", "left"), day_bars=day_bars
    ).drop("bars")
    status = (
        F.when(~is_valid, "invalid")
        .when(is_skipped, "skipped")
        .when(F.col("response_id").isNull(), "failed")
        .when(F.size("fetched") == 0, "empty")
        .otherwise("loaded")
    )
    return joined.withColumn(
        "fetched", F.array_intersect("day_bars.symbol", "tickers")
    ).withColumn("status", status)


def deduplicate_fetched_bars(outcomes: DataFrame) -> DataFrame:
    """Deduplicate `day_bars` per `fetched` symbol and date, keeping the first bar of the lowest request ID."""
    unrequested = F.col("unasked")

    def is_fetched(bar: Column) -> Column:
        # Search the shorter list. It is usually tiny, since nearly all or almost none of a response was requested.
        by_exclusion = F.when(
            F.size(unrequested) < F.size("fetched"),
            ~F.array_contains(unrequested, bar["symbol"]),
        )
        return by_exclusion.otherwise(F.array_contains("fetched", bar["symbol"]))

    with_unrequested = with_columns_computed_once(
        outcomes, unasked=F.array_except("day_bars.symbol", "fetched")
    )
    bars = with_unrequested.select(
        "request_id", F.inline(F.filter("day_bars", is_fetched))
    )
    return first_per_key(bars, KEY, "request_id", "element")


def load_requests(
    requests: DataFrame, target: Target, provider: Provider, fill_gaps: bool = False
) -> LoadReport:
    """Process a DataFrame of requests (request_id, trade_date, tickers) as a single idempotent load.

    Invalid and failed requests are counted without aborting the load.
    With `fill_gaps`, partially loaded requests are also fetched and their missing bars appended.
    """
    load = start_load(requests.sparkSession, target)
    existing = load.stored_on_days_of(requested_days(requests))
    outcomes = evaluate_requests(requests, existing, provider, fill_gaps)

    observation = Observation()
    status_counts = (
        F.count_if(F.col("status") == status).alias(status) for status in STATUSES
    )
    outcomes = outcomes.observe(
        observation, F.sum(F.array_size("fetched")).alias("bars"), *status_counts
    )
    outcomes = materialize(outcomes.select("request_id", "fetched", "day_bars"))
    totals = {name: count for name, count in observation.get.items() if count}
    report = LoadReport(load, fetched_rows=totals.pop("bars", 0), statuses=totals)

    if report.fetched_rows:
        append = load.append_missing if fill_gaps else load.append
        append(deduplicate_fetched_bars(outcomes))
    log.info("%s", report)
    return report


def load_day(
    spark: SparkSession,
    trade_date: date | str,
    tickers: Sequence[str] | str,
    target: Target,
    provider: Provider,
    fill_gaps: bool = False,
) -> LoadReport:
    """Load one trade date for a list of tickers.

    Invalid arguments raise `InvalidRequest` before the table is accessed. A failed fetch raises
    `ProviderFailure`, so the caller can distinguish it from a holiday and retry.
    """
    request = single_request(spark, trade_date, tickers)
    verdict = validate_requests(request).first().verdict
    if verdict != "ok":
        raise InvalidRequest(
            f"{verdict}: trade date {trade_date!r}, tickers {tickers!r}"
        )
    report = load_requests(request, target, provider, fill_gaps)
    if "failed" in report.statuses:
        raise ProviderFailure(f"the provider gave no readable answer for {trade_date}")
    return report
