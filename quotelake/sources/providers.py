"""Quote providers. The library does not ship any API clients; the caller supplies one.

A `Provider` maps validated requests to raw responses, and a `BarSource` maps them to bars. Both
operate on DataFrames, so API calls are distributed across the executors.
"""

import json
import time
from collections.abc import Callable, Iterator
from datetime import UTC, date, datetime, timedelta
from itertools import batched
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.errors import ProviderFailure
from quotelake.operators.asof import join_as_of
from quotelake.operators.frames import deal_out
from quotelake.operators.joins import join_lookup, prefilter_by_keys
from quotelake.operators.pruning import prune_by_dates
from quotelake.plans.requests import FETCH_DAYS, filter_valid_requests
from quotelake.schema import KEY, QUOTE_COLUMNS
from quotelake.sources.long_feed import DELIVERY_ORDER, usable_deliveries
from quotelake.sources.responses import (
    first_response_per_request,
    readable_responses,
    requested_bars,
)
from quotelake.storage import materialize

TICKERS_PER_CALL = 200

_CALLS_PER_FRAME = 256
_CALL_SCHEMA = (
    "request_id bigint, parts int, first_ticker string, attempt int, received_at timestamp_ntz, "
    "error_text string, body string"
)


class FetchResult(NamedTuple):
    """The fetched `bars` and the IDs of `unanswered` requests, which received no readable response.

    If a request returns duplicate bars, the one with the lower `element` index came first.
    """

    bars: DataFrame
    unanswered: DataFrame


Client = Callable[[list[str], date, date], str | pd.DataFrame]
Provider = Callable[[DataFrame], DataFrame]
BarSource = Callable[[DataFrame], FetchResult]


def recorded_provider(responses: DataFrame) -> Provider:
    """Create a provider that replays a table of recorded responses."""
    return lambda requests: join_lookup(
        responses, requests.select("request_id"), ["request_id"], "left_semi"
    )


def remote_provider(
    client: Client,
    attempts: int = 2,
    retry_seconds: float = 0,
    connections: int | None = None,
    tickers_per_call: int = TICKERS_PER_CALL,
) -> Provider:
    """Create a provider that calls `client(tickers, start, end)` on the executors, with `end` exclusive.

    The client returns a JSON body, or a time-indexed pandas DataFrame whose columns are the
    provider's measure names or (ticker, name) pairs. Failed calls are recorded and retried.
    Requests with more than `tickers_per_call` tickers are split into chunks and fetched in parallel.
    At most `connections` calls run concurrently, one per core by default. Responses are materialized
    so that downstream steps do not repeat the calls.
    """

    def serialize_response(response: str | pd.DataFrame) -> str:
        if isinstance(response, str):
            return response
        records = []
        for timestamp, *row in (
            response.astype(object).where(response.notna(), None).itertuples(name=None)
        ):
            record = {"Date": str(timestamp)}
            for column, value in zip(response.columns, row, strict=True):
                if isinstance(column, tuple):
                    record.setdefault(column[0], {})[column[1]] = value
                else:
                    record[column] = value
            records.append(record)
        return json.dumps(records)

    def call_with_retries(
        tickers: list[str], start: date
    ) -> Iterator[tuple[int, datetime, str | None, str | None]]:
        for attempt in range(1, attempts + 1):
            time.sleep(retry_seconds if attempt > 1 else 0)
            try:
                error, body = None, serialize_response(
                    client(tickers, start, start + timedelta(FETCH_DAYS))
                )
            except Exception as exc:
                error, body = repr(exc), None
            yield attempt, datetime.now(UTC).replace(tzinfo=None), error, body
            if error is None:
                return

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for request_rows in batched(
                batch.itertuples(index=False), _CALLS_PER_FRAME
            ):
                yield pd.DataFrame(
                    (request_id, num_chunks, tickers[0], *call_result)
                    for request_id, start, num_chunks, tickers in request_rows
                    for call_result in call_with_retries(list(tickers), start)
                )

    def fetch_responses(requests: DataFrame) -> DataFrame:
        num_partitions = (
            connections or requests.sparkSession.sparkContext.defaultParallelism
        )
        chunk_starts = F.sequence(F.lit(1), F.size("tickers"), F.lit(tickers_per_call))
        chunks = F.transform(
            chunk_starts, lambda start: F.slice("tickers", start, tickers_per_call)
        )
        api_calls = requests.select(
            "request_id",
            "trade_date",
            F.size(chunk_starts).alias("parts"),
            F.explode(chunks),
        )
        responses = api_calls.repartition(num_partitions).mapInPandas(
            fetch_partition, _CALL_SCHEMA
        )
        return materialize(
            responses.withColumn("response_id", F.monotonically_increasing_id())
        )

    return fetch_responses


def bars_from_provider(provider: Provider) -> BarSource:
    """Create a source that extracts bars from the provider's first readable response to each request."""

    def fetch_bars(requests: DataFrame) -> FetchResult:
        responses = materialize(
            first_response_per_request(readable_responses(provider(requests)))
        )
        unanswered = requests.select("request_id").join(
            responses, "request_id", "left_anti"
        )
        return FetchResult(requested_bars(responses, requests, FETCH_DAYS), unanswered)

    return fetch_bars


def bars_from_feed(feed: DataFrame) -> BarSource:
    """Create a source that looks up bars in the long feed as of each request's submission time."""

    def fetch_bars(requests: DataFrame) -> FetchResult:
        window = F.sequence("trade_date", F.date_add("trade_date", FETCH_DAYS - 1))
        num_tickers = requests.agg(F.sum(F.array_size("tickers"))).first()[0] or 0
        days = deal_out(requests, ["request_id"], num_tickers * FETCH_DAYS).withColumn(
            "trade_date", F.explode(window)
        )
        lookup_keys = days.select(
            "request_id",
            "submitted_at",
            "trade_date",
            F.explode("tickers").alias("symbol"),
        )
        updates = prefilter_by_keys(
            prune_by_dates(usable_deliveries(feed), days), lookup_keys, KEY
        ).drop("channel")
        bars = join_as_of(
            lookup_keys, updates, KEY, ("submitted_at", "request_id"), DELIVERY_ORDER
        )
        return FetchResult(
            bars.withColumn("element", F.lit(0)), requests.select("request_id").limit(0)
        )

    return fetch_bars


def fetch_windows(requests: DataFrame, source: BarSource) -> DataFrame:
    """Fetch seven days of unadjusted bars for each valid request's tickers, starting on its trade date.

    Raises `ProviderFailure` if any valid request has no readable response.
    """
    bars, unanswered = source(filter_valid_requests(requests))
    if not unanswered.isEmpty():
        raise ProviderFailure(
            f"the provider gave no readable answer to {unanswered.count()} request(s)"
        )
    return bars.select("request_id", *QUOTE_COLUMNS)
