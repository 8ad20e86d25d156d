"""Scheduled ingestion over a date range, with one idempotent load per weekday and ticker list."""

import itertools
import logging
import time
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.errors import ProviderFailure
from quotelake.ingest.load import Load, Target, start_load
from quotelake.operators.joins import anti_join_keys
from quotelake.operators.latest import first_per_key
from quotelake.operators.pruning import prune_by_dates
from quotelake.plans.schedule import (
    RUN_KEY,
    due_runs,
    build_run_requests,
    scheduled_run_time,
    weekday_runs,
)
from quotelake.schema import KEY
from quotelake.sources.long_feed import final_bars, usable_deliveries
from quotelake.sources.providers import TICKERS_PER_CALL, BarSource
from quotelake.storage import materialize, materialize_counted

log = logging.getLogger(__name__)

RETRY_SECONDS = 300


@dataclass
class ScheduleResult:
    """Result of running a schedule, including the last attempt's `error` if it failed.

    `runs` holds all runs for the ticker `lists`, `due` those that passed the idempotency check,
    and `unfinished` those that failed.
    """

    load: Load
    lists: DataFrame
    runs: DataFrame
    due: DataFrame
    unfinished: DataFrame
    attempts: int = 0
    error: Exception | None = None

    @property
    def succeeded(self) -> bool:
        return self.error is None

    def outcomes(self) -> DataFrame:
        """Return each run with its `run_at`, `rows_added` and `status` (skipped, failed, empty or loaded)."""
        added_counts = (
            self.load.added_rows()
            .join(self.lists, "symbol")
            .groupBy(RUN_KEY)
            .agg(F.count("*").alias("rows_added"))
        )
        failed_runs = self.unfinished.withColumn("has_failed", F.lit(True))
        status = (
            F.when(F.col("has_failed"), "failed")
            .when(F.isnull("rows_added"), "empty")
            .otherwise("loaded")
        )
        attempted_runs = (
            self.due.join(added_counts, RUN_KEY, "left")
            .join(failed_runs, RUN_KEY, "left")
            .withColumn("status", status)
        )
        outcomes = self.runs.join(attempted_runs, RUN_KEY, "left").fillna(
            {"status": "skipped", "rows_added": 0}
        )
        return outcomes.select(
            *RUN_KEY, scheduled_run_time().alias("run_at"), "status", "rows_added"
        )


def run_schedule(
    ticker_lists: DataFrame,
    start: date,
    end: date,
    target: Target,
    source: BarSource | DataFrame,
    max_retries: int = 1,
    retry_seconds: float = RETRY_SECONDS,
    tickers_per_call: int = TICKERS_PER_CALL,
) -> ScheduleResult:
    """Load each ticker list (list_name, symbol) for every weekday with no data for any of its symbols.

    `source` is either a provider wrapped by `bars_from_provider` or an already landed long feed.
    A provider is called only for due runs, in parallel batches of about `tickers_per_call` tickers.
    If any batch gets no response, its run inserts nothing and the other runs continue.

    Due runs are computed once, because the idempotency check would treat a partially written day
    as loaded. Retries reuse that result and exclude bars that have already been written.
    """
    load = start_load(ticker_lists.sparkSession, target)
    runs = weekday_runs(ticker_lists, start, end)
    result = ScheduleResult(load, ticker_lists, runs, due=runs, unfinished=runs)
    for attempt in itertools.count(1):
        result.attempts, result.error = attempt, None
        try:
            if result.due is runs:
                result.due = result.unfinished = materialize(
                    due_runs(runs, ticker_lists, load.stored_on_days_of(runs))
                )
            bars, failed_runs, failed_count = _fetch(
                result.unfinished, ticker_lists, source, tickers_per_call
            )
            load.append(
                bars
                if attempt == 1
                else anti_join_keys(bars, load.stored_on_days_of(result.due), KEY)
            )
            result.unfinished = failed_runs
            if failed_count:
                raise ProviderFailure(
                    f"the provider gave no readable answer for {failed_count} run(s)"
                )
            return result
        except Exception as error:
            log.warning("attempt %d to load %s failed: %s", attempt, target, error)
            result.error = error
            if attempt > max_retries:
                return result
            time.sleep(retry_seconds)


def _fetch(
    runs: DataFrame,
    ticker_lists: DataFrame,
    source: BarSource | DataFrame,
    tickers_per_call: int,
) -> tuple[DataFrame, DataFrame, int]:
    """Return the bars from fully successful runs, the failed runs and the number of failed runs."""
    if isinstance(source, DataFrame):
        feed_bars = final_bars(prune_by_dates(usable_deliveries(source), runs))
        return (
            feed_bars.join(
                ticker_lists.join(runs, "list_name").hint("merge"), KEY, "left_semi"
            ),
            runs.limit(0),
            0,
        )
    requests = materialize(build_run_requests(runs, ticker_lists, tickers_per_call))
    bars, failed_requests = source(requests)
    failed_runs, failed_count = materialize_counted(
        requests.join(failed_requests, "request_id").select(RUN_KEY).distinct()
    )
    requested_bars = bars.join(
        anti_join_keys(requests, failed_runs, RUN_KEY),
        ["request_id", "trade_date"],
        "left_semi",
    )
    return (
        first_per_key(requested_bars, KEY, "request_id", "element"),
        failed_runs,
        failed_count,
    )
