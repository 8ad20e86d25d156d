"""Replay a backlog of requests with the same result as running them sequentially.

A request is skipped if an earlier one loaded any of its tickers for the same date. Skipped requests
do not block later ones, so each outcome can depend on a chain of earlier outcomes. Fetching and
appending run in parallel. Only conflict resolution is sequential, and only among requests for the
same date that are connected by shared tickers.
"""

from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.ingest.daily import evaluate_requests, deduplicate_fetched_bars
from quotelake.ingest.load import Target, start_load
from quotelake.operators.components import connected_components, relabel_by_component
from quotelake.operators.joins import join_lookup
from quotelake.operators.ordered import MAX_GROUP_ROWS, OrderedGroups, running_sum
from quotelake.plans.requests import requested_days
from quotelake.schema import KEY
from quotelake.sources.providers import Provider
from quotelake.storage import materialize, release_materialized

_ORDER_COLUMNS = ["submitted_at", "request_id"]
_CANDIDATE_COLUMNS = [*_ORDER_COLUMNS, "trade_date", "tickers", "fetched"]
_QUEUE_KEYS = ["trade_date", "queue"]


def replay_backlog(
    requests: DataFrame,
    target: Target,
    provider: Provider,
    max_tickers: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Load the requests in submission order and return `status` and `rows_added` for each."""
    load = start_load(requests.sparkSession, target)
    evaluated = evaluate_requests(
        requests, load.stored_on_days_of(requested_days(requests)), provider
    )
    evaluated = materialize(evaluated.select(*_CANDIDATE_COLUMNS, "status", "day_bars"))

    accepted = resolve_request_conflicts(
        evaluated.where("status = 'loaded'").select(_CANDIDATE_COLUMNS), max_tickers
    )
    blocked = _find_blocked_requests(
        evaluated.where("status != 'invalid'"), accepted
    ).withColumn("blocked", F.lit(True))
    status = (
        F.when(F.col("blocked"), "skipped").otherwise(F.col("status")).alias("status")
    )
    outcomes = evaluated.join(blocked, "request_id", "left")
    outcomes = materialize(outcomes.select("request_id", status, "fetched", "day_bars"))

    load.append(deduplicate_fetched_bars(outcomes.where("status = 'loaded'")))
    rows_added = F.when(F.col("status") == "loaded", F.size("fetched")).otherwise(0)
    return outcomes.select("request_id", "status", rows_added.alias("rows_added"))


def resolve_request_conflicts(
    candidates: DataFrame, max_tickers: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Given requests that would load in isolation, return those that still load in submission order.

    A queue with up to `max_tickers` tickers is resolved in a single task. A date with more is first
    split into independent queues. Queues that are still too large are processed iteratively. Each
    iteration accepts, in parallel, all requests that no earlier request could block, resolves the head
    of the queue in a single task, and drops the requests blocked by either group.
    """
    pending = candidates.withColumn("queue", F.lit(0).cast("bigint"))
    accepted_batches = []
    if (largest_queue_size := _max_tickers_per_queue(pending)) <= max_tickers:
        return _resolve_conflicts_per_queue(pending)
    pending = materialize(
        _assign_independent_queues(
            candidates, queues=4 * largest_queue_size // max_tickers
        )
    )
    while (largest_queue_size := _max_tickers_per_queue(pending)) > max_tickers:
        queues = OrderedGroups.of(
            pending, _QUEUE_KEYS, _ORDER_COLUMNS, size_bound=largest_queue_size
        )
        queued = queues.add(so_far=running_sum(F.size("tickers"))).rows()
        is_in_head = F.col("so_far") - F.size("tickers") < max_tickers
        conflict_free = pending.join(
            _find_blocked_requests(pending, pending), "request_id", "left_anti"
        )
        head_accepted = _resolve_conflicts_per_queue(
            queued.where(is_in_head).drop("so_far")
        )
        accepted = materialize(
            head_accepted.unionByName(conflict_free).dropDuplicates(["request_id"])
        )
        resolved_ids = _find_blocked_requests(pending, accepted).union(
            accepted.select("request_id")
        )
        remaining = queued.where(~is_in_head).join(
            resolved_ids, "request_id", "left_anti"
        )
        previous = pending
        pending = materialize(remaining.drop("so_far"))
        release_materialized(previous)
        accepted_batches.append(accepted)
    return reduce(
        DataFrame.unionByName, accepted_batches, _resolve_conflicts_per_queue(pending)
    )


def _assign_independent_queues(candidates: DataFrame, queues: int) -> DataFrame:
    """Hash each date's requests into `queues` buckets, keeping requests connected by fetched tickers together."""
    fetched = candidates.withColumn("symbol", F.explode("fetched"))
    fetcher_by_key = fetched.groupBy(KEY).agg(F.min("request_id").alias("fetcher"))
    request_keys = candidates.select(
        "request_id", "trade_date", F.explode("tickers").alias("symbol")
    )
    components = connected_components(
        join_lookup(request_keys, fetcher_by_key, KEY, "inner").select(
            "request_id", "fetcher"
        )
    )
    grouped = relabel_by_component(
        candidates.withColumn("queue", F.col("request_id")), "queue", components
    )
    return grouped.withColumn("queue", F.pmod(F.xxhash64("queue"), F.lit(queues)))


def _max_tickers_per_queue(requests: DataFrame) -> int:
    queue_sizes = requests.groupBy(_QUEUE_KEYS).agg(
        F.sum(F.size("tickers")).alias("tickers")
    )
    return queue_sizes.agg(F.max("tickers")).first()[0] or 0


def _find_blocked_requests(requests: DataFrame, blockers: DataFrame) -> DataFrame:
    """Return the IDs of requests for a ticker and date already fetched by an earlier request in `blockers`."""
    order_key = F.struct(*_ORDER_COLUMNS)
    first_fetches = (
        blockers.withColumn("symbol", F.explode("fetched"))
        .groupBy(KEY)
        .agg(F.min(order_key).alias("claimed_in"))
    )
    request_keys = requests.select(
        *_ORDER_COLUMNS, "trade_date", F.explode("tickers").alias("symbol")
    )
    blocked = join_lookup(request_keys, first_fetches, KEY, "inner").where(
        F.col("claimed_in") < order_key
    )
    return blocked.select("request_id").distinct()


def _resolve_conflicts_per_queue(candidates: DataFrame) -> DataFrame:
    def resolve_queue(queue: pd.DataFrame) -> pd.DataFrame:
        queue = queue.sort_values(_ORDER_COLUMNS)
        loaded_tickers = set()
        accepted_mask = []
        for tickers, fetched in zip(queue["tickers"], queue["fetched"]):
            accepted_mask.append(loaded_tickers.isdisjoint(tickers))
            if accepted_mask[-1]:
                loaded_tickers.update(fetched)
        return queue[accepted_mask]

    return candidates.groupBy(_QUEUE_KEYS).applyInPandas(
        resolve_queue, candidates.schema
    )
