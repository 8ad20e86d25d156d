"""Backfill partially loaded dates from data the provider has already delivered.

The daily load skips an entire request if any of its tickers already exists. These loads check each
bar's key instead, so they also recover from partial writes after a crash.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.ingest.load import Load, Target, start_load
from quotelake.operators.joins import join_lookup, anti_join_keys
from quotelake.operators.latest import first_per_key
from quotelake.operators.pruning import prune_by_dates
from quotelake.plans.requests import (
    FETCH_DAYS,
    requested_days,
    requested_keys,
    filter_valid_requests,
)
from quotelake.schema import KEY, MEASURES, QUOTE_COLUMNS
from quotelake.sources.long_feed import final_bars, usable_deliveries
from quotelake.sources.responses import readable_responses, requested_bars
from quotelake.sources.wide_feed import unpivot_tickers
from quotelake.storage import materialize


def fill_gaps(requests: DataFrame, target: Target, feed: DataFrame) -> Load:
    """Append the feed's final bar for each requested symbol and date missing from the target.

    A missing table is treated as empty. An unreadable table fails the load, since treating it as
    empty would duplicate every bar.
    """
    load = start_load(requests.sparkSession, target)
    request_keys = (
        requested_keys(filter_valid_requests(requests)).select(KEY).distinct()
    )
    missing_keys = materialize(
        anti_join_keys(
            request_keys, load.stored_on_days_of(requested_days(requests)), KEY
        )
    )
    candidates = prune_by_dates(usable_deliveries(feed), missing_keys)
    load.append(final_bars(join_lookup(candidates, missing_keys, KEY, "left_semi")))
    return load


def load_downloads(downloads: DataFrame, target: Target) -> Load:
    """Append the latest version of each wide-feed bar missing from the target.

    Downloads overlap and end with an incomplete trading day, so the latest takes precedence. Duplicate
    bars within a download use the measures as a tiebreaker to keep the result deterministic.
    """
    load = start_load(downloads.sparkSession, target)
    bars = unpivot_tickers(downloads).filter("reason IS NULL")
    load.append_missing(
        first_per_key(bars, KEY, *map(F.desc, ["fetched_at", "download_id", *MEASURES]))
    )
    return load


def backfill_from_responses(
    requests: DataFrame, target: Target, responses: DataFrame
) -> DataFrame:
    """Backfill missing bars from stored responses without calling the provider again.

    A response covers seven days, but the daily load keeps only one. The latest response takes precedence.
    Returns the appended bars, each with its `response_id` and the number of responses that contained it.
    """
    load = start_load(requests.sparkSession, target)
    bars = requested_bars(
        readable_responses(responses), filter_valid_requests(requests), FETCH_DAYS
    )
    ranking_struct = F.struct(
        "received_at", "response_id", (-F.col("element")).alias("earliness"), *MEASURES
    )
    latest_bars = materialize(
        bars.groupBy(KEY)
        .agg(
            F.max(ranking_struct).alias("best"),
            F.count_distinct("response_id").alias("sightings"),
        )
        .select(*KEY, "best.*", "sightings")
    )
    missing_bars = anti_join_keys(latest_bars, load.stored_on_days_of(latest_bars), KEY)
    backfilled = materialize(
        missing_bars.select(*QUOTE_COLUMNS, "response_id", "sightings")
    )
    load.append(backfilled)
    return backfilled
