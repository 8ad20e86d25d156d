"""Idempotency checks that determine how much of each request is already stored.

All requests are looked up in a single join on symbol and trade date. Tickers are always treated as
data and never interpolated into SQL.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.operators.joins import broadcast_if_small, join_lookup, prefilter_by_keys
from quotelake.plans.requests import requested_keys
from quotelake.schema import KEY


def lookup_quotes(valid_requests: DataFrame, stored: DataFrame) -> DataFrame:
    """Return every stored row matching a request's date and tickers, with its `request_id`."""
    return (
        broadcast_if_small(requested_keys(valid_requests))
        .join(stored, KEY)
        .select("request_id", *stored.columns)
    )


def with_existing_rows(valid_requests: DataFrame, stored: DataFrame) -> DataFrame:
    """Add `existing_rows` and `stored_tickers`, the row and ticker counts that `lookup_quotes` would find.

    Stored rows are pre-aggregated per key to avoid a many-to-many join, so the cost of a key that is
    duplicated on both sides is the sum of its counts rather than their product.
    """
    request_keys = requested_keys(valid_requests)
    key_counts = (
        prefilter_by_keys(stored, request_keys, KEY)
        .groupBy(KEY)
        .agg(F.count("*").alias("copies"))
    )
    match_counts = (
        join_lookup(request_keys, key_counts, KEY)
        .groupBy("request_id")
        .agg(
            F.sum("copies").alias("existing_rows"),
            F.count("copies").alias("stored_tickers"),
        )
    )
    return valid_requests.join(match_counts, "request_id", "left").fillna(
        0, ["existing_rows", "stored_tickers"]
    )


def is_loaded(fill_gaps: bool = False) -> Column:
    """Return whether a request can be skipped: any of its tickers is stored or, with `fill_gaps`, all are."""
    return F.col("stored_tickers") >= (F.size("tickers") if fill_gaps else 1)


def find_missing_keys(valid_requests: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the requested keys that are not stored, flagged `skipped` if the request is partially loaded.

    The daily load skips a request once any of its tickers is stored, so it never adds the flagged keys.
    """
    requested = valid_requests.select(
        "request_id",
        "trade_date",
        F.size("tickers").alias("asked"),
        F.explode("tickers").alias("symbol"),
    )
    missing = join_lookup(
        requested,
        prefilter_by_keys(stored, requested, KEY).select(KEY).distinct(),
        KEY,
        "left_anti",
    )
    is_partially_loaded = F.count("*").over(Window.partitionBy("request_id")) < F.col(
        "asked"
    )
    return missing.withColumn("skipped", is_partially_loaded).drop("asked")
