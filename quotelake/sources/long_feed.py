"""Conform, validate and deduplicate the long-format feed, which has one row per bar delivery.

The provider sends a bar several times: during the session, after the close, and again with each
correction. Deliveries are ordered by `received_at`, then `bar_id`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.measures import has_measure
from quotelake.operators.latest import first_per_key
from quotelake.schema import KEY
from quotelake.sources.conform import conform

ACCEPTED = "accepted"
DELIVERY_ORDER = ("received_at", "bar_id")


def deliveries(feed: DataFrame) -> DataFrame:
    """Conform every feed row to the quote schema, keeping `received_at`, `bar_id` and `channel`."""
    return conform(feed, keep=[*DELIVERY_ORDER, "channel"])


def channel_name() -> Column:
    """Return the delivery channel, or '(none)' if it is null."""
    return F.coalesce("channel", F.lit("(none)"))


def is_usable() -> Column:
    """Check whether a conformed delivery has a symbol, a trade date and at least one measure."""
    return F.col("symbol").isNotNull() & F.col("trade_date").isNotNull() & has_measure()


def usable_deliveries(feed: DataFrame) -> DataFrame:
    return deliveries(feed).filter(is_usable())


def earliest_deliveries(usable_bars: DataFrame) -> DataFrame:
    """Return the earliest delivery for each symbol and trade date."""
    return first_per_key(usable_bars, KEY, *DELIVERY_ORDER)


def final_bars(usable_bars: DataFrame) -> DataFrame:
    """Return the latest delivery for each symbol and trade date."""
    return first_per_key(usable_bars, KEY, *map(F.desc, DELIVERY_ORDER))


def validate_deliveries(feed: DataFrame) -> DataFrame:
    """Conform and deduplicate deliveries, adding a `verdict` of 'accepted' or the rejection reason."""
    verdict = (
        F.when(F.col("symbol").isNull(), "no_symbol")
        .when(F.col("trade_date").isNull(), "no_date")
        .when(~has_measure(), "no_measures")
        .otherwise(ACCEPTED)
    )
    return conform(feed, keep=["bar_id"]).distinct().withColumn("verdict", verdict)
