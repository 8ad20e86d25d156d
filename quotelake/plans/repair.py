"""Backfill planning: build load requests for exactly the bars missing from a table."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.dates import format_date, weekdays_between
from quotelake.operators.ordered import OrderedGroups, group_row_number


def with_stored_days(listings: DataFrame, stored: DataFrame) -> DataFrame:
    """Add `stored_days`, an array of each symbol's distinct stored dates. The calendar bounds its size."""
    stored_days = stored.groupBy("symbol").agg(
        F.collect_set("trade_date").alias("stored_days")
    )
    return listings.join(stored_days, "symbol", "left").withColumn(
        "stored_days", F.coalesce("stored_days", F.array())
    )


def missing_weekdays(
    listings: DataFrame, stored: DataFrame, start: date, end: date
) -> DataFrame:
    """Return (symbol, trade_date) for weekdays from `start` to `end` on which a listed symbol has no bar."""
    listed_days = weekdays_between(
        F.greatest("listed_on", F.lit(start)), F.least("delisted_on", F.lit(end))
    )
    symbols = with_stored_days(
        listings, stored.filter(F.col("trade_date").between(start, end))
    )
    return symbols.select(
        "symbol",
        F.explode(F.array_except(listed_days, "stored_days")).alias("trade_date"),
    )


def plan_repairs(
    listings: DataFrame,
    stored: DataFrame,
    start: date,
    end: date,
    batch_size: int = 100,
) -> DataFrame:
    """Build a request table for the daily load that covers each missing bar exactly once.

    No request includes a stored bar, so the idempotency check skips none of them. Each date's symbols
    are batched in sorted order, in parallel even if the entire date is missing.
    """
    missing = missing_weekdays(listings, stored, start, end)
    date_groups = OrderedGroups.of(
        missing, ["trade_date"], ["symbol"], size_bound=listings.count()
    )
    batch_no = F.ceil(F.col("place") / batch_size).cast("int")
    day_offset = F.datediff("trade_date", F.lit(start)).cast("bigint")
    return (
        date_groups.add(place=group_row_number())
        .rows()
        .groupBy("trade_date", batch_no.alias("batch_no"))
        .agg(F.sort_array(F.collect_list("symbol")).alias("symbols"))
        .select(
            (F.shiftleft(day_offset, 32) + F.col("batch_no")).alias("request_id"),
            format_date(F.col("trade_date")).alias("trade_date"),
            "batch_no",
            F.array_join("symbols", ",").alias("tickers"),
            F.size("symbols").alias("ticker_count"),
        )
    )
