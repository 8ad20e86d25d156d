"""Feed quality checks: provider reliability, duplicate files, arrival latency and bar revisions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.dates import to_local_time, to_trade_date
from quotelake.functions.measures import measures
from quotelake.functions.quoting import is_in_list
from quotelake.operators.joins import join_lookup
from quotelake.operators.latest import first_per_key
from quotelake.operators.ordered import (
    MAX_GROUP_ROWS,
    OrderedGroups,
    lead_value,
    group_row_number,
    previous,
)
from quotelake.schema import KEY, MEASURES
from quotelake.sources.long_feed import DELIVERY_ORDER, usable_deliveries
from quotelake.sources.responses import is_readable, parse_responses
from quotelake.storage import materialize

# Maps IANA time zone names that Java does not list to equivalent supported zones.
_ZONE_ALIASES = {
    "EST": "Etc/GMT+5",
    "HST": "Etc/GMT+10",
    "MST": "Etc/GMT+7",
    "ROC": "Asia/Taipei",
}


def daily_reliability(responses: DataFrame) -> DataFrame:
    """Count calls, errors, unparseable responses, retries and successful retries per day."""
    has_failed = F.isnotnull("error_text")
    is_retry = F.col("attempt") > 1
    return (
        parse_responses(responses)
        .groupBy(F.col("received_at").cast("date").alias("day"))
        .agg(
            F.count("*").alias("calls"),
            F.count_if(has_failed).alias("errors"),
            F.count_if(~has_failed & ~is_readable()).alias("unreadable"),
            F.count_if(is_retry).alias("retries"),
            F.count_if(is_retry & is_readable()).alias("answered_retries"),
        )
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Return files that duplicate an earlier file's format, ticker and body, each with its `original_id`.

    Files are compared by a digest of the full body to avoid shuffling the text. Empty files are ignored.
    """
    dedup_key = ["file_format", "ticker", "digest"]
    digests = files.filter("body != ''").withColumn("digest", F.sha2("body", 256))
    digests = materialize(digests.select("file_id", "landed_at", *dedup_key))
    originals = first_per_key(
        digests, dedup_key, "landed_at", "file_id"
    ).withColumnsRenamed({"file_id": "original_id", "landed_at": "first_landed_at"})
    return (
        join_lookup(digests, originals, dedup_key)
        .filter("file_id != original_id")
        .drop("digest")
    )


def arrival_histogram(feed: DataFrame, listings: DataFrame) -> DataFrame:
    """Count bars by market, lag in days and hour of first arrival, in the market's local time.

    Symbols that are unlisted or have no valid IANA time zone fall back to UTC.
    """
    first_arrivals = (
        usable_deliveries(feed).groupBy(KEY).agg(F.min("received_at").alias("arrived"))
    )
    zones = listings.select(
        "symbol", "market", _iana_zone(feed.sparkSession, "time_zone").alias("zone")
    )
    arrived_at = F.col("arrived")
    zone = F.coalesce("zone", F.lit("UTC"))
    return (
        first_arrivals.join(zones, "symbol", "left")
        .groupBy(
            F.coalesce("market", F.lit("(unlisted)")).alias("market"),
            F.datediff(to_trade_date(arrived_at, zone), "trade_date").alias("lag_days"),
            F.hour(to_local_time(arrived_at, zone)).alias("local_hour"),
        )
        .agg(F.count("*").alias("bars"))
    )


def revision_history(feed: DataFrame, max_rows: int = MAX_GROUP_ROWS) -> DataFrame:
    """Build an SCD Type 2 history of each bar, with each version's delivery count and validity interval.

    A delivery starts a new version if its measures differ from the previous delivery's. Only boundary
    rows (version starts and each bar's last delivery) are kept; each derives its interval from the next.
    """
    deliveries = usable_deliveries(feed).select(*KEY, *DELIVERY_ORDER, *MEASURES)
    is_version_start = F.col("starts")
    next_boundary = F.col("next_edge")

    def filter_boundaries(df: DataFrame) -> DataFrame:
        flagged = df.withColumn("starts", ~measures().eqNullSafe(F.col("before")))
        return flagged.filter(is_version_start | F.isnull("next_id")).drop("before")

    boundaries = (
        OrderedGroups.of(deliveries, KEY, DELIVERY_ORDER, max_rows=max_rows)
        .add(
            before=previous(measures()),
            next_id=lead_value(F.col("bar_id")),
            place=group_row_number(),
        )
        .transform(filter_boundaries)
        .add(
            version_no=group_row_number(),
            next_edge=lead_value(F.struct("starts", "place", "received_at")),
        )
        .rows()
    )
    last_position = F.coalesce(
        next_boundary["place"] - next_boundary["starts"].cast("int"), "place"
    )
    return boundaries.filter(is_version_start).select(
        *KEY,
        F.col("version_no").cast("int"),
        *MEASURES,
        (last_position - F.col("place") + 1).alias("deliveries"),
        F.col("received_at").alias("valid_from"),
        F.when(next_boundary["starts"], next_boundary["received_at"]).alias("valid_to"),
    )


def _iana_zone(spark: SparkSession, column: str) -> Column:
    """Return the column's time zone if it is an IANA name, otherwise null.

    Without this check, Spark would also accept offsets and fail on unrecognized names.
    """
    java_zone_ids = getattr(spark._jvm, "java.time.ZoneId").getAvailableZoneIds()
    zones = getattr(spark._jvm, "java.lang.String").join(" ", java_zone_ids).split()
    zone = F.when(
        is_in_list(column, (zone for zone in zones if not zone.startswith("SystemV/"))),
        F.col(column),
    )
    for alias, supported_zone in _ZONE_ALIASES.items():
        zone = zone.when(F.col(column) == alias, supported_zone)
    return zone
