"""Streams that monitor the provider.

Each maintains a narrow table of processed events and appends updated metrics only for the keys
affected by a batch.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.dates import hour_start, timestamp_literal
from quotelake.operators.joins import join_lookup
from quotelake.sources.long_feed import channel_name, deliveries, is_usable
from quotelake.storage import materialize
from quotelake.streaming.landing import drain, read_landing
from quotelake.tables.change_table import ChangeTable, week_partition

# Long enough to cover a call, the backoff and one retry.
ANSWER_TIMEOUT = timedelta(minutes=10)


def arrival_tables(
    spark: SparkSession, location: str
) -> tuple[ChangeTable, ChangeTable]:
    """Return the `seen` (processed deliveries) and `hours` (hourly metrics) tables under `location`."""
    metrics_ddl = "window_start timestamp_ntz, channel string, deliveries bigint, unusable bigint, late bigint"
    return (
        ChangeTable(spark, f"{location}/seen", "bar_id bigint", ["bar_id"]),
        ChangeTable(
            spark, f"{location}/hours", metrics_ddl, ["window_start", "channel"]
        ),
    )


def outcome_tables(
    spark: SparkSession, location: str
) -> tuple[ChangeTable, ChangeTable]:
    """Return the `seen` (processed requests and responses) and request `outcomes` tables under `location`."""
    request_ddl = "request_id bigint, submitted_at timestamp_ntz"
    response_ddl = "response_id bigint, attempt int"
    events_ddl = (
        f"{request_ddl}, {response_ddl}, received_at timestamp_ntz, has_body boolean"
    )
    outcomes = f"{request_ddl}, status string, responses bigint, {response_ddl}, wait_seconds bigint"
    return (
        ChangeTable(
            spark,
            f"{location}/seen",
            events_ddl,
            ["period", "request_id", "response_id"],
        ),
        ChangeTable(spark, f"{location}/outcomes", outcomes, ["request_id"]),
    )


def stream_arrivals(
    spark: SparkSession,
    landing: str,
    seen: ChangeTable,
    hours: ChangeTable,
    checkpoint: str,
) -> None:
    """Maintain counts of total, unusable and late (by more than a day) deliveries per hour and channel."""
    received_at = F.col("received_at")
    events_df = deliveries(read_landing(spark, landing, "feed_bars")).select(
        week_partition(received_at),
        "bar_id",
        hour_start(received_at).alias("window_start"),
        channel_name().alias("channel"),
        (~is_usable()).alias("unusable"),
        F.coalesce(
            F.datediff(received_at.cast("date"), "trade_date") > 1, F.lit(False)
        ).alias("late"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # For idempotency, read only earlier batches so that a replayed batch ignores its own writes.
        is_prior_batch = F.col("batch_id") < batch_id
        batch_df = materialize(batch_df.distinct())
        new_df = materialize(
            batch_df.join(
                seen.changes_like(batch_df, seen.keys).filter(is_prior_batch),
                "bar_id",
                "left_anti",
            )
        )
        group_keys = ["period", *hours.keys]
        metrics = ["deliveries", "unusable", "late"]
        increments_df = new_df.withColumn("deliveries", F.lit(1)).select(
            *group_keys, *(F.col(name).cast("bigint") for name in metrics)
        )
        prior_totals_df = hours.newest(
            hours.changes_like(new_df, hours.keys).filter(is_prior_batch)
        ).select(increments_df.columns)
        hours.append(
            increments_df.union(prior_totals_df)
            .groupBy(group_keys)
            .agg(*(F.sum(name).alias(name) for name in metrics)),
            batch_id,
        )
        seen.append(new_df, batch_id)

    drain(events_df, checkpoint, process_batch)


def stream_request_outcomes(
    spark: SparkSession,
    request_landing: str,
    response_landing: str,
    seen: ChangeTable,
    outcomes: ChangeTable,
    checkpoint: str,
) -> None:
    """Join requests to responses received within the timeout, regardless of which lands first.

    A response is replicated to every period in which its request could have been submitted, so each
    period can be joined independently.
    """
    submitted_at = F.col("submitted_at")
    received_at = F.col("received_at")
    requests_df = read_landing(spark, request_landing, "ingest_requests").select(
        week_partition(submitted_at), "request_id", submitted_at
    )
    periods = F.array_distinct(
        F.array(
            week_partition(received_at - F.lit(ANSWER_TIMEOUT)),
            week_partition(received_at),
        )
    )
    responses_df = read_landing(spark, response_landing, "feed_responses").select(
        F.explode(periods).alias("period"),
        "request_id",
        received_at,
        "response_id",
        "attempt",
        F.isnotnull("body").alias("has_body"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        seen.append(batch_df, batch_id)
        events_df = materialize(
            seen.newest(seen.changes_like(batch_df, ["period", "request_id"]))
        )
        outcomes.append(_resolve_request_status(events_df), batch_id)

    drain(
        requests_df.unionByName(responses_df, allowMissingColumns=True),
        checkpoint,
        process_batch,
    )


def outcomes_as_of(outcomes: DataFrame, now: datetime) -> DataFrame:
    """Mark unanswered requests as 'waiting' if their timeout has not expired at `now`, for live views."""
    within_timeout = F.col("submitted_at") + F.lit(ANSWER_TIMEOUT) >= timestamp_literal(
        now
    )
    status = F.when(
        within_timeout & (F.col("status") != "answered"), "waiting"
    ).otherwise(F.col("status"))
    return outcomes.withColumn("status", status)


def _resolve_request_status(events_df: DataFrame) -> DataFrame:
    """Derive each request's status from the responses received within the timeout.

    The status is 'answered' if any has a body, 'failed' if none does and 'timed_out' if there are none.
    """
    join_keys = ["period", "request_id"]
    latency = F.col("received_at") - F.col("submitted_at")
    requests_df = events_df.filter("response_id IS NULL").select(
        *join_keys, "submitted_at"
    )
    responses_df = events_df.filter("response_id IS NOT NULL").drop("submitted_at")
    successful_response = F.when(
        F.col("has_body"), F.struct(latency.alias("wait"), "response_id", "attempt")
    )
    response_stats_df = (
        join_lookup(responses_df, requests_df, join_keys, "inner")
        .filter(latency.between(F.lit(timedelta(0)), F.lit(ANSWER_TIMEOUT)))
        .groupBy(join_keys)
        .agg(
            F.count("*").alias("responses"), F.min(successful_response).alias("answer")
        )
    )
    status = F.when(F.isnotnull("answer"), "answered").when(
        F.isnotnull("responses"), "failed"
    )
    return requests_df.join(response_stats_df, join_keys, "left").select(
        *requests_df.columns,
        status.otherwise("timed_out").alias("status"),
        F.coalesce("responses", F.lit(0)).alias("responses"),
        "answer.response_id",
        "answer.attempt",
        F.col("answer.wait").cast("bigint").alias("wait_seconds"),
    )
