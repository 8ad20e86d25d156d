"""Predict the probability that the provider will revise a newly delivered bar.

The model is a lookup table of smoothed revision rates at two levels. The coarse level groups by
flags on the first delivery: an intraday timestamp, an odd lot, a missing value or an invalid
price. The fine level adds the market and arrival hour, and shrinks toward the coarse rate for
groups with few bars.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.measures import measures, rule_violation_conditions
from quotelake.schema import KEY
from quotelake.sources.conform import conform
from quotelake.sources.long_feed import DELIVERY_ORDER, is_usable

FLAG_FEATURES = ["is_timed", "is_odd_lot", "is_incomplete", "is_impossible"]
CONTEXT_FEATURES = ["market", "arrival_hour"]

_BOARD_LOT = 100
# Weight of the coarse rate as a prior for the fine rate, as a pseudocount of bars.
_PRIOR_BARS = 10


def build_revision_features(feed_df: DataFrame, listings_df: DataFrame) -> DataFrame:
    """Return the first-delivery features and the `revised` label for each symbol and day."""
    delivery = F.struct(*DELIVERY_ORDER, "bar_ts", measures().alias("bar"))
    first_last_df = (
        conform(feed_df, keep=[*DELIVERY_ORDER, "bar_ts"])
        .filter(is_usable())
        .groupBy(KEY)
        .agg(F.min(delivery).alias("first"), F.max(delivery).alias("last"))
        .select("*", "first.bar.*")
    )
    violations = rule_violation_conditions()
    is_incomplete = violations.pop("incomplete_rows")
    flags = [
        F.hour("first.bar_ts") > 0,
        F.col("volume") % _BOARD_LOT != 0,
        is_incomplete,
        F.greatest(*violations.values()),
    ]
    return first_last_df.join(listings_df, "symbol", "left").select(
        *KEY,
        (F.col("first.bar") != F.col("last.bar")).alias("revised"),
        *(
            F.coalesce(flag, F.lit(False)).alias(name)
            for name, flag in zip(FLAG_FEATURES, flags)
        ),
        F.coalesce("market", F.lit("(unlisted)")).alias("market"),
        F.hour("first.received_at").alias("arrival_hour"),
    )


def train(features_df: DataFrame) -> DataFrame:
    """Compute the smoothed `rate` and `coarse_rate` for each observed combination of flag and context features."""
    num_bars = F.col("bars")
    num_revised = F.col("revised")
    window = Window.partitionBy(FLAG_FEATURES)
    return (
        features_df.groupBy(*FLAG_FEATURES, *CONTEXT_FEATURES)
        .agg(F.count("*").alias("bars"), F.count_if("revised").alias("revised"))
        .withColumn(
            "coarse_rate",
            (F.sum(num_revised).over(window) + 1) / (F.sum(num_bars).over(window) + 2),
        )
        .withColumn(
            "rate",
            (num_revised + _PRIOR_BARS * F.col("coarse_rate"))
            / (num_bars + _PRIOR_BARS),
        )
    )


def score(features_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Predict a `probability` strictly between 0 and 1: the fine rate, falling back to the coarse rate, then 0.5."""
    return (
        features_df.join(
            model_df.select(*FLAG_FEATURES, *CONTEXT_FEATURES, "rate"),
            [*FLAG_FEATURES, *CONTEXT_FEATURES],
            "left",
        )
        # Safe to broadcast: four flags give at most 16 rows.
        .join(
            F.broadcast(model_df.select(*FLAG_FEATURES, "coarse_rate").distinct()),
            FLAG_FEATURES,
            "left",
        ).select(
            *KEY,
            "revised",
            F.coalesce("rate", "coarse_rate", F.lit(0.5)).alias("probability"),
        )
    )


def log_loss(scored_df: DataFrame) -> float | None:
    probability = F.col("probability")
    return scored_df.agg(
        F.avg(-F.log(F.when(F.col("revised"), probability).otherwise(1 - probability)))
    ).first()[0]
