"""Queries that build features and models from a dataset directory."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.models import revisions
from quotelake.models.clusters import cluster_symbols
from quotelake.models.factors import common_factors
from quotelake.models.features import write_feature_table
from quotelake.models.neighbors import nearest_symbols
from quotelake.models.vectors import ReturnVectors
from quotelake.models.volume import VolumeModel, root_mean_squared_error
from quotelake.sources.dataset import read_table
from quotelake.sources.stored import stored_bars
from quotelake.storage import materialize, scratch_folder
from quotelake.tables.catalog import scratch_table_name
from quotelake.versioning.history import History, current_bars

log = logging.getLogger(__name__)


def tagged_feature_table(
    spark: SparkSession, sf_dir: str, tag: str = "train_v1"
) -> DataFrame:
    """Write and return a training table built from `tag`, recording the tag in the table properties.

    Has one row per bar with at least five preceding bars and one following bar. The features have no
    lookahead; the target is the next bar's return.
    """
    table_name = scratch_table_name(spark, "features")
    return write_feature_table(History.read(spark, sf_dir), tag, table_name).read()


def volume_forecast_model(
    spark: SparkSession,
    sf_dir: str,
    tag: str = "train_v1",
    branch: str = "main",
    model_folder: str | None = None,
) -> DataFrame:
    """Train a next-bar log volume forecast on `tag` and evaluate it on the later bars in `branch`.

    The model is saved with its tag and commit, then reloaded for scoring. Returns one row per later bar
    with the actual, previous and predicted values, and logs the RMSE.
    """
    history = History.read(spark, sf_dir)
    model_folder = model_folder or (scratch_folder(spark, "model") / "volume").uri
    VolumeModel.train(history, tag).save(spark, model_folder)
    model = VolumeModel.load(spark, model_folder)
    scored_df = materialize(model.score(current_bars(history.at_ref(branch))))
    log.info(
        "%s has a root mean squared error of %s",
        model,
        root_mean_squared_error(scored_df),
    )
    return scored_df


def bar_revision_model(
    spark: SparkSession,
    sf_dir: str,
    split_date: date = date(2025, 9, 15),
    model_folder: str | None = None,
) -> DataFrame:
    """Predict the probability that the provider will revise a bar, using only its first delivery.

    The model is trained on dates before `split_date` and saved. Returns one row per remaining bar with its
    `probability` and `revised` label, and logs the log loss.
    """
    feed_df = read_table(spark, sf_dir, "feed_bars")
    listings_df = read_table(spark, sf_dir, "listings")
    features_df = revisions.build_revision_features(feed_df, listings_df)
    is_train = F.col("trade_date") < split_date
    model_folder = model_folder or (scratch_folder(spark, "model") / "revisions").uri
    revisions.train(features_df.filter(is_train)).write.parquet(model_folder)
    scored_df = materialize(
        revisions.score(features_df.filter(~is_train), spark.read.parquet(model_folder))
    )
    log.info("the revision model has a log loss of %s", revisions.log_loss(scored_df))
    return scored_df


def approx_correlated_symbols(
    spark: SparkSession, sf_dir: str, count: int = 5
) -> DataFrame:
    """Find each symbol's `count` approximate nearest neighbors by cosine similarity of daily returns.

    Similarities are exact, but only likely candidates are compared, so a slightly closer neighbor is
    occasionally missed.
    """
    return nearest_symbols(ReturnVectors.of(stored_bars(spark, sf_dir)), count)


def symbol_return_clusters(
    spark: SparkSession, sf_dir: str, num_clusters: int = 8
) -> DataFrame:
    """Group symbols into `num_clusters` clusters by running k-means on their daily returns.

    Returns one row per symbol with enough returns, including its distance to the cluster centroid. The
    result is deterministic for the same input.
    """
    return cluster_symbols(ReturnVectors.of(stored_bars(spark, sf_dir)), num_clusters)


def return_factor_model(
    spark: SparkSession, sf_dir: str, num_factors: int = 3
) -> DataFrame:
    """Extract the top `num_factors` common factors of daily returns, such as the market factor.

    Returns one row per factor and day, with the day's weight and the factor's explained variance ratio.
    """
    return common_factors(ReturnVectors.of(stored_bars(spark, sf_dir)), num_factors)
