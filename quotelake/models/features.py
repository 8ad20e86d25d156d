"""Build training features from a pinned version of the quotes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.analytics.series import symbol_window
from quotelake.functions.numbers import is_finite_positive
from quotelake.schema import KEY
from quotelake.tables.catalog import Table
from quotelake.versioning.history import History, current_bars

TAG_PROPERTY = "source.tag"
COMMIT_PROPERTY = "source.commit"


def build_return_features(bars: DataFrame) -> DataFrame:
    """Compute trailing returns and mean volume for bars with five prior bars. The target is the next bar's return."""
    price = F.col("adj_close")
    window = symbol_window()
    features_df = bars.filter(is_finite_positive(price)).select(
        *KEY,
        (price / F.lag(price, 1).over(window) - 1).alias("return_1"),
        (price / F.lag(price, 5).over(window) - 1).alias("return_5"),
        F.avg("volume").over(window.rowsBetween(-4, 0)).alias("mean_volume_5"),
        F.lead("trade_date").over(window).alias("target_date"),
        (F.lead(price).over(window) / price - 1).alias("target_return"),
    )
    return features_df.filter("return_5 IS NOT NULL AND target_date IS NOT NULL")


def write_feature_table(history: History, tag: str, new_table_name: str) -> Table:
    """Write the features for a tagged version to a new table, recording the tag and commit as table properties."""
    commit_id = history.catalog.head(tag)
    features_df = build_return_features(current_bars(history.shown_by(commit_id)))
    lineage = {TAG_PROPERTY: tag, COMMIT_PROPERTY: str(commit_id)}
    table = Table.create(
        features_df.sparkSession,
        new_table_name,
        features_df.schema,
        (),
        properties=lineage,
    )
    table.append(features_df)
    return table
