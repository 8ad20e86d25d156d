"""Forecast the next bar's volume with an autoregressive model on y = ln(1 + volume).

A single aggregation builds the normal equations, so training takes one pass. Scoring is a column
expression.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.analytics.series import symbol_window
from quotelake.operators.frames import create_local_dataframe
from quotelake.schema import KEY
from quotelake.versioning.history import History, current_bars

LAG_COLUMNS = [f"lag_{offset}" for offset in range(1, 6)]

_MODEL_SCHEMA = "tag string, commit_id bigint, trained_through date, intercept double, weights array<double>"
# Round the coefficients so that floating-point summation order does not change the model.
_DECIMALS = 8
_EPSILON = 1e-12


def lagged_volumes(bars_df: DataFrame) -> DataFrame:
    """Return `y` and its five lags (null where unavailable) for each bar with a non-negative volume."""
    lags = (
        F.lag("y", offset).over(symbol_window()).alias(name)
        for offset, name in enumerate(LAG_COLUMNS, 1)
    )
    return (
        bars_df.filter("volume >= 0")
        .withColumn("y", F.log1p("volume"))
        .select(*KEY, "y", *lags)
    )


@dataclass(frozen=True)
class VolumeModel:
    """A fitted model and its training data version. A model fitted on no examples scores no rows."""

    tag: str
    commit_id: int | None
    trained_through: date | None
    intercept: float
    weights: list[float]

    @classmethod
    def train(cls, history: History, tag: str) -> VolumeModel:
        commit_id = history.catalog.head(tag)
        lagged_df = lagged_volumes(current_bars(history.shown_by(commit_id)))
        terms = [F.lit(1.0), *map(F.col, LAG_COLUMNS), F.col("y")]
        has_all_lags = F.isnotnull(LAG_COLUMNS[-1])
        upper_idx = np.triu_indices(len(terms))
        cross_products = (
            F.sum(F.when(has_all_lags, terms[row] * terms[column]))
            for row, column in zip(*upper_idx)
        )
        trained_through, *sums = lagged_df.agg(
            F.max("trade_date"), *cross_products
        ).first()
        if sums[0] is None:
            return cls(tag, commit_id, None, 0.0, [0.0] * len(LAG_COLUMNS))

        moments = np.zeros((len(terms), len(terms)))
        moments[upper_idx] = moments.T[upper_idx] = sums
        coefficients = np.linalg.lstsq(
            moments[:-1, :-1], moments[:-1, -1], rcond=_EPSILON
        )[0]
        intercept, *weights = coefficients.round(_DECIMALS).tolist()
        return cls(tag, commit_id, trained_through, intercept, weights)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> VolumeModel:
        return cls(*spark.read.schema(_MODEL_SCHEMA).parquet(path).first())

    def save(self, spark: SparkSession, path: str) -> None:
        create_local_dataframe(spark, [astuple(self)], _MODEL_SCHEMA).write.parquet(
            path
        )

    def score(self, bars_df: DataFrame) -> DataFrame:
        """Return the actual, previous and predicted y for bars after the training period."""
        predicted = sum(
            (weight * F.col(name) for weight, name in zip(self.weights, LAG_COLUMNS)),
            F.lit(self.intercept),
        )
        is_out_of_sample = F.col("trade_date") > F.lit(self.trained_through)
        return (
            lagged_volumes(bars_df)
            .filter(is_out_of_sample & F.isnotnull(LAG_COLUMNS[-1]))
            .select(
                *KEY,
                F.col("y").alias("actual"),
                F.col(LAG_COLUMNS[0]).alias("previous"),
                predicted.alias("predicted"),
            )
        )


def root_mean_squared_error(scored_df: DataFrame) -> float | None:
    return scored_df.agg(
        F.sqrt(F.avg((F.col("predicted") - F.col("actual")) ** 2))
    ).first()[0]
