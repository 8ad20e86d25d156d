"""Document quality classifier: ordinal regression on hashed text features, trained on graded ratings.

The model is fitted on a bounded sample of the rated documents, then scores the full text of every
document in a single pass with no shuffle.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.documents import wrap_with_key, apply_text_udf
from quotelake.llm.ordinal import fit_cumulative_link
from quotelake.llm.text_features import extract_hashed_features
from quotelake.storage import materialize, step_scope

TOXIC, POOR, GOOD = 0, 1, 2


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: observed `grades`, ascending `thresholds` between them, and hashed feature `weights`."""

    grades: tuple[int, ...]
    thresholds: tuple[float, ...]
    weights: dict[int, float]

    def score(self, text: bytes) -> float:
        return math.fsum(
            map(self.weights.get, self.weights.keys() & extract_hashed_features(text))
        )

    def at_least(self, grade: int, score: Column) -> Column:
        """Return the probability of `grade` or higher, or null if the model was fitted on no ratings."""
        if not self.grades:
            return F.lit(None).cast("double")
        n_lower_grades = sum(observed < grade for observed in self.grades)
        return 1 / (
            1 + F.exp((-math.inf, *self.thresholds, math.inf)[n_lower_grades] - score)
        )

    def expected_grade(self, score: Column) -> Column:
        lowest_grade = F.lit(self.grades[0] if self.grades else None).cast("double")
        return sum(
            (
                (high - low) * self.at_least(high, score)
                for low, high in pairwise(self.grades)
            ),
            lowest_grade,
        )


def labels_to_ratings(labels: DataFrame) -> DataFrame:
    """Convert binary (doc_id, quality, toxic) labels to (doc_id, grade) ratings.

    `TOXIC` takes precedence over `POOR`. `GOOD` requires both labels to be non-null.
    """
    is_good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    grade = (
        F.when(F.col("toxic") == 1, TOXIC)
        .when(F.col("quality") == 0, POOR)
        .when(is_good, GOOD)
    )
    return labels.select("doc_id", grade.alias("grade")).dropna()


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = 20_000,
    max_features: int = 4096,
) -> QualityModel:
    """Fit the model to (doc_id, grade) `ratings`, where grades are integers and higher is better.

    Samples at most `max_examples` ratings by id hash and selects the `max_features` features most
    strongly associated with the grade in that sample. These limits bound the data collected to the driver.

    Ratings with nulls or no matching document are ignored. Duplicate ratings and documents count once,
    while conflicting ratings of one document are separate examples. If only one grade occurs, the model
    always predicts it. With no usable ratings, the model is empty and its predictions are null.
    """
    valid_ratings = (
        ratings.select("doc_id", F.col("grade").cast("int")).dropna().distinct()
    )
    sample_order = (F.xxhash64("doc_id"), "doc_id", "grade")
    features = apply_text_udf(
        lambda text: np.array(sorted(extract_hashed_features(text)), np.int64),
        pa.list_(pa.int64()),
    )
    with step_scope():
        sampled_ratings = materialize(
            valid_ratings.orderBy(*sample_order).limit(max_examples)
        )
        rated_docs = docs.select("doc_id", "text").join(
            F.broadcast(sampled_ratings), "doc_id"
        )
        features_df = rated_docs.select("doc_id", "grade", features.alias("features"))
        examples = materialize(
            features_df.groupBy("doc_id", "grade").agg(
                F.min("features").alias("features")
            )
        )
        grade_counts = dict(examples.groupBy("grade").count().collect())
        if len(grade_counts) < 2:
            return QualityModel(tuple(grade_counts), (), {})
        selected_features = _select_top_features(examples, grade_counts, max_features)
        training_table = examples.select(
            "doc_id",
            "grade",
            _selected_feature_indices(selected_features).alias("features"),
        ).toArrow()

    training_table = training_table.sort_by(
        [("doc_id", "ascending"), ("grade", "ascending")]
    )
    row_indices, col_indices = (
        np.asarray(func(training_table["features"]))
        for func in (pc.list_parent_indices, pc.list_flatten)
    )
    grades, grade_indices = np.unique(training_table["grade"], return_inverse=True)
    weights, thresholds = fit_cumulative_link(
        row_indices, col_indices, grade_indices, len(selected_features)
    )
    nonzero_weights = {
        feature: weight
        for feature, weight in zip(
            selected_features.tolist(), weights.tolist(), strict=True
        )
        if weight
    }
    return QualityModel(
        tuple(grades.tolist()), tuple(thresholds.tolist()), nonzero_weights
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    min_grade: int = GOOD,
    min_probability: float = 0.5,
) -> DataFrame:
    """Score each row of `docs` and return (doc_id, score, expected_grade, tail_probability, kept).

    `tail_probability` is P(grade >= `min_grade`), and `kept` is true if it is at least
    `min_probability`. Scores depend only on the row's text, so identical texts get identical results
    and ids may be null or duplicated. Null text is scored as empty text. A model fitted on no ratings
    returns null estimates and keeps every document. Other columns are ignored.
    """
    scored_df = _with_quality_scores(docs, model, min_grade, min_probability)
    return scored_df.select(
        "row.doc_id", "score", "expected_grade", "tail_probability", "kept"
    )


def select_by_quality(
    docs: DataFrame,
    model: QualityModel,
    min_grade: int = GOOD,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the documents that `score_quality` marks as `kept`, with all their columns."""
    return (
        _with_quality_scores(docs, model, min_grade, min_probability)
        .filter("kept")
        .select("row.*")
    )


def _with_quality_scores(
    docs: DataFrame, model: QualityModel, min_grade: int, min_probability: float
) -> DataFrame:
    scored_df = wrap_with_key(docs).select(
        "row", apply_text_udf(model.score, pa.float64(), "row.text").alias("score")
    )
    tail_probability = model.at_least(min_grade, F.col("score"))
    return scored_df.withColumns(
        {
            "expected_grade": model.expected_grade(F.col("score")),
            "tail_probability": tail_probability,
            "kept": F.coalesce(tail_probability >= min_probability, F.lit(True)),
        }
    )


def _select_top_features(
    examples: DataFrame, grade_counts: dict[int, int], max_features: int
) -> np.ndarray:
    """Select the features whose mean grade deviates most from the overall mean, in standard errors."""
    n_examples = sum(grade_counts.values())
    mean_grade = (
        sum(grade * count for grade, count in grade_counts.items()) / n_examples
    )
    exploded_df = examples.select(F.explode("features").alias("feature"), "grade")
    feature_stats = exploded_df.groupBy("feature").agg(
        F.count("*").alias("uses"), F.sum("grade").alias("grades")
    )
    doc_frequency = F.col("uses")
    association_score = F.abs(F.col("grades") - doc_frequency * mean_grade) / F.sqrt(
        doc_frequency * (n_examples - doc_frequency)
    )
    top_features = (
        feature_stats.filter(doc_frequency.between(2, n_examples - 1))
        .orderBy(association_score.desc(), "feature")
        .limit(max_features)
    )
    return np.sort(top_features.select("feature").toArrow()["feature"].to_numpy())


def _selected_feature_indices(selected_features: np.ndarray) -> Column:
    """Map each example's `features` to indices into the sorted `selected_features`, dropping the rest."""

    @F.arrow_udf("array<bigint>")
    def lookup_indices(features: pa.Array) -> pa.Array:
        indices = (
            np.intersect1d(
                selected_features,
                row_features.values,
                assume_unique=True,
                return_indices=True,
            )[1]
            for row_features in features
        )
        return pa.array(indices, pa.list_(pa.int64()))

    return lookup_indices("features")
