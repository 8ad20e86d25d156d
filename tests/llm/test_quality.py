import numpy as np
import pytest
from pyspark.sql import functions as F

from quotelake.llm import queries
from quotelake.llm.ordinal import fit_cumulative_link
from quotelake.llm.quality import (
    GOOD,
    POOR,
    TOXIC,
    fit_quality_model,
    labels_to_ratings,
    score_quality,
    select_by_quality,
)
from quotelake.operators.frames import create_local_dataframe
from tests.building import values
from tests.llm.corpus import (
    LONG_TEXT,
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
    generate_text,
)


def make_ratings_df(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id bigint, grade int")


def test_ordinal_regression_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.5, 0.0, 1.0])
    thresholds = np.array([-1.0, 0.5, 2.5])
    features = rng.random((20_000, 4)) < 0.4
    grades = np.searchsorted(
        thresholds, (features * weights).sum(axis=1) + rng.logistic(size=len(features))
    )
    fitted_params = fit_cumulative_link(*np.nonzero(features), grades, 4)
    assert np.concatenate(fitted_params) == pytest.approx(
        np.append(weights, thresholds), abs=0.1
    )


def test_maps_labels_to_grades(spark):
    rows = [
        (1, 1, 0),
        (2, 0, 0),
        (3, 1, 1),
        (4, None, 1),
        (5, 0, None),
        (6, 1, None),
        (None, 1, 0),
    ]
    labels = create_local_dataframe(
        spark, rows, "doc_id bigint, quality int, toxic int"
    )
    assert values(labels_to_ratings(labels)) == [
        (1, GOOD),
        (2, POOR),
        (3, TOXIC),
        (4, TOXIC),
        (5, POOR),
    ]


def test_model_is_accurate_on_holdout_set(spark, large_data):
    docs = spark.read.parquet(f"{large_data}/documents.parquet")
    ratings_df = labels_to_ratings(spark.read.parquet(f"{large_data}/labels.parquet"))
    holdout_df = ratings_df.filter("doc_id % 4 = 0")
    model = fit_quality_model(docs, ratings_df.subtract(holdout_df))
    scores = score_quality(docs.join(holdout_df, "doc_id", "left_semi"), model).join(
        holdout_df, "doc_id"
    )
    toxic, poor, good = values(
        scores.groupBy("grade").agg(
            F.avg(F.col("kept").cast("int")), F.avg("expected_grade")
        )
    )
    assert toxic[1] < 0.1
    assert poor[1] < 0.05
    assert good[1] > 0.99
    assert [toxic[2], poor[2], good[2]] == pytest.approx([TOXIC, POOR, GOOD], abs=0.25)


def test_scoring_uses_last_word_of_long_text_and_handles_edge_case_rows(spark):
    keyword_by_grade = {1: "awful", 3: "dull", 8: ""}
    grades = [1, 3, 8, 8] * 40
    train_df = documents(
        spark,
        [
            f"{generate_text(30, seed, vocabulary=40)} {keyword_by_grade[grade]}"
            for seed, grade in enumerate(grades)
        ],
    )
    edge_case_ratings = [(0, 1), (None, 1), (2, None), (999, 5)]
    model = fit_quality_model(
        train_df.union(train_df),
        make_ratings_df(spark, [*enumerate(grades), *edge_case_ratings]),
    )
    assert model.grades == (1, 3, 8)
    scores = score_quality(
        documents(
            spark, [f"{LONG_TEXT} {keyword}" for keyword in keyword_by_grade.values()]
        ),
        model,
        min_grade=4,
    )
    expected = [
        (doc_id, pytest.approx(grade, abs=0.5), grade >= 4)
        for doc_id, grade in enumerate(keyword_by_grade)
    ]
    assert values(scores, "doc_id", "expected_grade", "kept") == expected

    docs = make_edge_case_documents(spark)
    selected_df = select_by_quality(docs, model, min_grade=4)
    assert values(selected_df, "doc_id") == values(docs, "doc_id")
    assert_columns_preserved(selected_df, docs)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], (None, None, True)),
        ([(0, GOOD)], (2, 1, True)),
        ([(0, POOR), (1, POOR)], (1, 0, False)),
    ],
)
def test_empty_or_single_class_ratings_give_constant_predictions(spark, rows, expected):
    docs = documents(spark, ["some text", None])
    model = fit_quality_model(docs, make_ratings_df(spark, rows))
    assert (
        values(score_quality(docs, model), "expected_grade", "tail_probability", "kept")
        == [expected] * 2
    )
    assert select_by_quality(documents(spark, []), model).isEmpty()


def test_predicts_class_priors_for_uninformative_texts(spark):
    docs = documents(spark, ["same"] * 4)
    model = fit_quality_model(
        docs, make_ratings_df(spark, enumerate([POOR, GOOD, GOOD, GOOD]))
    )
    assert values(score_quality(docs, model), "tail_probability") == pytest.approx(
        [0.75] * 4, abs=1e-3
    )


def test_job_grades_every_document(spark, small_data):
    grades = queries.quality_grades(spark, small_data)
    assert values(grades, "doc_id") == values(
        spark.read.parquet(f"{small_data}/documents.parquet"), "doc_id"
    )
    assert 0.6 < np.mean(values(grades, "kept")) < 0.95
