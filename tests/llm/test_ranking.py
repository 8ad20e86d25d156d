from bisect import bisect_right

from pyspark.sql import functions as F

from quotelake.llm.ranking import search_sorted_right, with_position
from quotelake.session import clone_session
from tests.building import values


def test_positions_are_contiguous_when_key_spans_partitions(spark):
    session = clone_session(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "7"},
    )
    df = session.range(1000).withColumn("group", F.least(F.col("id") % 10, F.lit(3)))
    ranked_df = with_position(df, ["group", "id"])
    assert [row[2] for row in values(ranked_df, "group", "id", "position")] == list(
        range(1000)
    )
    assert len(ranked_df.inputFiles()) == 7


def test_search_sorted_right_matches_bisect_right(spark):
    for bounds in ([], [3], [0, 2, 2, 5, 6, 9, 9, 11]):
        result = spark.range(-1, 13).select(
            "id", search_sorted_right(bounds, F.col("id"))
        )
        assert values(result) == [
            (value, bisect_right(bounds, value)) for value in range(-1, 13)
        ]
