import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quotelake.llm import queries
from quotelake.llm.sharding import assign_shards, write_shards
from tests.building import values
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
)


def numbered(spark, count):
    return spark.range(count).select(
        F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text")
    )


def get_shards_by_doc_id(sharded_df):
    return dict(values(sharded_df, "row.doc_id", "shard"))


def loads(sharded_df):
    """Assert that each shard's slots are contiguous from 0 and return the sorted shard sizes."""
    slots_by_shard = defaultdict(list)
    for shard, slot in values(sharded_df, "shard", "slot"):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    return sorted(map(len, slots_by_shard.values()))


def test_hot_key_overflows_across_shards_and_sizes_stay_balanced(spark):
    text = F.when(F.col("doc_id") < 1000, "hot").otherwise(F.left("text", F.lit(3)))
    docs = numbered(spark, 3005).withColumn("text", text)
    sharded_df = assign_shards(docs, 16)
    assert loads(sharded_df) == [187] * 3 + [188] * 13
    shards_per_text = Counter(
        text for text, _ in set(values(sharded_df, "row.text", "shard"))
    )
    assert shards_per_text.pop("hot") >= 6
    assert sum(count > 1 for count in shards_per_text.values()) < 16
    assert values(assign_shards(docs.repartition(7), 16)) == values(sharded_df)


def test_adding_a_shard_or_documents_reassigns_few_documents(spark):
    before = get_shards_by_doc_id(assign_shards(numbered(spark, 20_000), 16))
    with_extra_shard = get_shards_by_doc_id(assign_shards(numbered(spark, 20_000), 17))
    with_extra_docs = get_shards_by_doc_id(assign_shards(numbered(spark, 20_200), 16))
    assert (
        sum(with_extra_shard[doc_id] != shard for doc_id, shard in before.items())
        < 2 * len(before) / 17
    )
    assert (
        sum(with_extra_docs[doc_id] != shard for doc_id, shard in before.items()) < 200
    )


def test_documents_move_only_to_new_shard_when_slack_is_high(spark):
    before, after = (
        get_shards_by_doc_id(assign_shards(numbered(spark, 5000), shards, slack=1))
        for shards in (8, 9)
    )
    assert {
        after[doc_id] for doc_id, shard in before.items() if after[doc_id] != shard
    } == {8}


def test_edge_case_rows_are_written_in_slot_order(spark, tmp_path):
    docs = make_edge_case_documents(spark)
    write_shards(assign_shards(docs, 4), str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert loads(written_df) == [2, 2, 3, 3]
    files = sorted((tmp_path / "shards" / "shard=0").glob("*.parquet"))
    assert [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ] == [0, 1, 2]
    assert values(written_df, "row.doc_id", "row.text") == values(
        docs, "doc_id", "text"
    )
    assert_columns_preserved(written_df.select("row.*"), docs)


def test_handles_small_and_empty_inputs_and_rejects_zero_shards(spark):
    assert loads(assign_shards(documents(spark, [None, None]), 16)) == [1, 1]
    assert assign_shards(documents(spark, []), 16).isEmpty()
    with pytest.raises(ValueError, match="ring"):
        assign_shards(documents(spark, []), 0)


def test_ring_sharding_job_assigns_every_document(spark, small_data):
    docs = values(
        spark.read.parquet(f"{small_data}/documents.parquet"), "doc_id", "text"
    )
    sharded_df = queries.ring_sharding(spark, small_data)
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in docs
    ]
    assert values(sharded_df.drop("shard", "slot")) == expected
    assert loads(sharded_df) == [12] * 8 + [13] * 8
