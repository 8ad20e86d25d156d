import re
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from tokenizers import Tokenizer

import corpus_pipeline
from quotelake.llm import queries
from quotelake.operators.frames import create_local_dataframe
from quotelake.storage import materialize
from tests.building import values
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
    generate_text,
)

BENCHMARK_ITEM = generate_text(30, "test item")


@pytest.fixture(scope="module")
def texts():
    """Return 120 synthetic texts (every third toxic), then one case each for toxicity, duplication, contamination and secrets."""
    rated_texts = [
        generate_text(100, seed) + " idiot" * (seed % 3 == 0) for seed in range(120)
    ]
    toxic = f"{generate_text(100, 'a')} idiot"
    contaminated = f"{generate_text(70, 'b')} {BENCHMARK_ITEM}"
    injected_texts = [
        toxic,
        rated_texts[1],
        contaminated,
        f"{generate_text(100, 'c')} token=made-up-value",
    ]
    return rated_texts + injected_texts


@pytest.fixture(scope="module")
def dataset(spark, tmp_path_factory, texts):
    data_dir = tmp_path_factory.mktemp("corpus")
    labels = [(doc_id, 1, int(doc_id % 3 == 0)) for doc_id in range(10, 120)]
    tables = {
        "documents": documents(spark, texts),
        "labels": create_local_dataframe(
            spark, labels, "doc_id bigint, quality int, toxic int"
        ),
        "benchmark": create_local_dataframe(
            spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_packed_tokens_decode_to_clean_documents_only(spark, dataset, texts):
    tokenizer = Tokenizer.from_file(queries.default_tokenizer_file())
    tokens_by_doc = defaultdict(list)
    for doc_id, _, piece in values(
        corpus_pipeline.run(spark, dataset), "doc_id", "start", "ids"
    ):
        tokens_by_doc[doc_id] += np.frombuffer(piece, "<u4").tolist()
    decoded = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    }
    clean_texts = {doc_id: texts[doc_id] for doc_id in range(120) if doc_id % 3}
    assert decoded == clean_texts | {
        123: texts[123].replace("made-up-value", "[REDACTED]")
    }


def test_every_stage_handles_edge_case_rows(spark, dataset):
    docs = input_docs = make_edge_case_documents(spark)
    *filters, (_, pack) = corpus_pipeline.STAGES
    for _, stage in filters:
        docs = materialize(stage(spark, docs, dataset))
        assert_columns_preserved(docs, input_docs)
    assert values(pack(spark, docs, dataset).where("start = 0"), "doc_id") == [
        None,
        1,
        4,
        5,
        6,
        6,
        7,
    ]


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_accepts_empty_input(spark, dataset, name):
    assert dict(corpus_pipeline.STAGES)[name](
        spark, documents(spark, []), dataset
    ).isEmpty()


@pytest.mark.parametrize(
    "job", [queries.license_scan, queries.url_filter, queries.ring_sharding]
)
def test_native_job_plans_have_no_python_udfs(
    spark, small_data, monkeypatch, capsys, job
):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, uri):
        writer._df.explain()
        original_write(writer, uri)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    job(spark, small_data).explain()
    plans = capsys.readouterr().out
    assert not any(
        keyword in plans
        for keyword in (
            "Python",
            "Pandas",
            "Arrow",
            "ExistingRDD",
            "Cartesian",
            "NestedLoop",
        )
    )


def test_readme_example_runs(spark):
    readme = Path(queries.__file__).with_name("README.md").read_text()
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    exec(example, {"spark": spark})
