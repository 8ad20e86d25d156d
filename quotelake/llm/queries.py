"""Predefined corpus jobs. Each applies one operator to a full table with its production settings.

The dataset directory contains `documents` (doc_id, text, ...), `labels` (doc_id, quality, toxic),
`benchmark` (item_id, text), `embeddings` (vec_id, embedding, label) and `pages` (page_id, url, html).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.chunk_dedup import find_repeated_spans
from quotelake.llm.decontamination import contamination_report
from quotelake.llm.documents import text_bytes
from quotelake.llm.embedding_dedup import cluster_embeddings
from quotelake.llm.license_rules import PLAIN_PHRASES, RULES
from quotelake.llm.licenses import scan_licenses
from quotelake.llm.packing import pack_pieces
from quotelake.llm.quality import fit_quality_model, labels_to_ratings, score_quality
from quotelake.llm.secret_scan import scan_secrets
from quotelake.llm.sharding import assign_shards
from quotelake.llm.simhash import find_near_duplicate_groups
from quotelake.llm.tokens import tokenize_into_pieces
from quotelake.llm.urls import apply_url_rules, build_rule_table
from quotelake.operators.frames import spread
from quotelake.sources.dataset import read_with_inferred_schema

SEQUENCE_LENGTH = 1024
URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def default_tokenizer_file() -> str:
    """Return the path of the 50,257-token byte-level BPE vocabulary in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by 13-grams from the benchmark.

    A document is `contaminated` at 5% coverage or more. `items_sha256` is a hash of the matched item ids.
    """
    report = contamination_report(
        _read_documents(spark, data_dir),
        read_with_inferred_schema(spark, data_dir, "benchmark"),
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        _count(F.col("items")).alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
        "longest_match_word",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate repeated passages, keeping the first occurrence, and report the removals per document."""
    return find_repeated_spans(_read_documents(spark, data_dir))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses and terms of use it mentions.

    The `base` columns cover only the three `PLAIN_PHRASES` rules: the match count, the word offsets of
    the first and last match, and their labels. Those labels count even if a longer match suppresses them.
    """
    base_rule_indices = [RULES.index(rule) for rule in PLAIN_PHRASES]
    base_matches = F.filter(
        "detections", lambda match: match["rule"].isin(base_rule_indices)
    )
    return scan_licenses(
        read_with_inferred_schema(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_words",
        _count(base_matches).alias("n_base"),
        F.array_min(base_matches["start"]).cast("bigint").alias("first_word"),
        F.array_max(base_matches["start"]).cast("bigint").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(base_matches["label"])), ",").alias(
            "base_labels"
        ),
        F.array_join(
            F.sort_array(F.array_union(base_matches["label"], "labels")), ","
        ).alias("labels"),
        "score",
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings within each label at cosine similarity >= 0.93, keeping one per cluster."""
    return cluster_embeddings(
        read_with_inferred_schema(spark, data_dir, "embeddings"), threshold=0.93
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints (three-word shingles) are within Hamming distance 2."""
    groups = find_near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the longest rule that matches its URL, falling back to its aliases."""
    decisions_df = apply_url_rules(
        read_with_inferred_schema(spark, data_dir, "pages"),
        build_rule_table(spark, URL_RULES),
    )
    return decisions_df.drop("url")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, including encoded ones, and report them as "kind:start:end".

    Spans cover the full match, so an assignment's span starts at the variable name. The counts and
    `base_sha256` cover only unencoded findings of the three base kinds; `spans` lists all findings.
    """

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings,
            lambda finding: F.concat_ws(
                ":", finding["kind"], finding["start"], finding["end"]
            ),
        )
        return F.array_join(spans, ",")

    def filter_plaintext_findings(*kinds: str) -> Column:
        return F.filter(
            "findings",
            lambda finding: finding["kind"].isin(*kinds)
            & (F.size(finding["layers"]) == 0),
        )

    base_kinds = ("assign", "access", "hex")
    return scan_secrets(_read_documents(spark, data_dir), whole_matches=True).select(
        "doc_id",
        *(
            _count(filter_plaintext_findings(kind)).alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_plaintext_findings(*base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("findings")).alias("spans"),
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack all documents into 1,024-token sequences, returning one row per piece with a token id checksum."""
    pieces = tokenize_into_pieces(
        _read_documents(spark, data_dir),
        tokenizer_file or default_tokenizer_file(),
        SEQUENCE_LENGTH,
    )

    def replace_ids_with_checksum(piece: Column) -> Column:
        return piece.withField("ids_crc32", F.crc32(piece["ids"])).dropFields("ids")

    packed_df = pack_pieces(pieces, SEQUENCE_LENGTH, carry=replace_ids_with_checksum)
    return packed_df.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document on a scale of toxic (0), poor (1) and good (2), marking likely good ones as `kept`."""
    model = fit_quality_model(
        _read_documents(spark, data_dir),
        labels_to_ratings(read_with_inferred_schema(spark, data_dir, "labels")),
    )
    return score_quality(_read_documents(spark, data_dir), model)


def ring_sharding(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Assign documents to shards whose row counts differ by at most one; `law` records this balancing strategy.

    Identical texts share a shard unless it reaches capacity. `size` is the text length in bytes plus one
    for a separator. `grown_shard` is null because a document's key alone does not determine its shard in
    a larger hash ring.
    """
    size = F.length(text_bytes()).cast("bigint") + 1
    checksum = F.crc32(text_bytes())
    summary_columns = ["doc_id", size.alias("size"), checksum.alias("text_crc32")]
    sharded_df = assign_shards(
        read_with_inferred_schema(spark, data_dir, "documents"),
        shards,
        carry=summary_columns,
    )
    balancing_strategy = F.lit("rows")
    grown_shard = F.lit(None).cast("int")
    return sharded_df.select(
        "row.*",
        balancing_strategy.alias("law"),
        "shard",
        "slot",
        grown_shard.alias("grown_shard"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(
        read_with_inferred_schema(spark, data_dir, "documents").select(
            "doc_id", "text"
        ),
        "doc_id",
    )


def _count(values: Column) -> Column:
    return F.size(values).cast("bigint")
