"""Near-duplicate detection using SimHash fingerprints and the Gray-order index."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.documents import wrap_with_key, document_key, apply_text_udf
from quotelake.llm.gray_index import find_near_duplicate_edges
from quotelake.llm.groups import with_component_representative
from quotelake.operators.components import connected_components
from quotelake.storage import materialize

_SEED = 42

# Count bits in batches of this many shingles so that the per-batch counts fit in 16 bits.
_SHINGLE_BATCH_SIZE = 1 << 15


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash of a text as a signed 64-bit integer.

    The text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64
    hash of more than half the shingles, counting duplicates. A text with fewer than `shingle_words`
    words forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ),
        strict=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id), assigning each document to a near-duplicate group.

    Documents are linked if their fingerprints are within Hamming distance `max_distance`. Each group is
    a connected component, identified by its smallest `doc_id`. The search has no false negatives.
    Fingerprints are deduplicated before the search, so groups can be arbitrarily large.

    Returns one row per input row, including duplicates. Null texts and texts without words have
    fingerprint 0 and are matched normally. Texts are never truncated. Rows with null ids are grouped
    normally, and a group with only null ids has a null `component_id`. Other columns are ignored.
    """
    groups = _group_by_simhash(docs, shingle_words, max_distance)
    return groups.select(
        "key.doc_id", "fingerprint", F.col("first_member.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one document per group from `find_near_duplicate_groups`, preserving all columns.

    Keeps the smallest `doc_id`, nulls last. Ties between rows with the same id and text are broken arbitrarily.
    """
    keys_to_keep = materialize(
        _group_by_simhash(docs, shingle_words, max_distance)
        .filter("key = first_member")
        .select("key")
    )
    ranked_df = wrap_with_key(docs).withColumn(
        "repeat", F.row_number().over(Window.partitionBy("key").orderBy("key"))
    )
    return (
        ranked_df.filter("repeat = 1")
        .join(keys_to_keep, "key", "left_semi")
        .select("row.*")
    )


def _group_by_simhash(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    fingerprint_col = apply_text_udf(
        partial(fingerprint, shingle_words=shingle_words), pa.int64()
    )
    fingerprints_df = materialize(
        docs.select(document_key().alias("key"), fingerprint_col.alias("fingerprint"))
    )
    components = connected_components(
        find_near_duplicate_edges(fingerprints_df, max_distance)
    )
    return with_component_representative(
        fingerprints_df, "fingerprint", "key", components
    )
