"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002)."""

from functools import partial
from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfusion.llm.batches import apply_text_kernel
from riskfusion.llm.components import connected_components
from riskfusion.llm.frames import select_rows_by_key, row_key
from riskfusion.llm.pivots import N_BITS, find_near_duplicate_edges
from riskfusion.operators.lookup import Lookup
from riskfusion.storage import Scratch, store

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
SHINGLES_PER_BATCH = 1 << 15


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash as a signed integer: the bits set in more than half of the shingles' XXH64 hashes.

    The text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``shingle_words``
    words forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(N_BITS, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, N_BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``is_first`` for each input row.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``, and each connected
    component is a group. ``component_id`` is the group's smallest id, or null if all its ids are null, and ``is_first``
    flags the document with that id. Null, empty and whitespace-only texts have fingerprint 0 and are linked like any
    others. Long texts are hashed in full, duplicate rows get identical results, and empty input gives empty output.
    Only the id and text columns are read.
    """
    return _assign_canonical_keys(docs, shingle_words, max_distance).select(
        "doc.doc_id",
        "fingerprint",
        F.col("leader.doc_id").alias("component_id"),
        (F.col("doc") == F.col("leader")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the first document of each group from ``find_near_duplicate_groups``, once even if its row is duplicated."""
    keys = (
        _assign_canonical_keys(docs, shingle_words, max_distance)
        .select(F.col("leader").alias("key"))
        .distinct()
    )
    return select_rows_by_key(docs, row_key(), keys)


def _assign_canonical_keys(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key (``doc``), its ``fingerprint`` and the smallest key in its group (``leader``).

    Fingerprints are deduplicated before the search, so a group of exact duplicates costs the same as one document.
    """
    simhash = apply_text_kernel(
        lambda: partial(fingerprint, shingle_words=shingle_words), "long"
    )
    hashed = store(docs.select(row_key().alias("doc"), simhash.alias("fingerprint")))
    with Scratch(docs.sparkSession) as scratch:
        distinct = scratch.store(
            hashed.groupBy("fingerprint").agg(
                F.min("doc").alias("doc"), F.count("*").alias("n")
            )
        )
        components = connected_components(
            find_near_duplicate_edges(distinct, max_distance, scratch), scratch
        )
        members = components.union(components.select("root", "root").distinct()).toDF(
            "fingerprint", "root"
        )
        linked = scratch.store(distinct.join(members, "fingerprint"))
        min_docs = scratch.store(
            linked.groupBy(F.col("root").alias("key")).agg(F.min("doc").alias("value"))
        )
        near = (
            Lookup(min_docs)
            .attach(linked, F.col("root"), "doc", F.col("fingerprint"))
            .select("fingerprint", "doc")
        )
        exact = distinct.filter("n > 1").select("fingerprint", "doc")
        canonical = store(
            near.union(exact)
            .groupBy(F.col("fingerprint").alias("key"))
            .agg(F.min("doc").alias("value"))
        )
    joined = Lookup(canonical).attach(
        hashed, F.col("fingerprint"), "leader", F.col("doc")
    )
    return joined.withColumn("leader", F.coalesce("leader", "doc"))
