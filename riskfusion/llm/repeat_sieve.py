"""Two lossless prefilters that exclude duplicate segments and unique text from the suffix sort.

A *window* is a substring of the given length, identified by its start offset. Both filters depend only on content,
so identical windows are handled the same way regardless of their position.
"""

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from riskfusion.llm.batches import iter_bundles, iter_rows

WORD_BYTES = 8
MAX_ANCHOR_BYTES = 32
MEAN_SEGMENT_LENGTH = 192
MIN_SEGMENT_LENGTH = 16
BUNDLE_BYTES = 16 << 20
WINDOWS_PER_BATCH = 1 << 16

# Fibonacci hashing: an odd multiplier, 2**64 divided by the golden ratio, that distributes 64-bit words evenly.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def find_duplicate_segments(texts: DataFrame, length: int) -> DataFrame:
    """Return the window ranges (``doc``, ``start``, ``end``) that exactly duplicate an earlier segment.

    The ``data`` column of ``texts`` is split by content-defined chunking, and each segment extends to the end of its
    last window. Only the first occurrence of a segment needs sorting, so the sort cost does not grow with the number
    of duplicates. Duplicates within a bundle are detected locally and get a null digest, so even the most frequent
    digest has at most one row per bundle.
    """
    doc_type = texts.schema["doc"].dataType
    arrow_doc_type = to_arrow_type(doc_type)

    def hash_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bundle in iter_bundles(iter_rows(batches), "data", BUNDLE_BYTES):
            data_by_doc = dict(
                sorted((tuple(row["doc"].values()), row["data"]) for row in bundle)
            )
            bounds, first_seen = [
                _find_segment_boundaries(data, length) for data in data_by_doc.values()
            ], {}
            digests = (
                blake2b(data[start : end + length - 1], digest_size=16).digest()
                for data, doc_bounds in zip(data_by_doc.values(), bounds)
                for start, end in doc_bounds.T.tolist()
            )
            deduped = [
                digest if first_seen.setdefault(digest, i) == i else None
                for i, digest in enumerate(digests)
            ]
            doc_indices = np.repeat(
                np.arange(len(bounds)), [doc_bounds.shape[1] for doc_bounds in bounds]
            )
            docs = pa.array(list(data_by_doc), arrow_doc_type).take(doc_indices)
            yield pa.record_batch(
                [docs, *np.hstack(bounds), deduped], ["doc", "start", "end", "digest"]
            )

    segments = texts.mapInArrow(
        hash_segments,
        f"doc {doc_type.simpleString()}, start int, end int, digest binary",
    )
    salt = F.when(F.isnull("digest"), F.xxhash64("doc", "start"))
    ranked = segments.withColumn(
        "rank",
        F.rank().over(Window.partitionBy("digest", salt).orderBy("doc", "start")),
    )
    return ranked.filter("digest IS NULL OR rank > 1").select("doc", "start", "end")


def find_candidate_windows(texts: DataFrame, length: int) -> DataFrame:
    """Return ranges (``tag``, ``start``, ``end``) covering every window that repeats outside the ``skipped`` ranges.

    ``texts`` has an integer ``tag``, binary ``data`` and ``skipped`` ranges. Each window is represented by its
    minimizer (Schleimer et al., 2003), the substring at its minimum hash, which dozens of adjacent windows share.
    Identical windows have identical minimizers, so a window whose minimizer occurs only once is unique.
    """

    def compute_minimizers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for bundle in iter_bundles(iter_rows(batches), "data", BUNDLE_BYTES):
            runs = [
                (np.full(len(run[0]), row["tag"]), *run)
                for row in bundle
                for run in _minimizer_runs(row, length)
            ]
            tags, starts, ends, hashes = map(np.concatenate, zip(*runs))
            _, first, inverse, counts = np.unique(
                hashes, return_index=True, return_inverse=True, return_counts=True
            )
            # Salt all but the first occurrence of each minimizer in the bundle to avoid hot keys.
            keys = hashes + tags.view(np.uint64) + starts.astype(np.uint64)
            keys[first] = hashes[first]
            columns = [
                tags,
                starts.astype(np.int32),
                ends.astype(np.int32),
                keys.view(np.int64),
                counts[inverse] > 1,
            ]
            yield pa.record_batch(columns, ["tag", "start", "end", "key", "seen_twice"])

    runs = texts.mapInArrow(
        compute_minimizers, "tag long, start int, end int, key long, seen_twice boolean"
    )
    counted = runs.withColumn("n", F.count("*").over(Window.partitionBy("key")))
    return counted.filter("seen_twice OR n > 1").select("tag", "start", "end")


def _words(data: bytes) -> np.ndarray:
    """Return a view of the little-endian 64-bit word at every byte offset."""
    return np.ndarray(len(data) - WORD_BYTES + 1, "<u8", data, strides=1)


def _find_segment_boundaries(data: bytes, length: int) -> np.ndarray:
    """Return segment starts and ends. Each low-hash window starts a segment unless it closely follows another."""
    n_windows = len(data) - length + 1
    splits = np.flatnonzero(
        _words(data)[:n_windows] * HASH_MULTIPLIER < (1 << 64) // MEAN_SEGMENT_LENGTH
    )
    starts = np.concatenate([[0], splits])
    bounds = np.concatenate(
        [[0], splits[splits - starts[:-1] >= MIN_SEGMENT_LENGTH], [n_windows]]
    ).astype(np.int32)
    return np.array([bounds[:-1], bounds[1:]])


def _minimizer_runs(
    row: dict, length: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the starts, ends and minimizer hashes of runs of windows that share the same minimizer occurrence."""
    minimizer_bytes = (
        max(min(length // 3, MAX_ANCHOR_BYTES) // WORD_BYTES, 1) * WORD_BYTES
    )
    n_candidates = length - minimizer_bytes + 1
    n_windows = len(row["data"]) - length + 1
    is_active = np.ones(n_windows, bool)
    for skipped in row["skipped"] or ():
        is_active[skipped["start"] : skipped["end"]] = False

    for batch_start in range(0, n_windows, WINDOWS_PER_BATCH):
        words = _words(row["data"])[batch_start:]
        mask = is_active[batch_start : batch_start + WINDOWS_PER_BATCH]
        n_positions = len(mask) + n_candidates - 1
        n_covered = 1
        mins = words[:n_positions] * HASH_MULTIPLIER & ~LOW_32_BITS_MASK | np.arange(
            n_positions, dtype=np.uint64
        )
        while step := min(n_covered, n_candidates - n_covered):
            mins = np.minimum(mins[:-step], mins[step:])
            n_covered = n_covered + step
        bounds = np.flatnonzero(
            np.concatenate(
                [[True], (mins[1:] != mins[:-1]) | (mask[1:] != mask[:-1]), [True]]
            )
        )
        starts = bounds[:-1][mask[bounds[:-1]]]
        ends = bounds[1:][mask[bounds[:-1]]]
        positions = (mins[starts] & LOW_32_BITS_MASK).astype(np.intp)
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(0, minimizer_bytes, WORD_BYTES):
            hashes = (
                hashes ^ hashes >> np.uint64(29) ^ words[positions + offset]
            ) * HASH_MULTIPLIER
        # Periodic text yields one run per period. Two are enough to detect the repeat; merge the rest into the second.
        keep_mask = np.ones(len(hashes), bool)
        keep_mask[2:] = (hashes[2:] != hashes[1:-1]) | (hashes[2:] != hashes[:-2])
        keep_idx = np.flatnonzero(keep_mask)
        yield starts[keep_idx] + batch_start, np.maximum.reduceat(
            ends, keep_idx
        ) + batch_start, hashes[keep_idx]
