"""Exact substring deduplication by suffix array (Lee et al., 2022). Keeps the first occurrence of each long repeat."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfusion.llm.arrays import let, merge_spans, slices_outside_spans
from riskfusion.llm.batches import STEP_SETTINGS, text_bytes
from riskfusion.llm.difference_cover import Sizes, find_repeated_windows
from riskfusion.llm.frames import row_key
from riskfusion.llm.repeat_sieve import (
    WORD_BYTES,
    find_candidate_windows,
    find_duplicate_segments,
)
from riskfusion.operators.lookup import Lookup
from riskfusion.session import overridden
from riskfusion.storage import Scratch, store

MIN_REPEAT_BYTES = 100
WINDOWS_PER_CHUNK = 1 << 16
SPAN_BYTES = 32


def remove_duplicate_substrings(
    docs: DataFrame, length: int = MIN_REPEAT_BYTES, sizes: Sizes = Sizes()
) -> DataFrame:
    """Add ``removed`` (maximal duplicate UTF-8 byte ranges) and ``kept_bytes`` (the remaining bytes) to every row.

    A byte is removed if it lies in a ``length``-byte substring that also occurs earlier, either in a document with a
    smaller id or in the same document. Occurrences may overlap, never cross documents, and are matched against the
    original input. A range may split a multibyte character. Rows with the same id and text count as one document and
    are not deduplicated against each other; different texts with the same id are ordered by hash. Null texts are
    treated as empty, long texts are sorted in overlapping chunks, empty input gives empty output, and existing columns
    with the output names are overwritten.

    Duplicate segments and provably unique windows are excluded from the sort. The remaining suffixes are sorted with
    the difference-cover algorithm, and repeats are found by comparing adjacent suffixes.
    """
    if length < WORD_BYTES:
        raise ValueError(f"length must be at least {WORD_BYTES}")
    spark = docs.sparkSession
    texts = docs.filter(F.octet_length("text") >= length).select(
        row_key().alias("doc"), text_bytes().alias("data")
    )
    with overridden(spark, STEP_SETTINGS), Scratch(spark) as scratch:
        dup_segments = scratch.store(
            _merge_spans_by_document(
                find_duplicate_segments(texts, length), F.col("doc")
            )
        )
        chunks = scratch.store(
            _extract_candidate_chunks(texts, dup_segments, length, scratch)
        )
        chunk_offset = F.col("owner.origin")
        repeated_windows = find_repeated_windows(chunks, length, scratch, sizes).select(
            "owner.doc", chunk_offset + F.col("start"), chunk_offset + F.col("end")
        )
        windows = dup_segments.select("key", F.inline("value")).union(repeated_windows)
        removed = store(
            _merge_spans_by_document(
                windows.withColumn("end", F.col("end") + length - 1), F.col("key")
            )
        )

    def remove_spans(data: Column) -> Column:
        return F.array_join(
            slices_outside_spans(data, F.col("removed")).cast("array<string>"), ""
        ).cast("binary")

    joined = _join_spans(docs, row_key(), removed, "removed").withColumn(
        "removed", F.coalesce("removed", F.array())
    )
    return joined.withColumn("kept_bytes", let(text_bytes(), remove_spans))


def _extract_candidate_chunks(
    texts: DataFrame, dup_segments: DataFrame, length: int, scratch: Scratch
) -> DataFrame:
    """Return ``data`` chunks covering the candidate windows. ``owner`` holds the ``doc`` and offset (``origin``)."""
    doc_hash = F.xxhash64("doc")
    with_skipped = _join_spans(texts, F.col("doc"), dup_segments, "skipped")
    candidates = find_candidate_windows(
        with_skipped.select(doc_hash.alias("tag"), "data", "skipped"), length
    )
    spans = scratch.store(
        _merge_spans_by_document(candidates, F.col("tag"), gap=length - 1)
    )

    def split_span(data: Column, span: Column) -> Column:
        def build_chunk(offset: Column) -> Column:
            n_windows = F.least(span["end"] - offset, F.lit(WINDOWS_PER_CHUNK))
            owner = F.struct("doc", offset.alias("origin"))
            return F.struct(
                owner.alias("owner"),
                F.substring(data, offset + 1, n_windows + length - 1).alias("data"),
            )

        return F.transform(
            F.sequence(span["start"], span["end"] - 1, F.lit(WINDOWS_PER_CHUNK)),
            build_chunk,
        )

    chunks = let(
        F.col("data"),
        lambda data: F.flatten(
            F.transform("stretches", lambda span: split_span(data, span))
        ),
    )
    return (
        _join_spans(texts, doc_hash, spans, "stretches")
        .select(F.inline(chunks))
        .dropDuplicates(["owner"])
    )


def _merge_spans_by_document(
    spans: DataFrame, doc_key: Column, gap: int = 0
) -> DataFrame:
    """Collect and merge each document's spans. The span count is bounded by the document's length in bytes."""
    grouped = spans.groupBy(doc_key.alias("key")).agg(
        F.collect_set(F.struct("start", "end")).alias("value")
    )
    return grouped.withColumn("value", merge_spans(F.col("value"), gap))


def _join_spans(
    df: DataFrame, doc_key: Column, spans: DataFrame, output_col: str
) -> DataFrame:
    return Lookup(spans, SPAN_BYTES * F.size("value")).attach(
        df, doc_key, output_col, spread_by=None
    )
