"""Spark expressions for regex matching with offsets and for redaction. Offsets are in code points."""

import operator

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskfusion.llm.arrays import let, merge_spans, slices_outside_spans, prefix_scan

CONTEXT_CHARS = 40
UTF32_MARK = b"\x00\x00\xfe\xff"


def matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern``, which must not match the empty string.

    Each match has ``start``, ``end``, ``value``, and the context ``before`` and ``after`` it, which stops at the
    adjacent match. Offsets are cumulative sums of match and gap lengths, so the text is not rescanned for each match.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        def to_match_struct(end: Column, i: Column) -> Column:
            return F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.right(gaps[i], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            )

        offset_deltas = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(prefix_scan(offset_deltas, operator.add), to_match_struct)

    def build_matches_or_empty(values: Column) -> Column:
        match_structs = let(
            F.split(text, pattern), lambda gaps: build_matches(values, gaps)
        )
        return F.when(F.size(values) > 0, match_structs).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), build_matches_or_empty)


def redact(text: Column, spans: Column, mask: str = "[REDACTED]") -> Column:
    """Replace each contiguous range of ``text`` covered by ``spans`` with ``mask``. Spans may overlap or be unsorted."""

    def mask_spans(encoded: Column) -> Column:
        parts = let(
            merge_spans(spans),
            lambda merged: slices_outside_spans(encoded, merged, unit=4),
        )
        decoded = F.transform(
            parts, lambda part: F.decode(F.concat(F.lit(UTF32_MARK), part), "UTF-32")
        )
        return F.array_join(decoded, mask)

    # A fixed-width encoding allows slicing by offset without scanning from the start of the text.
    return F.when(
        F.size(spans) > 0, let(F.encode(F.make_valid_utf8(text), "UTF-32"), mask_spans)
    ).otherwise(text)
