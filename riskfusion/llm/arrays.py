"""Array expressions that run in near-linear time, so very long texts need no special handling."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise re-evaluate it per array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan with ``combine`` in O(log n) passes."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda value, i: F.when(i < stride, value).otherwise(
                combine(acc[i - stride], value)
            ),
        )

    return let(
        values,
        lambda items: F.aggregate(_powers_of_two(F.size(items)), items, scan_step),
    )


def sorted_contains(sorted_array: Column, value: Column) -> Column:
    """Check whether a non-empty, ascending array contains ``value``, using binary search."""

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, index + step) <= value, index + step
        ).otherwise(index)

    return (
        F.get(
            sorted_array,
            F.aggregate(
                F.reverse(_powers_of_two(F.size(sorted_array))), F.lit(0), advance
            ),
        )
        == value
    )


def span(start: Column, end: Column) -> Column:
    """Build a struct for the half-open interval ``[start, end)``."""
    return F.struct(start.alias("start"), end.alias("end"))


def merge_spans(spans: Column, max_gap: int = 0) -> Column:
    """Merge spans that overlap or are at most ``max_gap`` apart, and return them sorted by start."""

    def merge(starts: Column, max_ends: Column) -> Column:
        merged_starts = F.filter(
            starts,
            lambda start, i: (i == 0) | (start > F.get(max_ends, i - 1) + max_gap),
        )
        merged_ends = F.filter(
            max_ends,
            lambda end, i: F.coalesce(
                F.get(starts, i + 1) > end + max_gap, F.lit(True)
            ),
        )
        return F.zip_with(merged_starts, merged_ends, span)

    def get_bounds(sorted_spans: Column) -> Column:
        return F.struct(
            sorted_spans["start"].alias("starts"),
            prefix_scan(sorted_spans["end"], F.greatest).alias("reached"),
        )

    sorted_spans = F.sort_array(
        F.transform(spans, lambda x: span(x["start"], x["end"]))
    )
    return let(
        let(sorted_spans, get_bounds),
        lambda bounds: merge(bounds["starts"], bounds["reached"]),
    )


def total_span_length(merged_spans: Column) -> Column:
    """Return the total length of non-overlapping spans."""
    return F.aggregate(
        merged_spans, F.lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
    )


def slices_outside_spans(data: Column, merged_spans: Column, unit: int = 1) -> Column:
    """Return the slices of binary ``data`` outside the sorted spans. Span offsets are in units of ``unit`` bytes."""
    starts = F.array_prepend(merged_spans["end"], 0)
    ends = F.array_append(merged_spans["start"], (F.length(data) / unit).cast("int"))
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(data, start * unit + 1, (end - start) * unit),
    )


def _powers_of_two(limit: Column) -> Column:
    """Return the powers of two from 1 up to ``limit``, inclusive."""
    exponents = F.sequence(F.lit(0), F.length(F.bin(limit)) - 1)
    return F.transform(
        exponents, lambda exponent: F.call_function("shiftleft", F.lit(1), exponent)
    )
