"""Column expressions for arrays of zero-based, half-open ``(start, end)`` spans."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    concat,
    flatten,
    get,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    transform,
    zip_with,
)

from panelcast.functions.arrays import last, let, record

_SCAN_BLOCK_SIZE = 128


def span(start: Column, end: Column) -> Column:
    """Build a ``(start, end)`` span struct."""
    return record({"start": start, "end": end})


def total_length(spans: Column) -> Column:
    """Sum the lengths of the spans."""
    zero = lit(0).cast("long")
    return aggregate(spans, zero, lambda acc, s: acc + s["end"] - s["start"])


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of non-negative integers with ``combine``, starting from 0.

    Appending to an array copies it, so long arrays are processed in blocks.
    """

    def scan_from_zero(items: Column) -> Column:
        return aggregate(
            items,
            array(lit(0)).cast("array<int>"),
            lambda acc, x: array_append(acc, combine(last(acc), x)),
        )

    def scan_blocks(items: Column) -> Column:
        starts = sequence(lit(1), size(items) + 1, lit(_SCAN_BLOCK_SIZE))
        return transform(
            starts,
            lambda start: scan_from_zero(F.slice(items, start, _SCAN_BLOCK_SIZE)),
        )

    def merge_blocks(blocks: Column) -> Column:
        def apply_carry(block: Column, carry: Column) -> Column:
            return transform(
                F.slice(block, 2, _SCAN_BLOCK_SIZE), lambda x: combine(carry, x)
            )

        carries = F.slice(scan_from_zero(transform(blocks, last)), 1, size(blocks))
        return flatten(zip_with(blocks, carries, apply_carry))

    return let(let(values, scan_blocks), merge_blocks)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans into sorted, disjoint spans."""

    def merge_sorted(sorted_spans: Column, max_ends: Column) -> Column:
        first_spans = F.filter(
            sorted_spans, lambda s, i: _true_if_null(s["start"] > get(max_ends, i - 1))
        )
        merged_ends = F.filter(
            max_ends,
            lambda end, i: _true_if_null(get(sorted_spans, i + 1)["start"] > end),
        )
        return zip_with(first_spans, merged_ends, lambda s, end: span(s["start"], end))

    return with_running_max_end(sort_array(spans), merge_sorted)


def with_running_max_end(
    sorted_spans: Column, body: Callable[[Column, Column], Column]
) -> Column:
    """Evaluate ``body(sorted_spans, max_ends)``, where ``max_ends`` is the running maximum end."""

    def apply_body(spans: Column) -> Column:
        return let(
            prefix_scan(spans["end"], greatest), lambda max_ends: body(spans, max_ends)
        )

    return let(sorted_spans, apply_body)


def gaps(merged_spans: Column, length: Column) -> Column:
    """Return the possibly empty gaps before, between and after sorted, disjoint spans."""
    starts = concat(array(lit(0)), merged_spans["end"])
    return zip_with(starts, concat(merged_spans["start"], array(length)), span)


def _true_if_null(condition: Column) -> Column:
    return coalesce(condition, lit(True))
