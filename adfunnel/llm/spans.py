"""Column expressions for text spans that run in roughly linear time in the text length.

Offsets are 0-based code point positions, and ``end`` is exclusive.
"""

import codecs
import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

Combine = Callable[[Column, Column], Column]

# Appending to an array copies it, so prefix scans are computed in blocks of this size.
BLOCK_SIZE = 256
# The decoder strips one byte order mark, so prepend one to each slice to preserve any in the text.
UTF32_BOM = codecs.BOM_UTF32_BE


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if the body uses it in a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Combine = operator.add) -> Column:
    """Return an integer array's cumulative sum, or scan from 0 with any associative ``combine``."""

    def scan(items: Column, initial: Column) -> Column:
        return F.aggregate(
            items,
            F.array(initial),
            lambda acc, x: F.concat(acc, F.array(combine(F.element_at(acc, -1), x))),
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks, lambda x: F.aggregate(x, F.lit(0), lambda a, b: combine(a, b))
        )
        prefixes = F.slice(scan(totals, F.lit(0)), 1, F.size(blocks))
        return F.flatten(
            F.zip_with(
                blocks,
                prefixes,
                lambda x, prefix: F.slice(scan(x, prefix), 2, BLOCK_SIZE),
            )
        )

    def split_into_blocks(items: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(BLOCK_SIZE)
        )
        return F.transform(starts, lambda start: F.slice(items, start, BLOCK_SIZE))

    return let(let(values, split_into_blocks), scan_blocks)


def find_matches(text: Column, pattern: str) -> Column:
    """Return ``start``, ``end`` and ``value`` of each match in order. Matches must be non-empty."""

    def build_span(value: Column, end: Column) -> Column:
        start = end - F.length(value)
        return F.struct(start.alias("start"), end.alias("end"), value.alias("value"))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = prefix_scan(
            F.zip_with(gaps, matches, lambda gap, x: F.length(gap) + F.length(x))
        )
        return F.when(
            F.size(matches) > 0, F.zip_with(matches, ends, build_span)
        ).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def with_slicer(text: Column, body: Callable[[Combine], Column]) -> Column:
    """Return ``body(slicer)``, where ``slicer(start, end)`` takes a substring in O(end - start).

    A plain substring would rescan the UTF-8 bytes from the beginning on every call.
    """

    def slice_text(utf32: Column, start: Column, end: Column) -> Column:
        slice_bytes = F.substring(utf32, 4 * start + 1, 4 * (end - start))
        return F.decode(F.concat(F.lit(UTF32_BOM), slice_bytes), "UTF-32")

    return let(
        F.encode(text, "UTF-32"),
        lambda utf32: body(lambda a, b: slice_text(utf32, a, b)),
    )


def replace_spans(text: Column, spans: Column, replacer: Combine) -> Column:
    """Replace each span with ``replacer(span, length)``. ``start`` must be the first span field.

    Where spans overlap, the later span replaces only its non-overlapping remainder, and ``length``
    is the length of that remainder.
    """

    def rebuild_text(slicer: Combine, sorted_spans: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            start = F.greatest(span["start"], max_ends[i])
            segment = F.concat(
                slicer(max_ends[i], start), replacer(span, span["end"] - start)
            )
            return F.when(span["end"] > start, segment)

        tail = slicer(F.element_at(max_ends, -1), F.length(text))
        return F.concat(
            F.array_join(F.transform(sorted_spans, build_segment), ""), tail
        )

    def replace(sorted_spans: Column) -> Column:
        max_ends = F.concat(
            F.array(F.lit(0)), prefix_scan(sorted_spans["end"], F.greatest)
        )
        return let(
            max_ends,
            lambda ends: with_slicer(
                text, lambda slicer: rebuild_text(slicer, sorted_spans, ends)
            ),
        )

    return let(
        F.sort_array(spans), lambda x: F.when(F.size(x) > 0, replace(x)).otherwise(text)
    )
