"""Find, format and redact text spans within each row, using only Spark built-in functions.

A span has a ``kind``, a ``start`` and an exclusive ``end``. Offsets are zero-based and counted in code points.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Iterable
from functools import partial, reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark otherwise re-evaluates it at every use inside a lambda."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def array_sum(numbers: Column) -> Column:
    """Return the sum of an array as a double."""
    return F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + x)


def cumulative_sums(numbers: Column) -> Column:
    """Return the cumulative sums of a non-empty integer array.

    Appending to an array copies it, so the sums are built in blocks of about sqrt(n) elements.
    """

    def scan(items: Column, initial: Column) -> Column:
        return F.aggregate(
            items,
            F.array(initial),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )

    def split_into_blocks(items: Column) -> Column:
        block_size = F.ceil(F.sqrt(F.size(items))).cast("int")
        return F.transform(
            F.sequence(F.lit(1), F.size(items), block_size),
            lambda start: F.slice(items, start, block_size),
        )

    def scan_blocks(blocks: Column) -> Column:
        offsets = F.slice(
            scan(
                F.transform(blocks, lambda block: array_sum(block).cast("int")),
                F.lit(0),
            ),
            1,
            F.size(blocks),
        )
        return F.flatten(
            F.zip_with(
                blocks,
                offsets,
                lambda block, offset: F.slice(scan(block, offset), 2, F.size(block)),
            )
        )

    return let(let(numbers, split_into_blocks), scan_blocks)


def char_class(characters: str) -> str:
    """Build a regex character class without ranges. Java uses a table for listed characters but tests ranges one by one."""
    return f"[{re.escape(characters)}]"


def if_contains_any(text: Column, substrings: Iterable[str], spans: Column) -> Column:
    """Return ``spans`` if the text contains any substring, else no spans. This pre-check is far cheaper than a regex."""
    return F.when(
        reduce(operator.or_, map(text.contains, substrings)), spans
    ).otherwise(F.array())


def find_matches(text: Column, pattern: str) -> Column:
    """Return ``start``, ``end`` and ``value`` of the leftmost non-overlapping matches, which must never be empty."""

    def build_match(value: Column, end: Column) -> Column:
        return F.struct(
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            value.alias("value"),
        )

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        ends = cumulative_sums(
            F.zip_with(gaps, values, lambda gap, value: F.length(gap) + F.length(value))
        )
        return F.when(
            F.size(values) > 0, F.zip_with(values, ends, build_match)
        ).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def find_spans(
    text: Column,
    kind: str,
    pattern: str,
    predicate: Callable[[Column], Column] | None = None,
) -> Column:
    """Return the spans of matches whose text satisfies the optional ``predicate``. A null text has no spans."""
    matches = find_matches(text, pattern)
    if predicate:
        matches = F.filter(matches, lambda match: predicate(match["value"]))
    return F.transform(
        matches, lambda match: span(F.lit(kind), match["start"], match["end"])
    )


def span(kind: Column, start: Column, end: Column) -> Column:
    """Build a span struct."""
    return F.struct(kind.alias("kind"), start.alias("start"), end.alias("end"))


def sort_by(spans: Column, key: Callable[[Column], Column]) -> Column:
    """Sort the spans by ``key`` and remove duplicates."""
    keyed_spans = F.sort_array(
        F.transform(spans, lambda s: F.struct(key(s).alias("key"), s.alias("span")))
    )
    return let(
        keyed_spans["span"],
        lambda sorted_spans: F.filter(
            sorted_spans, lambda s, i: ~s.eqNullSafe(F.get(sorted_spans, i - 1))
        ),
    )


def count_by_kind(spans: Column, kind: str) -> Column:
    """Count the spans of the given kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def format_spans(spans: Column) -> Column:
    """Format the spans as comma-separated ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
        ",",
    )


def with_excerpts(
    text: Column, body: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Return ``body(excerpt)``, where ``excerpt(start, end)`` slices the text at a cost independent of ``start``.

    Seeking to a position in UTF-8 takes a linear scan, so the text is temporarily encoded as fixed-width UTF-32.
    """

    def excerpt(utf32_bytes: Column, start: Column, end: Column) -> Column:
        # The decoder strips a leading byte-order mark, so prepend one to preserve any that belongs to the text.
        bytes_with_bom = F.concat(
            F.lit(_BYTE_ORDER_MARK),
            F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start)),
        )
        return F.decode(bytes_with_bom, "UTF-32")

    return let(
        F.encode(F.make_valid_utf8(text), "UTF-32"),
        lambda utf32_bytes: body(partial(excerpt, utf32_bytes)),
    )


def redact(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace each group of overlapping spans with a single ``placeholder``. Text without spans is unchanged."""

    def build_interval(start: Column, end: Column) -> Column:
        return F.struct(start.alias("start"), end.alias("end"))

    def replace_spans(matches: Column) -> Column:
        # With starts and ends sorted independently, no span covers the gap between the n-th end and the next start.
        gap_starts = F.array_prepend(F.sort_array(matches["end"]), 0)
        gap_ends = F.array_append(F.sort_array(matches["start"]), F.length(text))
        gaps = F.filter(
            F.zip_with(gap_starts, gap_ends, build_interval),
            lambda gap: gap["start"] <= gap["end"],
        )
        unredacted_parts = with_excerpts(
            text,
            lambda excerpt: F.transform(
                gaps, lambda gap: excerpt(gap["start"], gap["end"])
            ),
        )
        return F.when(
            F.size(matches) > 0, F.array_join(unredacted_parts, placeholder)
        ).otherwise(text)

    return let(spans, replace_spans)
