"""Column expressions for text spans. They use only built-in functions and take near-linear time in the text length.

A span has a zero-based ``start`` and an exclusive ``end``, both measured in code points.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_prepend,
    concat,
    decode,
    element_at,
    encode,
    floor,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it repeatedly or in a loop."""
    return transform(F.array(value), lambda bound_value: body(bound_value))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Return the inclusive prefix scan of an array under an associative ``combine`` (by default, the cumulative sum).

    The stride doubles on each pass (Hillis-Steele scan). Appending elements one at a time would take quadratic time.
    """

    def apply_stride(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda value, i: when(i < stride, value).otherwise(
                combine(get(acc, i - stride), value)
            ),
        )

    def get_strides(array: Column) -> Column:
        exponents = sequence(lit(0), floor(log2(greatest(size(array), lit(1)))))
        return transform(exponents, lambda exponent: F.pow(2, exponent).cast("int"))

    return let(values, lambda array: aggregate(get_strides(array), array, apply_stride))


def match_spans(text: Column, pattern: str) -> Column:
    """Return the span and ``value`` of each leftmost non-overlapping match. Matches must never be empty."""

    def build_span(value: Column, end: Column) -> Column:
        return struct(
            (end - length(value)).alias("start"), end.alias("end"), value.alias("value")
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = prefix_scan(
            zip_with(gaps, matches, lambda gap, value: length(gap) + length(value))
        )
        return when(size(matches) > 0, zip_with(matches, ends, build_span)).otherwise(
            F.array()
        )

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def with_slicer(
    text: Column, body: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Return ``body(slice_text)``, where ``slice_text(start, end)`` slices ``text``, clamped to its bounds.

    ``substring`` rescans UTF-8 from the start on every call, whereas a UTF-32 slice is linear in its own length.
    """

    def slice_utf32(encoded: Column, start: Column, end: Column) -> Column:
        start = greatest(start, lit(0))
        span_bytes = substring(encoded, start * 4 + 1, (end - start) * 4)
        return decode(concat(lit(_UTF32_BYTE_ORDER_MARK), span_bytes), "UTF-32")

    return let(
        encode(text, "UTF-32"),
        lambda encoded: body(lambda start, end: slice_utf32(encoded, start, end)),
    )


def running_max_end(spans: Column) -> Column:
    """Return the maximum ``end`` of the first i spans, for i from 0 to the span count. Spans are sorted by start."""
    return prefix_scan(array_prepend(spans["end"], 0), greatest)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span of ``text`` with its ``replacement``. Spans must be sorted by start and may overlap."""

    def rebuild_text(
        slice_text: Callable[[Column, Column], Column], max_ends: Column
    ) -> Column:
        parts = transform(
            spans,
            lambda span, i: concat(
                slice_text(get(max_ends, i), span["start"]), span["replacement"]
            ),
        )
        return concat(
            array_join(parts, ""), slice_text(element_at(max_ends, -1), length(text))
        )

    replaced = with_slicer(
        text,
        lambda slice_text: let(
            running_max_end(spans), lambda max_ends: rebuild_text(slice_text, max_ends)
        ),
    )
    return when(size(spans) > 0, replaced).otherwise(text)
