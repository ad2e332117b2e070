"""Finding and replacing spans of text with built-in functions.

A span is a struct with ``start`` and ``end``, in code points from 0, the end exclusive. The time
taken is close to linear in the number of spans, so a long list of addresses is no special case.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_sort,
    concat,
    decode,
    encode,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often ``body`` uses it."""
    return transform(array(value), body)[0]


def located(text: Column, pattern: str) -> Column:
    """The leftmost, non-overlapping matches of ``pattern``: spans with the matched ``value``."""

    def with_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        steps = zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        return zip_with(
            values,
            _prefix_scan(steps, lambda left, right: left + right),
            lambda value, end: struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return bind_once(regexp_extract_all(text, lit(pattern), 0), with_offsets)


def sort_spans(spans: Column) -> Column:
    """The spans by start, and of those that start together the longest first."""
    return array_sort(
        spans,
        lambda a, b: when(a["start"] == b["start"], b["end"] - a["end"]).otherwise(
            a["start"] - b["start"]
        ),
    )


def between(text: Column, spans: Column) -> Column:
    """The text before each of the ordered ``spans``, and after the last.

    The text before a span that begins inside an earlier one is null.
    """
    starts = array_prepend(_prefix_scan(spans["end"], greatest), 0)
    ends = array_append(spans["start"], length(text))

    def cut(wide: Column, start: Column, end: Column) -> Column:
        piece = substring(wide, 4 * start + 1, 4 * (end - start))
        # Without a mark of its own, a piece that begins with U+FEFF would lose that character.
        marked = concat(lit(_UTF32_BYTE_ORDER_MARK), piece)
        return when(start <= end, decode(marked, "UTF-32"))

    # In UTF-8, each cut would have to count characters from the beginning of the text.
    return bind_once(
        encode(text, "UTF-32"),
        lambda wide: zip_with(starts, ends, lambda start, end: cut(wide, start, end)),
    )


def replace_spans(text: Column, spans: Column) -> Column:
    """``text`` with each span's ``replacement``. Of overlapping spans, the first stands for all."""

    def rewrite(ordered: Column) -> Column:
        # A null gap makes its piece null, and null pieces are not joined.
        pieces = zip_with(
            between(text, ordered),
            array_append(ordered["replacement"], ""),
            lambda gap, replacement: concat(gap, replacement),
        )
        return array_join(pieces, "")

    return bind_once(sort_spans(spans), rewrite)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each integer combined with all before it, by doubling the reach (Hillis and Steele)."""

    def widen(partial: Column, reach: Column) -> Column:
        return transform(
            partial,
            lambda value, at: when(at < reach, value).otherwise(
                combine(get(partial, at - reach), value)
            ),
        )

    powers = lit([1 << exponent for exponent in range(31)])
    return bind_once(
        values,
        lambda bound: aggregate(
            F.filter(powers, lambda n: n < size(bound)), bound, widen
        ),
    )
