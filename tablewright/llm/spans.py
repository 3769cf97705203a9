"""Where regular expressions match in a text, with built-in functions only."""

from __future__ import annotations

from functools import reduce
from string import ascii_letters, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Letters and digits one by one, which regular expressions look up faster than ranges.
ALPHANUMERIC = digits + ascii_letters

SPANS = "array<struct<start:int,end:int,value:string>>"


def contains_any(text: Column, words: list[str]) -> Column:
    """Whether a text has one of ``words``; much faster than a pattern of alternatives."""
    return reduce(lambda a, b: a | b, (F.contains(text, F.lit(word)) for word in words))


def find_spans(text: Column, pattern: Column | str, group: int = 0) -> Column:
    """Matches of ``pattern`` from left to right, none overlapping, with code point positions.

    ``value`` is what ``group`` of the pattern matched.  Every match is taken together with the gap
    before it, so positions are running sums of lengths.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    whole = F.concat(F.lit(r"(?s)\G(.*?)("), pattern, F.lit(")"))
    parts = F.arrays_zip(*(F.regexp_extract_all(text, whole, F.lit(number)).alias(name)
                           for name, number in (("upto", 0), ("gap", 1), ("value", group + 2))))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def add(state: Column, part: Column) -> Column:
        end = state.at + F.length(part.upto)
        span = F.struct((state.at + F.length(part.gap)).alias("start"), end.alias("end"),
                        part.value.alias("value"))
        return F.struct(end.alias("at"), F.concat(state.spans, F.array(span)).alias("spans"))

    return F.aggregate(parts, start, add, lambda state: state.spans)
