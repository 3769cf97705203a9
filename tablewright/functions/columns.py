"""Scalar column expressions shared by the jobs.

All of them compile to Catalyst expressions, so they stay inside whole-stage code generation
and are pushed or pruned like any built-in function.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Price band limits: below LOW is Budget, LOW to HIGH inclusive is Standard, else Premium.
PRICE_BAND_LOW = 300
PRICE_BAND_HIGH = 800


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration(start: Column | str, end: Column | str) -> Column:
    """``end - start`` as a signed ``interval day to second`` wall-clock difference.

    No time-zone correction is applied; the result may exceed a day or be negative, and is
    null when either end is null.
    """
    return _col(end) - _col(start)


def price_category(price: Column | str, low=PRICE_BAND_LOW, high=PRICE_BAND_HIGH) -> Column:
    """``Budget`` below ``low``, ``Standard`` from ``low`` to ``high`` inclusive, else ``Premium``.

    A null price fails both tests and is therefore ``Premium``.
    """
    p = _col(price)
    return (F.when(p < F.lit(low), F.lit("Budget"))
             .when(p.between(F.lit(low), F.lit(high)), F.lit("Standard"))
             .otherwise(F.lit("Premium")))


def trimmed_length(c: Column | str) -> Column:
    """Number of characters (code points) once trailing blanks are removed."""
    return F.char_length(F.rtrim(_col(c)))


def exceeds_length(c: Column | str, n: int) -> Column:
    """True when the value has more than ``n`` characters after trailing blanks are removed."""
    return trimmed_length(c) > F.lit(n)


def cut_blank_excess(c: Column | str, n: int) -> Column:
    """Cut a value longer than ``n`` to ``n`` characters when everything beyond is blank.

    A value that is too long with any non-blank character beyond ``n`` is returned unchanged,
    so that validation can report it.
    """
    v = _col(c)
    return F.when((F.char_length(v) > F.lit(n)) & ~exceeds_length(v, n),
                  F.substring(v, 1, n)).otherwise(v)


def pad_code(c: Column | str, n: int) -> Column:
    """Pad a fixed-length ``char(n)`` code shorter than ``n`` with blanks."""
    v = _col(c)
    return F.when(F.char_length(v) < F.lit(n), F.rpad(v, n, " ")).otherwise(v)


def distinct_from(a: Column | str, b: Column | str) -> Column:
    """``a IS DISTINCT FROM b``: null-safe inequality, never null itself."""
    return ~_col(a).eqNullSafe(_col(b))


def money(c: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """Cast to ``decimal(precision, scale)``, rounding half away from zero; overflow raises."""
    return _col(c).cast(f"decimal({precision},{scale})")


def as_text(c: Column | str) -> Column:
    """A value as text: integers in plain digits, decimals with their declared scale."""
    return _col(c).cast("string")


def loose_text(c: Column | str) -> Column:
    """Text with case and surrounding blanks ignored: lower-cased and trimmed."""
    return F.lower(F.trim(_col(c)))


def percent_change(old: Column | str, new: Column | str, scale: int = 2) -> Column:
    """``(new - old) / old * 100`` rounded half away from zero; null if ``old`` is null or zero.

    Exact decimal arithmetic throughout, so the rounding sees the exact ratio.
    """
    o, n = _col(old), _col(new)
    moved = (n - o) * F.lit(Decimal(100))
    return F.when(o != F.lit(0), F.round(moved / o, scale)).cast(f"decimal(18,{scale})")


def rule_list(rules: dict[str, Column]) -> Column:
    """Names of the broken rules of one row, as an array in the given order.

    ``rules`` maps a rule name to a predicate that is true when the rule is broken.  A null
    predicate does not break the rule: a check fails only when it is false.
    """
    return F.array_compact(F.array(*[F.when(pred, F.lit(name)) for name, pred in rules.items()]))


def utc_instant(wall_clock: str) -> Column:
    """The instant at which UTC clocks show a ``timestamp_ntz``, whatever the session time zone."""
    since = F.col(wall_clock) - F.lit("1970-01-01").cast("timestamp_ntz")
    parts = (("DAY", 86400), ("HOUR", 3600), ("MINUTE", 60), ("SECOND", 1))
    return F.timestamp_seconds(sum((F.extract(F.lit(part), since) * seconds
                                    for part, seconds in parts), F.lit(0)))


def utc_wall_clock(instant: str) -> Column:
    """What UTC clocks show at an instant in whole seconds, whatever the session time zone."""
    since = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.unix_seconds(F.col(instant)).cast(
        "decimal(18,6)"))
    return F.lit("1970-01-01").cast("timestamp_ntz") + since
