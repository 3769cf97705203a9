"""Giving raw data its declared shape."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import cut_blank_excess, pad_code
from tablewright.spec import TableSpec


def conform_schema(df: DataFrame, spec: TableSpec, fit_lengths: bool = True,
                   keep: Sequence[str] = ()) -> DataFrame:
    """Declared column names, order and types for ``df``.

    Casts follow ANSI rules, so a value that cannot be cast fails the job instead of turning
    into null.  With ``fit_lengths`` a string longer than its declared length whose excess is
    all blanks is cut to the length, and a fixed-length code shorter than its length is
    padded; a value too long with any non-blank excess is kept for validation to report.
    A declared column that ``df`` lacks is an error.  Nothing else changes: no case folding, leading blanks and nulls stay.  ``keep`` names
    extra columns passed through after the declared ones.
    """
    missing = [c.name for c in spec.columns if c.name not in df.columns]
    if missing:
        raise ValueError(f"{spec.name}: no column {', '.join(missing)}")
    cols = []
    for c in spec.columns:
        v = F.col(c.name).cast(c.spark_type)
        if fit_lengths and c.length is not None:
            v = cut_blank_excess(v, c.length)
            if c.fixed:
                v = pad_code(v, c.length)
        cols.append(v.alias(c.name))
    return df.select(*cols, *keep)
