"""Row-level basics: copies, equality filters, key lookups and counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame, key: Sequence[str] | str) -> DataFrame:
    """Collapse exact repeated rows to one.

    The rows are hash-partitioned on ``key`` first.  Copies share their key, so that one
    exchange both removes copies and leaves the rows partitioned for any later aggregation or
    join on ``key``.  Distinct rows that share a key are all kept, so key checks still see them.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.repartition(*keys).dropDuplicates()


def drop_copies(df: DataFrame, key: Sequence[str] | str) -> DataFrame:
    """Remove redelivered copies: keep one row per ``key``.

    Only for sources whose rows sharing a key are exact copies.  Unlike ``distinct_rows`` this
    lets Spark read just the columns a query needs and drop copies map-side before the
    exchange.  Checks that must see two different rows under one key use ``distinct_rows``.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)


def filter_eq(df: DataFrame, column: str, value) -> DataFrame:
    """``WHERE column = value``; a null value matches nothing.  Pushed into the Parquet scan."""
    return df.where(F.col(column) == F.lit(value))


def keyed_lookup(df: DataFrame, table: DataFrame, left_on: str, right_on: str,
                 cols: Mapping[str, str] | Sequence[str]) -> DataFrame:
    """Attach attributes of the ``table`` row whose ``right_on`` equals ``df[left_on]``.

    A left join: a null or unknown id yields nulls and never drops or multiplies a row,
    provided ``right_on`` is unique in ``table``.  ``cols`` maps output names to columns of
    ``table``.  Spark picks a broadcast join when the lookup side is small and a sort-merge
    join otherwise; a hot or null id on the left is split by adaptive skew handling.
    """
    mapping = dict(cols) if isinstance(cols, Mapping) else {c: c for c in cols}
    right = table.select(F.col(right_on).alias("__lookup_key"),
                         *[F.col(src).alias(out) for out, src in mapping.items()])
    joined = df.join(right, F.col(left_on) == F.col("__lookup_key"), "left")
    return joined.drop("__lookup_key")


def count_where(df: DataFrame, pred: Column | None = None, name: str = "count") -> DataFrame:
    """``SELECT count(*) ... WHERE pred``: always exactly one row, 0 when nothing matches."""
    rows = df if pred is None else df.where(pred)
    return rows.agg(F.count(F.lit(1)).alias(name))
