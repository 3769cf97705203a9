"""Checks that run one declared rule over every table that declares it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.catalog import RAW_KEYS, REDELIVERED, SPECS
from tablewright.functions.columns import as_text, exceeds_length, trimmed_length
from tablewright.operators.constraints import check_not_null, check_primary_key
from tablewright.plans.common import Tables

#: Tables whose first column is their key, in report order.
KEYED_TABLES = ("airlines", "airports", "flights", "passengers", "bookings", "booking_requests",
                "products", "product_changes", "users", "posts", "comments")

#: Tables with declared required columns beyond their key.
REQUIRED_TABLES = ("airlines", "flights", "products", "users", "posts", "comments")

#: Tables with declared string lengths.
LENGTH_TABLES = ("airlines", "airports", "flights", "passengers", "bookings", "booking_requests",
                 "users", "posts")


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def _once(name: str, found: DataFrame) -> DataFrame:
    """Findings of a table whose source redelivers copies, each reported once.

    Copies are removed from the (small) findings rather than from the table, so the table
    itself is scanned once and never shuffled.
    """
    return found.dropDuplicates() if name in REDELIVERED else found


def check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    """Null or repeated key values in every raw table; copies count as repeats."""
    t = Tables(spark, root)
    parts = []
    for name in KEYED_TABLES:
        key = RAW_KEYS[name]
        bad = check_primary_key(t.raw(name).select(key), key)
        parts.append(bad.select(F.lit(name).alias("table_name"), as_text(key).alias("key_value"),
                                F.col("rows").cast("bigint").alias("rows")))
    return _union(parts)


def check_required_columns(spark: SparkSession, root: str) -> DataFrame:
    """Nulls in every required column, one row per distinct row and column."""
    t = Tables(spark, root)
    parts = []
    for name in REQUIRED_TABLES:
        spec = SPECS[name]
        key = spec.primary_key[0]
        required = [c.name for c in spec.columns if c.required and c.name != key]
        found = check_not_null(t.raw(name), required, key)
        parts.append(_once(name, found.select(F.lit(name).alias("table_name"), "column_name",
                                              F.col(key).cast("bigint").alias("row_id"))))
    return _union(parts)


def check_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Strings longer than their declared length in every table, with their length.

    Each table is scanned once for all of its length rules.
    """
    t = Tables(spark, root)
    parts = []
    for name in LENGTH_TABLES:
        spec = SPECS[name]
        key = spec.primary_key[0]
        found = F.array_compact(F.array(*[
            F.when(exceeds_length(c.name, c.length),
                   F.struct(F.lit(c.name).alias("column_name"), trimmed_length(c.name).cast("int").alias("chars")))
            for c in spec.columns if c.length is not None]))
        rows = t.raw(name).select(as_text(key).alias("row_key"), F.explode(found).alias("v"))
        parts.append(_once(name, rows.select(F.lit(name).alias("table_name"), "v.column_name", "row_key", "v.chars")))
    return _union(parts)
