"""Helpers shared by the jobs in ``tablewright.plans``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.catalog import RAW_KEYS
from tablewright.operators.rows import distinct_rows, drop_copies
from tablewright.sources.tables import read_table
from tablewright.spec import WriteContext


class Tables:
    """Lazy readers for the tables in one data folder.

    ``t.raw("bookings")`` is the table as stored.  ``t.distinct("bookings")`` drops
    redelivered copies by key (the source promises that rows sharing a key are copies), which
    keeps column pruning; ``t.distinct_rows("bookings")`` collapses exact repeated rows only,
    for checks that must see two different rows under one key.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def distinct(self, name: str) -> DataFrame:
        return drop_copies(self.raw(name), RAW_KEYS[name])

    def distinct_rows(self, name: str) -> DataFrame:
        return distinct_rows(self.raw(name), RAW_KEYS[name])


def write_context(now: dt.datetime | None = None, user: str = "tablewright",
                  last_ids: dict[str, int] | None = None) -> WriteContext:
    """A context whose clock is ``now`` (an instant) or the current time, taken once."""
    moment = now or dt.datetime.now(dt.timezone.utc)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    return WriteContext(now=moment, user=user, last_ids=dict(last_ids or {}))


def max_value(df: DataFrame, column: str, default: int = 0) -> int:
    """The largest value of an integer column, as one scalar."""
    value = df.agg(F.max(column).alias("m")).first()["m"]
    return default if value is None else int(value)


def min_value(df: DataFrame, column: str):
    return df.agg(F.min(column).alias("m")).first()["m"]
