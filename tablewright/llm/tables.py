"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.session import new_location


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and return a scan of what was written.

    This cuts the lineage without relying on any executor staying alive, and gives Spark the real
    size of the table, so that it can broadcast small ones and split crowded keys of large ones.
    """
    path = new_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_key(column: Column | str) -> Column:
    """A string that differs for different values and is never null, to join and group on."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.concat(F.lit("="), column.cast("string")), F.lit("null"))


def unused_name(rows: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``rows`` has it."""
    taken = {column.lower() for column in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name


def some_rows(rows: DataFrame, key: str, most: int, count: int) -> DataFrame:
    """``most`` of the about ``count`` rows of a table, drawn by a hash of ``key``.

    They are the same whatever the table's layout.  A bound on the hash leaves hardly more than
    ``most`` rows, so the task that sorts them never sees many, however large the table is.
    """
    place = F.xxhash64(key)
    enough = (most + 10 * most ** 0.5 + 10) / max(count, 1)
    if enough < 1:
        rows = rows.filter(place < int(enough * 2 ** 64) - 2 ** 63)
    return rows.orderBy(place).limit(most)


def few_rows(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that a task holds what it makes of a few texts only."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)
