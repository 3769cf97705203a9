"""Tables of which a write replaces only the parts it touches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.sources.datasets import commit, new_version, read_commits


class PartedTable:
    """A table at ``target`` whose rows are dealt to ``parts`` parts by a hash of ``key``.

    It begins as ``start``.  Each part is replaced on its own, and those that one write replaces
    become current together.  The number of parts must stay the same.  One writer at a time.
    """

    def __init__(self, start: DataFrame, target: str, name: str, key: str, parts: int = 64):
        self.start, self.target, self.name = start, target.rstrip("/"), name
        self.key, self.parts = key, parts

    def _part(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.parts)).cast("int")

    def read(self, spark: SparkSession, chosen: list[int] | None = None) -> DataFrame:
        """The current rows, or those of the ``chosen`` parts alone."""
        chosen = list(range(self.parts)) if chosen is None else chosen
        commits = read_commits(spark, self.target)
        paths = {} if commits is None else {row["name"]: row["last"]["path"] for row in (
            commits.where(F.col("name").isin([f"{self.name}/{part}" for part in chosen]))
            .groupBy("name").agg(F.max(F.struct("version", "path")).alias("last")).collect())}
        unwritten = [part for part in chosen if f"{self.name}/{part}" not in paths]
        rows = self.start.where(self._part().isin(unwritten))
        filled = [path for path in paths.values() if path]
        return rows.unionByName(spark.read.schema(self.start.schema).parquet(*filled)) if filled else rows

    def update(self, touched: DataFrame, change: Callable[[DataFrame], DataFrame]) -> None:
        """Replace the parts with a key of ``touched`` by what ``change`` makes of their rows."""
        spark = touched.sparkSession
        chosen = [row[0] for row in touched.select(self._part()).distinct().collect()]
        if not chosen:
            return
        rows = change(self.read(spark, chosen)).withColumn("__part", self._part())
        version = new_version(spark, self.target)
        base = f"{self.target}/{self.name}/{version}"
        rows.write.mode("errorifexists").partitionBy("__part").parquet(base)
        written = spark.read.schema(rows.schema).parquet(base).select("__part").distinct()
        filled = {row[0] for row in written.collect()}
        commit(spark, self.target, version, {
            # A part that has lost all its rows has no folder.
            f"{self.name}/{part}": (f"{base}/__part={part}" if part in filled else "",
                                    self.start.columns, self.start.schema) for part in chosen})
