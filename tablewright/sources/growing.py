"""Tables that keep growing: each run adds its rows and never touches earlier ones."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.sources.datasets import read_or_empty

_RUNS = (StructType().add("run", "string").add("part", "string").add("rows", "long")
         .add("first_id", "long").add("last_id", "long").add("schema", "string"))


def run_name(target: str | None, run: str | None) -> str:
    """``run``, which may only be left out for a new table: a default would hide a second feed."""
    if target is not None and not run:
        raise ValueError("name the run: the table at target keeps each name once")
    return run or "first"


class GrowingTable:
    """A table at ``path`` whose runs are committed one by one, with the last id they issued.

    A run's rows go to a folder of their own and count once a one-row record names that folder.  A
    run that died before its record leaves rows nobody reads and can be repeated; repeating a
    committed run adds nothing.  One writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def runs(self) -> DataFrame:
        """One row per committed run: its name, number of rows, first and last id."""
        return read_or_empty(self.spark, f"{self.path}/_runs", _RUNS, _RUNS.names)

    def last_id(self, start: int = 0) -> int:
        """The last id issued by any run, or ``start`` if that is larger."""
        found = self.runs().agg(F.max("last_id")).first()[0]
        return max(start, found or 0)

    def append(self, run: str, build: Callable[[int], DataFrame], id_column: str | None = None,
               start: int = 0) -> DataFrame:
        """Add the rows that ``build`` makes from the last issued id, unless ``run`` is committed.

        Returns the rows of that run.
        """
        if self.runs().where(F.col("run") == F.lit(run)).isEmpty():
            rows = build(self.last_id(start))
            part = uuid.uuid4().hex
            rows.write.mode("errorifexists").parquet(f"{self.path}/rows/{part}")
            ids = F.col(id_column) if id_column else F.lit(None)
            record = self._parts([part], rows.schema).agg(
                F.count(F.lit(1)).alias("rows"), F.min(ids).cast("bigint").alias("first_id"),
                F.max(ids).cast("bigint").alias("last_id"))
            (record.select(F.lit(run).alias("run"), F.lit(part).alias("part"), "rows", "first_id", "last_id",
                           F.lit(rows.schema.json()).alias("schema"))
                   .write.mode("append").parquet(f"{self.path}/_runs"))
        return self.read(run)

    def read(self, run: str | None = None) -> DataFrame:
        """The rows of all committed runs, or of one."""
        chosen = self.runs() if run is None else self.runs().where(F.col("run") == F.lit(run))
        records = chosen.select("part", "schema").collect()
        if not records:
            raise FileNotFoundError(f"no committed run at {self.path}")
        return self._parts([r.part for r in records], StructType.fromJson(json.loads(records[-1].schema)))

    def _parts(self, parts: list[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*[f"{self.path}/rows/{p}" for p in parts])
