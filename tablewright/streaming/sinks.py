"""Exactly-once folder outputs for ``foreachBatch`` streams, and stream sources.

``foreachBatch`` runs a micro-batch again after a failure, with the same input and state.
``BatchSink`` makes that safe without deleting anything: each attempt writes its outputs to
``<root>/<output>/batch_id=<n>/attempt=<uuid>`` and then a commit record; readers take, per
batch, one committed attempt.  Attempts of the same batch hold the same rows, so any one will
do; uncommitted attempts are ignored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.session import local_path
from tablewright.sources.tables import table_path


def read_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Table ``name`` below ``root`` as a file stream; new files of the table arrive as new input.

    A table stored as a folder of part files is streamed from that folder.  A table stored as
    one file is streamed from ``root`` with a filter on its file name, so files of other
    tables in the same folder are not read.
    """
    path = table_path(root, name)
    batch = spark.read.parquet(path)
    files = batch.inputFiles()
    single_file = len(files) == 1 and local_path(files[0]) == local_path(path)
    reader = spark.readStream.schema(batch.schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if single_file:
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)


def read_folder_stream(spark: SparkSession, folder: str, schema: StructType,
                       max_files: int | None = None) -> DataFrame:
    """Every Parquet file dropped into ``folder`` or its subfolders as a file stream."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


class BatchSink:
    """Named outputs of a ``foreachBatch`` stream, committed once per micro-batch."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def write(self, batch_id: int, outputs: dict[str, DataFrame]) -> None:
        attempt = uuid.uuid4().hex
        spark = None
        for name, df in outputs.items():
            spark = df.sparkSession
            df.write.mode("errorifexists").parquet(f"{self.root}/{name}/batch_id={batch_id}/attempt={attempt}")
        record = spark.createDataFrame([(True,)], "committed boolean")
        record.coalesce(1).write.mode("errorifexists").parquet(
            f"{self.root}/_commits/batch_id={batch_id}/attempt={attempt}")

    def stage(self, batch_id: int, df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
        """Materialize one micro-batch once, so later outputs do not recompute its plan.

        Staged rows live beside the outputs and are never read through the commits.  A stream's own
        session plans without adaptive execution; with another ``spark`` joins split crowded keys.
        """
        path = f"{self.root}/_staged/batch_id={batch_id}/attempt={uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        return (spark or df.sparkSession).read.parquet(path)

    def previous(self, spark: SparkSession, name: str, batch_id: int) -> DataFrame | None:
        """Output ``name`` of the batch before ``batch_id``; None for the first batch.

        Batches follow one another without gaps, so what each one carries on from the last is read
        from there alone, however long the stream has run.
        """
        if batch_id == 0:
            return None
        record = spark.read.parquet(f"{self.root}/_commits/batch_id={batch_id - 1}")
        attempt = record.agg(F.min(F.col("attempt").cast("string"))).first()[0]
        return spark.read.parquet(f"{self.root}/{name}/batch_id={batch_id - 1}/attempt={attempt}")

    def _chosen(self, spark: SparkSession) -> DataFrame | None:
        try:
            commits = spark.read.parquet(f"{self.root}/_commits")
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise
        return commits.groupBy("batch_id").agg(F.min(F.col("attempt").cast("string")).alias("attempt"))

    def read(self, spark: SparkSession, name: str, schema: StructType | None = None) -> DataFrame | None:
        """Committed rows of output ``name`` with their ``batch_id``; None before any commit."""
        chosen = self._chosen(spark)
        if chosen is None:
            return None
        reader = spark.read.option("basePath", f"{self.root}/{name}")
        try:
            data = reader.parquet(f"{self.root}/{name}")
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise
        data = data.withColumn("attempt", F.col("attempt").cast("string"))
        kept = data.join(F.broadcast(chosen), ["batch_id", "attempt"], "left_semi")
        return kept.drop("attempt")
