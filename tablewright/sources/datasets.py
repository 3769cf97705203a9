"""Writing table states without ever deleting data.

Overwriting a Parquet folder that the written DataFrame also reads deletes the input before it
is read.  So every new table state goes to a folder no earlier write used (``write_new``), and a
dataset that must be *replaced* at a fixed target is kept as versions plus commit records
(``replace_datasets``): readers take the newest committed version, older versions stay
untouched, and a crash before the commit record leaves the previous version current.  One record
can name several datasets, which are then replaced together or not at all.  One writer at a time.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.session import local_path, new_location


def write_new(df: DataFrame, name: str, partitions: int | None = None) -> str:
    """Write ``df`` to a fresh folder below the work root and return its path."""
    path = new_location(df.sparkSession, name)
    out = df if partitions is None else df.coalesce(partitions)
    out.write.mode("errorifexists").parquet(path)
    return path


def refuse_overlap(target: str, frames: Iterable[DataFrame]) -> None:
    """Raise if any file read by ``frames`` lies below ``target``."""
    root = local_path(target) if ":" in target else os.path.abspath(target)
    root = root.rstrip("/") + "/"
    for df in frames:
        for f in df.inputFiles():
            if local_path(unquote(f)).startswith(root):
                raise ValueError(f"target {target} holds input file {f}; refusing to write")


_COMMIT = "version string, name string, path string, columns string, schema string"


def read_commits(spark: SparkSession, target: str) -> DataFrame | None:
    """Every commit record at ``target``, or None before the first one."""
    try:
        return (spark.read.schema(_COMMIT).option("recursiveFileLookup", "true")
                .parquet(f"{target.rstrip('/')}/_commits"))
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def new_version(spark: SparkSession, target: str) -> str:
    """One more than the last committed version, so no clock decides which one is newer."""
    commits = read_commits(spark, target)
    last = None if commits is None else commits.agg(F.max("version")).first()[0]
    return f"{int(last.split('-')[0]) + 1 if last else 1:012d}-{uuid.uuid4().hex[:8]}"


def commit(spark: SparkSession, target: str, version: str,
            datasets: dict[str, tuple[str, list[str], StructType]]) -> None:
    """Make new contents current, all in one record: each dataset's path, columns and schema."""
    rows = [(version, name, path, ",".join(columns), schema.json())
            for name, (path, columns, schema) in datasets.items()]
    spark.createDataFrame(rows, _COMMIT).coalesce(1).write.mode("errorifexists").parquet(
        f"{target.rstrip('/')}/_commits/{version}")


def replace_datasets(frames: dict[str, DataFrame], target: str) -> None:
    """Make each of ``frames`` the current content of the dataset of its name, all or none.

    The rows go to new folders; one record written after the last of them makes all current.
    """
    spark = next(iter(frames.values())).sparkSession
    version = new_version(spark, target)
    written = {}
    for name, df in frames.items():
        path = f"{target.rstrip('/')}/{name}/{version}"
        df.write.mode("errorifexists").parquet(path)
        written[name] = (path, df.columns, df.schema)
    commit(spark, target, version, written)


def replace_dataset(df: DataFrame, target: str, name: str) -> None:
    """Make ``df`` the current content of dataset ``name`` at ``target``."""
    replace_datasets({name: df}, target)


def replace_split(df: DataFrame, target: str, column: str,
                  parts: dict[str, tuple[str, list[str]]]) -> dict[str, DataFrame]:
    """Write ``df`` once, split by the string ``column``, and publish each part as a dataset.

    ``parts`` maps a value of ``column`` to the dataset name and the columns it shows.  One
    write serves all datasets, instead of one pass over the rows per dataset.  Returns the
    published rows of each part, plus the whole written split (with ``column``) under ``None``.
    """
    spark, rest = df.sparkSession, df.drop(column)
    version = new_version(spark, target)
    base = f"{target.rstrip('/')}/_split/{version}"
    df.write.mode("errorifexists").partitionBy(column).parquet(base)
    written: dict = {None: read_or_empty(spark, base, df.schema, df.columns)}
    datasets = {}
    for value, (name, columns) in parts.items():
        path = f"{base}/{column}={value}"
        datasets[name] = (path, columns, rest.select(*columns).schema)
        written[value] = read_or_empty(spark, path, rest.schema, columns)
    commit(spark, target, version, datasets)
    return written


def read_or_empty(spark: SparkSession, path: str, schema: StructType, columns: list[str]) -> DataFrame:
    """Rows written at ``path``; an output part that received no rows has no folder."""
    try:
        return spark.read.schema(schema).parquet(path).select(*columns)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema).select(*columns)
        raise


def _current(spark: SparkSession, target: str, name: str):
    commits = read_commits(spark, target)
    return None if commits is None else commits.where(F.col("name") == name).orderBy(
        F.col("version").desc()).first()


def read_current(spark: SparkSession, target: str, name: str) -> DataFrame:
    """The current content of dataset ``name`` at ``target``."""
    row = _current(spark, target, name)
    if row is None:
        raise FileNotFoundError(f"no committed version of {name} at {target}")
    schema = StructType.fromJson(json.loads(row["schema"]))
    columns = row["columns"].split(",") if row["columns"] else []
    return read_or_empty(spark, row["path"], schema, columns)
