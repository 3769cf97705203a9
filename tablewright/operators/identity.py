"""Generated values: dense ids after the last issued id, and column defaults."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.session import ensure_checkpoint_dir
from tablewright.spec import TableSpec, WriteContext


def assign_ids(df: DataFrame, id_col: str, order_by: Sequence[str], last_id: int = 0,
               partitions: int | None = None) -> DataFrame:
    """Number rows ``last_id + 1, last_id + 2, ...`` without gaps in ``order_by`` order.

    ``order_by`` must be unique per row, so the numbering depends only on the data, never on
    file order, splitting or the number of workers.  No single task sees all rows:

    1. rows are range-partitioned on ``order_by`` and sorted within each range;
    2. the ranges are checkpointed, fixing which row sits where even if an executor is lost;
    3. a tiny per-range count table (one row per range) gives each range its start offset;
    4. each row's id is its range's offset plus its position within the range.

    The offset table has one row per partition, so broadcasting it is bounded by the
    partition count, not by the data.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = list(order_by)
    ranged = (df.repartitionByRange(n, *order)
                .sortWithinPartitions(*order)
                .withColumn("__range", F.spark_partition_id())
                .withColumn("__pos", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    counts = ranged.groupBy("__range").agg(F.count(F.lit(1)).alias("__rows"),
                                           F.min("__pos").alias("__first"))
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__range", "__first",
                            F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__offset"))
    numbered = ranged.join(F.broadcast(offsets), "__range")
    new_id = (F.lit(int(last_id)) + F.col("__offset") + (F.col("__pos") - F.col("__first"))
              + F.lit(1)).cast("bigint")
    cols = [c for c in df.columns if c != id_col]
    return numbered.select(new_id.alias(id_col), *cols)


def now_literal(ctx: WriteContext, dtype: str = "timestamp"):
    """The context clock as a ``timestamp`` instant or a UTC wall-clock ``timestamp_ntz``.

    Built from text so that neither the Python process zone nor the session zone moves it.
    """
    if dtype == "timestamp_ntz":
        return F.lit(ctx.wall_clock.isoformat(sep=" ")).cast("timestamp_ntz")
    return F.lit(ctx.wall_clock.isoformat(sep=" ") + "+00:00").cast("timestamp")


def default_value(kind: str | None, dtype: str, ctx: WriteContext):
    """The literal a column default stands for, typed like the column."""
    if kind == "now":
        return now_literal(ctx, dtype)
    if kind == "today":
        return F.lit(ctx.today).cast(dtype)
    if kind == "user":
        return F.lit(ctx.user).cast(dtype)
    return F.lit(None).cast(dtype)


def apply_defaults(df: DataFrame, spec: TableSpec, ctx: WriteContext) -> DataFrame:
    """Add every declared column that ``df`` omits, filled with its default or null.

    Only omitted columns get a default; a column given with an explicit null stays null.
    """
    present = set(df.columns)
    missing = {c.name: default_value(c.default, c.dtype, ctx)
               for c in spec.columns if c.name not in present and not c.identity}
    return df.withColumns(missing) if missing else df
