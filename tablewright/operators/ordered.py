"""Order-dependent scans without a single-task window."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.session import ensure_checkpoint_dir


#: A value to follow: a column's name, or an expression over the columns.
Value = str | Column


def ordered_extremes(df: DataFrame, order_by: Sequence[str], partition_by: Sequence[str] = (),
                     max_before: Mapping[str, Value] | None = None,
                     min_after: Mapping[str, Value] | None = None,
                     sum_before: Mapping[str, Value] | None = None,
                     partitions: int | None = None, copies_by: Sequence[str] | None = None) -> DataFrame:
    """Add running extremes over the rows of each ``partition_by`` group in ``order_by`` order.

    ``max_before`` maps an output column to a value: the largest one among the group's rows
    strictly earlier in order.  ``min_after`` likewise gives the smallest one among the rows
    strictly later.  ``sum_before`` maps an output column to a whole number: the sum over the rows
    strictly earlier, 0 for the first.  Values are computed where they are compared, so an
    expression moves no data of its own.  ``order_by`` must be unique within a group; rows whose
    group key is null form one group.  With ``copies_by``, rows that agree in these columns, the
    group and the order are copies, of which one is kept.

    The rows are checkpointed.  A group with no more than one partition's share of all rows gets
    its extremes from one window, for which each row moves once.  There are fewer larger groups
    than partitions, so their keys are broadcast on that bound, and ``_across_ranges`` spreads
    their rows over many tasks.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys, order = list(partition_by), list(order_by)
    values = (dict(max_before or {}), dict(min_after or {}), dict(sum_before or {}))
    copies = None if copies_by is None else list(dict.fromkeys([*keys, *order, *copies_by]))
    if not keys:
        return _across_ranges(df, order, keys, *values, n, copies)

    rows = df.checkpoint(eager=True)
    share = rows.count() / n
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("__size")).where(F.col("__size") > share)
    crowded = sizes.select(*[F.col(k).alias(f"__key_{k}") for k in keys]).checkpoint(eager=True)
    if crowded.isEmpty():
        return _within_groups(rows, order, keys, *values, copies)
    match = [F.col(k).eqNullSafe(F.col(f"__key_{k}")) for k in keys]
    small, large = (rows.join(F.broadcast(crowded), match, how) for how in ("left_anti", "left_semi"))
    return _within_groups(small, order, keys, *values, copies).unionByName(
        _across_ranges(large, order, keys, *values, n, copies))


def _running(df: DataFrame, group: Sequence[str], order: Sequence[str], before: Mapping[str, Value],
             after: Mapping[str, Value], summed: Mapping[str, Value], prefix: str = "") -> DataFrame:
    """``df`` with the extremes within each ``group``, in columns whose names begin with ``prefix``."""
    # Both directions use a frame that grows from the first row, which Spark computes in one
    # pass; a frame that ends at the last row is recomputed for every row.  "Later" rows are
    # the earlier rows of the reversed order.
    earlier = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    later = (Window.partitionBy(*group).orderBy(*[F.col(c).desc() for c in order])
                   .rowsBetween(Window.unboundedPreceding, -1))
    for name, value in before.items():
        df = df.withColumn(f"{prefix}{name}", F.max(value).over(earlier))
    for name, value in after.items():
        df = df.withColumn(f"{prefix}{name}", F.min(value).over(later))
    for name, value in summed.items():
        df = df.withColumn(f"{prefix}{name}", F.coalesce(F.sum(value).over(earlier), F.lit(0)))
    return df


def _within_groups(df: DataFrame, order: Sequence[str], keys: Sequence[str], before: Mapping[str, Value],
                   after: Mapping[str, Value], summed: Mapping[str, Value],
                   copies: Sequence[str] | None) -> DataFrame:
    """The extremes of groups that each fit one task."""
    if copies:  # copies share their group, so they go where the window needs the rows anyway
        df = df.repartition(*keys).dropDuplicates(copies)
    return _running(df, keys, order, before, after, summed)


def _across_ranges(df: DataFrame, order: Sequence[str], keys: Sequence[str], before: Mapping[str, Value],
                   after: Mapping[str, Value], summed: Mapping[str, Value], n: int,
                   copies: Sequence[str] | None) -> DataFrame:
    """The extremes of groups of any size.

    Rows are range-partitioned on the group key and order (balanced whatever the key skew, so
    a group holding a third of all rows spans many ranges) and checkpointed.  Each range
    computes its extremes with a window; what a group's earlier or later ranges contribute
    comes from a per-range, per-group aggregate.  Only a group crossing a range boundary has
    such a contribution, and at most one group crosses each boundary, so the carried table
    has fewer rows than there are ranges and is broadcast on that bound.
    """
    ranged = df.repartitionByRange(n, *keys, *order)
    if copies:  # copies share their range
        ranged = ranged.dropDuplicates(copies)
    ranged = ranged.withColumn("__range", F.spark_partition_id()).checkpoint(eager=True)
    out = _running(ranged, ["__range", *keys], order, before, after, summed, "__local_")

    aggs = [F.max(v).alias(f"__part_{k}") for k, v in before.items()]
    aggs += [F.min(v).alias(f"__part_{k}") for k, v in after.items()]
    aggs += [F.sum(v).alias(f"__part_{k}") for k, v in summed.items()]
    per_range = ranged.groupBy("__range", *keys).agg(*aggs)
    forward = Window.partitionBy(*keys).orderBy("__range") if keys else Window.orderBy("__range")
    backward = (Window.partitionBy(*keys).orderBy(F.col("__range").desc()) if keys
                else Window.orderBy(F.col("__range").desc()))
    carried_cols = [F.max(f"__part_{k}").over(forward.rowsBetween(Window.unboundedPreceding, -1))
                    .alias(f"__carried_{k}") for k in before]
    carried_cols += [F.min(f"__part_{k}").over(backward.rowsBetween(Window.unboundedPreceding, -1))
                     .alias(f"__carried_{k}") for k in after]
    carried_cols += [F.sum(f"__part_{k}").over(forward.rowsBetween(Window.unboundedPreceding, -1))
                     .alias(f"__carried_{k}") for k in summed]
    names = [*before, *after, *summed]
    carried = (per_range.select("__range", *[F.col(k).alias(f"__key_{k}") for k in keys], *carried_cols)
                        .where(F.greatest(*[F.col(f"__carried_{k}").isNotNull() for k in names])
                               if len(names) > 1 else F.col(f"__carried_{names[0]}").isNotNull()))
    match = [F.col("__range") == F.col("__carried_range")]
    match += [F.col(k).eqNullSafe(F.col(f"__key_{k}")) for k in keys]
    joined = out.join(F.broadcast(carried.withColumnRenamed("__range", "__carried_range")), match, "left")
    results = {k: F.greatest(F.col(f"__local_{k}"), F.col(f"__carried_{k}")) for k in before}
    results |= {k: F.least(F.col(f"__local_{k}"), F.col(f"__carried_{k}")) for k in after}
    results |= {k: F.col(f"__local_{k}") + F.coalesce(f"__carried_{k}", F.lit(0)) for k in summed}
    return joined.select(*df.columns, *[results[k].alias(k) for k in names])


def max_before(df: DataFrame, value: str, order_by: Sequence[str], out: str,
               partitions: int | None = None) -> DataFrame:
    """Add ``out``: the largest ``value`` among all rows strictly earlier in ``order_by`` order.

    ``order_by`` must be unique per row.  No task holds more than one range of the order; see
    ``ordered_extremes``.
    """
    return ordered_extremes(df, order_by, max_before={out: value}, partitions=partitions)
