"""Folding a row-level change feed into a table.

Statements apply in ``stmt_seq`` order.  Per key, an INSERT creates the row if it is absent,
an UPDATE replaces the values if it is present, a DELETE removes it if present; a change
whose row is absent (or, for an INSERT, already present) at its turn is ignored.

A per-key sort would put every change of a hot key in one task.  Instead the fold is written
with order-insensitive aggregates, all of which combine map-side:

* the last INSERT-or-DELETE decides whether the row exists at the end (an INSERT on a present
  row and a DELETE on an absent row change nothing, so the last one of either kind wins);
* the *effective* INSERT is the first INSERT after the last DELETE (or the first INSERT at all
  when the row starts absent and is never deleted); it sets ``created_at``;
* the last UPDATE sets the values if it comes after the effective INSERT, or if the row
  existed from the start and was never deleted.

Only INSERT rows take part in the second aggregation, so it is small whatever the key skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _prepare(changes: DataFrame, key: str, vals: Sequence[str], seq: str, op: str, at: str,
             new: str) -> DataFrame:
    return changes.select(F.col(key), F.col(seq).alias("__seq"), F.col(op).alias("__op"),
                          F.col(at).alias("__at"),
                          *[F.col(f"{new}.{v}").alias(f"__v_{v}") for v in vals])


def _image(vals: Sequence[str]):
    return F.struct(F.col("__seq").alias("seq"), F.col("__at").alias("at"),
                    *[F.col(f"__v_{v}").alias(v) for v in vals])


def fold_aggregates(changes: DataFrame, key: str, values: Sequence[str], seq: str = "stmt_seq",
                    op: str = "op", at: str = "changed_at", new: str = "new",
                    with_inserts: bool = False) -> DataFrame:
    """Per key: the last DELETE, the last INSERT-or-DELETE and the last UPDATE.

    All three are maxima, so they combine in any order, across partitions or micro-batches,
    and a redelivered copy changes nothing.  With ``with_inserts`` the set of INSERT images is
    kept too (for streams, where the second aggregation below cannot run).
    """
    vals = list(values)
    c = _prepare(changes, key, vals, seq, op, at, new)
    is_ins, is_del, is_upd = (F.col("__op") == "INSERT"), (F.col("__op") == "DELETE"), (F.col("__op") == "UPDATE")
    aggs = [
        F.max(F.when(is_del, F.col("__seq"))).alias("__last_delete"),
        F.max(F.when(is_ins | is_del, F.struct(F.col("__seq").alias("seq"), F.col("__op").alias("op"))))
         .alias("__last_lifecycle"),
        F.max(F.when(is_upd, _image(vals))).alias("__last_update"),
    ]
    if with_inserts:
        aggs.append(F.collect_set(F.when(is_ins, _image(vals))).alias("__inserts"))
    return c.groupBy(key).agg(*aggs)


def _starting(initial: DataFrame, key: str, vals: Sequence[str], stamps: Sequence[str]) -> DataFrame:
    return initial.select(F.col(key), F.lit(True).alias("__present"), *[F.col(v) for v in vals],
                          *[F.col(s) for s in stamps])


def fold_finish(initial: DataFrame, state: DataFrame, key: str, values: Sequence[str],
                created: str | None = "created_at", modified: str | None = "last_modified") -> DataFrame:
    """The final table from the starting rows and the per-key aggregates.

    ``state`` holds ``__effective`` (the effective INSERT image) or ``__inserts`` (all INSERT
    images, from which the effective one is picked here).
    """
    vals = list(values)
    stamps = [c for c in (created, modified) if c]
    both = _starting(initial, key, vals, stamps).join(state, key, "full")
    if "__effective" not in state.columns:
        counts = F.filter("__inserts", lambda x: F.when(F.col("__last_delete").isNull(),
                                                         F.col("__present").isNull())
                                                  .otherwise(x["seq"] > F.col("__last_delete")))
        both = both.withColumn("__effective", F.array_min(counts))
    exists = F.when(F.col("__last_lifecycle").isNull(), F.col("__present").isNotNull()) \
              .otherwise(F.col("__last_lifecycle.op") == "INSERT")
    eff, upd = F.col("__effective"), F.col("__last_update")
    upd_counts = upd.isNotNull() & (eff.isNull() | (upd["seq"] > eff["seq"]))
    out = []
    for v in vals:
        base = F.when(eff.isNotNull(), eff[v]).otherwise(F.col(v))
        out.append(F.when(upd_counts, upd[v]).otherwise(base).alias(v))
    if created:
        out.append(F.when(eff.isNotNull(), eff["at"]).otherwise(F.col(created)).cast("timestamp").alias(created))
    if modified:
        base = F.when(eff.isNotNull(), eff["at"]).otherwise(F.col(modified))
        out.append(F.when(upd_counts, upd["at"]).otherwise(base).cast("timestamp").alias(modified))
    return both.where(exists).select(F.col(key), *out)


def fold_changes(initial: DataFrame, changes: DataFrame, key: str, values: Sequence[str],
                 seq: str = "stmt_seq", op: str = "op", at: str = "changed_at",
                 new: str = "new", created: str | None = "created_at",
                 modified: str | None = "last_modified") -> DataFrame:
    """The table after applying ``changes`` to ``initial``.

    ``initial`` holds ``key``, ``values`` and the optional ``created``/``modified`` columns.
    ``changes`` holds ``key``, ``seq`` (unique per key), ``op``, ``at`` and a ``new`` struct with
    the ``values`` fields.  An INSERT sets ``created`` and ``modified`` to its time, an UPDATE
    sets ``modified``.  Keys never changed keep every value, nulls included.
    """
    vals = list(values)
    stamps = [c for c in (created, modified) if c]
    per_key = fold_aggregates(changes, key, vals, seq, op, at, new)
    start = _starting(initial, key, vals, stamps)
    c = _prepare(changes, key, vals, seq, op, at, new)
    inserts = c.where(F.col("__op") == "INSERT").select(F.col(key), _image(vals).alias("__ins"))
    effective = (inserts.join(per_key.select(key, "__last_delete"), key)
                        .join(start.select(key, "__present"), key, "left")
                        .where(F.when(F.col("__last_delete").isNull(), F.col("__present").isNull())
                                .otherwise(F.col("__ins.seq") > F.col("__last_delete")))
                        .groupBy(key).agg(F.min("__ins").alias("__effective")))
    state = per_key.join(effective, key, "left")
    return fold_finish(initial, state, key, vals, created, modified)


def upsert_changes(initial: DataFrame, changes: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """Like ``fold_changes``, but an INSERT on a row that exists replaces it.

    The last INSERT or DELETE then settles whether a row exists and since when, so two maxima per
    key are enough.  For feeds with gaps, where the DELETE before an INSERT may be missing.
    """
    image = F.struct(F.col("stmt_seq").alias("seq"), "op", F.col("changed_at").alias("at"),
                     *[F.col(f"new.{v}").alias(v) for v in values])
    last = changes.groupBy(key).agg(F.max(F.when(F.col("op") != "UPDATE", image)).alias("__life"),
                                    F.max(F.when(F.col("op") == "UPDATE", image)).alias("__update"))
    start = _starting(initial, key, values, ["created_at", "last_modified"])
    life, update = F.col("__life"), F.col("__update")
    updated = update.isNotNull() & (life.isNull() | (update["seq"] > life["seq"]))

    def latest(stored: str, field: str):
        return F.when(updated, update[field]).when(life.isNotNull(), life[field]).otherwise(F.col(stored))

    exists = F.when(life.isNull(), F.col("__present").isNotNull()).otherwise(life["op"] == "INSERT")
    return start.join(last, key, "full").where(exists).select(
        key, *[latest(v, v).alias(v) for v in values],
        F.coalesce(life["at"], "created_at").alias("created_at"),
        latest("last_modified", "at").alias("last_modified"))


def changes_as_of(changes: DataFrame, instant, at: str = "changed_at") -> DataFrame:
    """The changes made at or before ``instant`` (a ``timestamp`` literal or column)."""
    bound = instant if not isinstance(instant, str) else F.lit(instant).cast("timestamp")
    return changes.where(F.col(at) <= bound)


def audit_as_changes(audit: DataFrame, key: str = "product_id",
                     tracked: Sequence[str] = ("name", "price")) -> DataFrame:
    """Read an audit log as a change feed ordered by ``audit_id`` (new values as the image)."""
    return audit.select(
        F.col(key), F.col("audit_id").alias("stmt_seq"), F.col("change_type").alias("op"),
        F.col("change_timestamp").alias("changed_at"),
        F.struct(*[F.col(f"new_{c}").alias(c) for c in tracked]).alias("new"))
