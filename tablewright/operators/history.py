"""What each row was before every change to it, and the dated versions that follow from that.

Changes apply in the order of ``TURN``: an INSERT sets the values, creating the row if it is absent,
an UPDATE sets them if it is present, a DELETE removes it.  Whether a row exists is then settled by
the last INSERT or DELETE before a moment, and its values are those of the last INSERT or UPDATE, as
updates of an absent row lie before the INSERT that creates it.  Both are running maxima, so the
history of one row can be cut into ranges that different tasks work on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.ordered import ordered_extremes

#: Order in which changes apply.
TURN = ("stmt_seq", "change_id")


def with_state_before(initial: DataFrame, changes: DataFrame, key: str, values: Sequence[str],
                      keep: Sequence[str] = (), copies: bool = False) -> DataFrame:
    """Every change with the row as earlier ones left it.

    ``initial`` holds ``key`` and ``values``; ``changes`` holds ``key``, ``TURN``, ``op`` and a ``new``
    struct with ``values``, in which null stands for null values.  Returns ``key``, ``TURN``, ``op``,
    ``keep``, ``after`` (values that the change sets, null for a DELETE) and ``before`` (the row's
    values at its turn, null if it is absent).  The starting rows come along with op ``START`` and
    no turn.  With ``copies``, changes may come several times and count once.
    """
    turn = F.struct(*TURN)
    image = F.when(F.col("op") != "DELETE", F.struct(*[F.col(f"new.{v}").alias(v) for v in values]))
    types = {c: changes.schema[c].dataType for c in (*TURN, *keep)}
    rows = changes.select(key, *TURN, "op", *keep, image.alias("after")).unionByName(initial.select(
        key, F.lit("START").alias("op"), F.struct(*values).alias("after"),
        *[F.lit(None).cast(kind).alias(c) for c, kind in types.items()]))
    life = F.when(F.col("op") != "UPDATE", F.struct(turn.alias("turn"), "op"))
    sets = F.when(F.col("after").isNotNull(), F.struct(turn.alias("turn"), "after"))
    # Starting rows have no turn; those that differ are no copies.
    seen = ordered_extremes(rows, TURN, [key], max_before={"__exists": life, "__values": sets},
                            copies_by=["op", "after"] if copies else None)
    before = F.when(F.col("__exists.op") != "DELETE", F.col("__values.after"))
    return seen.select(key, *TURN, "op", *keep, "after", before.alias("before"))


def dated_versions(initial: DataFrame, changes: DataFrame, key: str, values: Sequence[str],
                   at: str = "changed_at") -> DataFrame:
    """One row per unbroken stretch in which a row exists with the same ``values``.

    Returns ``key``, ``version`` (1, 2, ... for each key), ``values``, ``valid_from`` (null for the
    starting state) and ``valid_to`` (null if nothing ended the version).  Values are compared
    null-safely; case and blanks count.
    """
    state = with_state_before(initial, changes, key, values, [at])
    # An UPDATE of an absent row leaves it absent.
    after = F.when((F.col("op") != "UPDATE") | F.col("before").isNotNull(), F.col("after"))
    turns = (state.withColumn("after", after).where(~F.col("after").eqNullSafe(F.col("before")))
             .withColumns({"__starts": F.col("after").isNotNull(), "__first": F.col("after").isNotNull().cast("int"),
                           "__at": F.struct(*TURN, at)}))
    numbered = ordered_extremes(turns, TURN, [key], min_after={"__end": "__at"},
                                sum_before={"__earlier": "__first"})
    return numbered.where("__starts").select(
        key, (F.col("__earlier") + 1).alias("version"), *[F.col(f"after.{v}") for v in values],
        F.col(at).alias("valid_from"), F.col(f"__end.{at}").alias("valid_to"))


def replay_changed_columns(initial: DataFrame, changes: DataFrame, key: str,
                           values: Sequence[str]) -> DataFrame:
    """The table after ``changes``, of which an UPDATE sets only the columns it altered.

    So a change that is left out takes its own columns back and no one else's.  ``changes`` also
    holds the ``old`` struct.  Each column's last setter is a maximum, combined before the shuffle.
    """
    turn, op = F.struct(*TURN), F.col("op")

    def last(column: str):
        sets = (op == "INSERT") | ((op == "UPDATE") & ~F.col(f"old.{column}").eqNullSafe(
            F.col(f"new.{column}")))
        return F.max(F.when(sets, F.struct(turn.alias("turn"), F.col(f"new.{column}").alias("value"))))

    ends = changes.groupBy(key).agg(
        F.max(F.when(op != "UPDATE", F.struct(turn.alias("turn"), "op"))).alias("__life"),
        *[last(v).alias(f"__last_{v}") for v in values])
    both = initial.select(key, *values, F.lit(True).alias("__present")).join(ends, key, "full")
    exists = F.coalesce(F.col("__life.op") == "INSERT", F.col("__present"), F.lit(False))
    return both.where(exists).select(key, *[
        F.when(F.col(f"__last_{v}").isNotNull(), F.col(f"__last_{v}.value")).otherwise(F.col(v)).alias(v)
        for v in values])
