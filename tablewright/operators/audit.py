"""Change feeds turned into an audit log.

A change feed has one row per changed row and statement: ``stmt_seq``, ``op`` (INSERT, UPDATE
or DELETE), the row key, the ``old`` and ``new`` images, ``changed_at`` and ``changed_by``.
An audit row logs the key, the change type, ``old_<c>`` and ``new_<c>`` of every tracked
column, the change time and the writer:

* an INSERT logs its new values, old values null;
* a DELETE logs its old values, new values null, under the deleted key;
* an UPDATE logs all old and new values, but only when a tracked column differs, compared
  null-safely (case and blanks count); updates of untracked columns log nothing.

All three come from one filter-and-project pass over the feed: no shuffle.  Audit ids are
issued afterwards by ``number_audit`` in ``(stmt_seq, key)`` order.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import distinct_from
from tablewright.operators.identity import assign_ids
from tablewright.operators.mutate import Mutation, check_write
from tablewright.spec import TableSpec, WriteContext

TRACKED = ("name", "price")


def audit_columns(key: str = "product_id", tracked: Sequence[str] = TRACKED) -> list[str]:
    cols = [key, "change_type"]
    for c in tracked:
        cols += [f"old_{c}", f"new_{c}"]
    return cols + ["change_timestamp", "db_user"]


def tracked_change(tracked: Sequence[str] = TRACKED) -> Column:
    """True when an update changes any tracked column, compared null-safely."""
    return reduce(lambda a, b: a | b, [distinct_from(F.col(f"old.{c}"), F.col(f"new.{c}")) for c in tracked])


def logged(tracked: Sequence[str] = TRACKED) -> Column:
    """Which feed rows produce an audit row."""
    op = F.col("op")
    return (op == "INSERT") | (op == "DELETE") | ((op == "UPDATE") & tracked_change(tracked))


def _project(changes: DataFrame, key: str, tracked: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    op = F.col("op")
    values = []
    for c in tracked:
        values.append(F.when(op != "INSERT", F.col(f"old.{c}")).alias(f"old_{c}"))
        values.append(F.when(op != "DELETE", F.col(f"new.{c}")).alias(f"new_{c}"))
    return changes.select(
        F.col("stmt_seq"), F.col(key), op.alias("change_type"), *values,
        F.col("changed_at").alias("change_timestamp"), F.col("changed_by").alias("db_user"), *keep)


def audit_rows(changes: DataFrame, key: str = "product_id", tracked: Sequence[str] = TRACKED,
               ops: Sequence[str] = ("INSERT", "UPDATE", "DELETE")) -> DataFrame:
    """Unnumbered audit rows ``stmt_seq, key, change_type, old_/new_ values, time, user``."""
    chosen = changes.where(logged(tracked) & F.col("op").isin(list(ops)))
    return _project(chosen, key, tracked)


def distinct_audit_rows(changes: DataFrame, ops: Sequence[str] = ("INSERT", "UPDATE", "DELETE"),
                        key: str = "product_id", tracked: Sequence[str] = TRACKED) -> DataFrame:
    """``audit_rows`` of a feed with redelivered copies.

    Copies are dropped after the filter and the projection, so untracked columns are neither read
    nor shuffled.
    """
    chosen = changes.where(logged(tracked) & F.col("op").isin(list(ops)))
    return _project(chosen, key, tracked, ["change_id"]).distinct().drop("change_id")


def audit_insert(changes: DataFrame, key: str = "product_id", tracked: Sequence[str] = TRACKED) -> DataFrame:
    return distinct_audit_rows(changes, ["INSERT"], key, tracked)


def audit_delete(changes: DataFrame, key: str = "product_id", tracked: Sequence[str] = TRACKED) -> DataFrame:
    return distinct_audit_rows(changes, ["DELETE"], key, tracked)


def audit_update(changes: DataFrame, key: str = "product_id", tracked: Sequence[str] = TRACKED) -> DataFrame:
    return distinct_audit_rows(changes, ["UPDATE"], key, tracked)


def number_audit(rows: DataFrame, last_id: int = 0, key: str = "product_id",
                 tracked: Sequence[str] = TRACKED) -> DataFrame:
    """Issue ``audit_id`` ``last_id + 1, ...`` in ``(stmt_seq, key)`` order."""
    numbered = assign_ids(rows, "audit_id", ["stmt_seq", key], last_id)
    return numbered.select("audit_id", *audit_columns(key, tracked))


def audit_trail(audit: DataFrame) -> DataFrame:
    """The audit log in ascending ``audit_id`` order."""
    return audit.orderBy(F.col("audit_id").asc_nulls_last())


Write = Callable[[DataFrame, WriteContext], Mutation]


def apply_audited(table: DataFrame, writes: Sequence[Write], spec: TableSpec, ctx: WriteContext,
                  last_audit_id: int = 0, check: bool = False,
                  related: Mapping[str, DataFrame] | None = None,
                  children: Sequence[tuple[DataFrame, str]] = ()) -> tuple[DataFrame, DataFrame, WriteContext]:
    """Apply ``writes`` in order with auditing on.

    Each write sees the state the previous one produced.  Their change feeds are unioned and
    turned into one audit log, numbered by ``(stmt_seq, key)``: write order, then key.
    Returns the final table, the numbered audit rows and the advanced context.  With ``check`` each
    write must keep the declared rules at its turn, even if a later one would repair it; one that
    doesn't cancels them all, as nothing has been returned or written by then (see ``check_write``).
    """
    key = spec.primary_key[0]
    tracked = spec.audited or TRACKED
    feeds = []
    state = table
    for write in writes:
        result = write(state, ctx)
        if check:
            check_write(result, spec, related, children)
        state, ctx = result.table, result.ctx
        feeds.append(result.changes)
    feed = reduce(lambda a, b: a.unionByName(b), feeds)
    log = number_audit(audit_rows(feed, key, tracked), last_audit_id, key, tracked)
    return state, log, ctx
