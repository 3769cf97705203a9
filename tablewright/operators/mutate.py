"""Set-based writes: each turns one table state into the next and emits a change feed.

Parquet datasets cannot be updated in place, so a write is a transformation: ``insert_rows``,
``update_where`` and ``delete_where`` return a ``Mutation`` holding the next table state, the
row-level change feed of the write (the rows a trigger would see, with ``old`` and ``new``
images) and the advanced ``WriteContext``.  Nothing is written until the caller writes
``Mutation.table``, which must go to a new location (see ``sources.write_new``).

With ``check=True`` the write is validated first and a single broken rule rejects all of it,
as one statement would be cancelled by its first error.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import money
from tablewright.operators.constraints import (
    check_unique, ValidationError, check_foreign_key, check_numeric, check_referenced, primary_key_rows,
    require_valid, row_rule_violations,
)
from tablewright.operators.identity import apply_defaults, assign_ids, now_literal
from tablewright.operators.schema import conform_schema
from tablewright.spec import TableSpec, WriteContext


@dataclass(frozen=True)
class Mutation:
    """The effect of one write: the next table state, its change feed and the next context."""

    table: DataFrame
    changes: DataFrame
    ctx: WriteContext
    rows: DataFrame | None = None


def image_columns(spec: TableSpec) -> list[str]:
    """Columns carried in the ``old``/``new`` images: all but the key and clock columns."""
    return [c.name for c in spec.columns
            if c.name not in spec.primary_key and c.default != "now" and c.name != spec.last_modified]


def _feed(rows: DataFrame, spec: TableSpec, ctx: WriteContext, op: str | Column,
          old: Column | None, new: Column | None, key: Column | None = None) -> DataFrame:
    struct_type = "struct<" + ",".join(f"{c}:{spec.column(c).dtype}" for c in image_columns(spec)) + ">"
    pk = spec.primary_key[0]
    return rows.select(
        F.lit(ctx.stmt_seq).cast("bigint").alias("stmt_seq"),
        (F.lit(op) if isinstance(op, str) else op).alias("op"),
        (key if key is not None else F.col(pk)).alias(pk),
        (old if old is not None else F.lit(None)).cast(struct_type).alias("old"),
        (new if new is not None else F.lit(None)).cast(struct_type).alias("new"),
        now_literal(ctx, "timestamp").alias("changed_at"),
        F.lit(ctx.user).alias("changed_by"),
    )


def _image(spec: TableSpec, values: Mapping[str, Column] | None = None) -> Column:
    values = values or {}
    return F.struct(*[values.get(c, F.col(c)).alias(c) for c in image_columns(spec)])


def _parents(spec: TableSpec, related: Mapping[str, DataFrame] | None):
    for fk in spec.foreign_keys:
        parent = (related or {}).get(fk.parent)
        if parent is not None:
            yield fk, parent


def _check_rows(rows: DataFrame, spec: TableSpec, related, what: str) -> None:
    keys = list(spec.primary_key)
    require_valid(row_rule_violations(rows, spec, keys), what)
    for fk, parent in _parents(spec, related):
        bad = check_foreign_key(rows, parent, fk.column, fk.parent_column, fk.trim)
        require_valid(bad.select(*keys, F.lit(spec.fk_rule(fk)).alias("rule")), what)


def _check_unique(rows: DataFrame, after: DataFrame, spec: TableSpec, what: str,
                  columns: Sequence[str]) -> None:
    """Refuse ``rows`` with a unique value that another row of ``after``, the next table, has."""
    for name in columns:
        keys = [c for c in spec.primary_key if c != name]
        clashes = check_unique(after.select(*keys, name), name).join(
            rows.select(name).distinct(), name, "left_semi")
        require_valid(clashes.withColumn("rule", F.lit(f"{spec.column(name).rule_prefix}_unique")),
                      what)


def insert_rows(table: DataFrame, rows: DataFrame, spec: TableSpec, ctx: WriteContext,
                order_by: Sequence[str] | None = None, check: bool = False,
                related: Mapping[str, DataFrame] | None = None,
                carry: Sequence[str] = (), fit_lengths: bool = True) -> Mutation:
    """``INSERT INTO t (cols) VALUES ...`` for a whole batch.

    ``rows`` names some of the columns.  An identity key it omits is generated after the
    context's last issued id in ``order_by`` order; an ``always`` identity refuses explicit
    ids, a ``serial`` one accepts them without advancing the counter.  Omitted columns get
    their defaults; columns given as null stay null.  ``carry`` names input columns that are
    not table columns but are kept in ``Mutation.rows`` (the inserted rows) for the caller.
    Without ``fit_lengths`` text stays exactly as given.  ``check`` refuses the whole batch if a
    row breaks a declared rule, unique values included.
    """
    ctx = ctx.next_statement()
    ident = spec.identity_column()
    added = rows
    last = ctx.last_id(spec.name)
    if ident is not None and ident.name in rows.columns:
        if ident.identity == "always":
            raise ValidationError(f"{spec.name}.{ident.name} is generated always; explicit ids refused")
    elif ident is not None:
        added = assign_ids(rows, ident.name, order_by or [c for c in rows.columns], last)
        # Counted from the checkpointed, numbered rows: no second pass over the input.
        ctx = ctx.with_last_id(spec.name, last + added.count())
    inserted = conform_schema(apply_defaults(added, spec, ctx), spec, fit_lengths, keep=carry)
    added = inserted.select(*spec.names)
    if check:
        _check_rows(added, spec, related, f"insert into {spec.name}")
        both = table.select(*spec.primary_key).unionByName(added.select(*spec.primary_key))
        require_valid(primary_key_rows(both, spec.primary_key), f"insert into {spec.name}")
        names = [*spec.primary_key, *spec.unique]
        _check_unique(added, table.select(*names).unionByName(added.select(*names)), spec,
                      f"insert into {spec.name}", spec.unique)
    changes = _feed(added, spec, ctx, "INSERT", None, _image(spec))
    next_table = conform_schema(table, spec, fit_lengths=False).unionByName(added)
    return Mutation(next_table, changes, ctx, rows=inserted)


def update_where(table: DataFrame, pred: Column, assignments: Mapping[str, Column],
                 spec: TableSpec, ctx: WriteContext, touch: bool = True, check: bool = False,
                 related: Mapping[str, DataFrame] | None = None) -> Mutation:
    """``UPDATE t SET c = expr, ... WHERE pred``.

    The predicate and every assignment see the row as it was before the write (one
    projection, not chained columns).  A row whose predicate is null is not updated.  With
    ``touch`` the last-modified column of every matched row is stamped with the context time,
    even when nothing changes and over any value the caller assigned.
    """
    ctx = ctx.next_statement()
    ident = spec.identity_column()
    if ident is not None and ident.identity == "always" and ident.name in assignments:
        raise ValidationError(f"{spec.name}.{ident.name} is generated always; it cannot be updated")
    matched = F.coalesce(pred, F.lit(False))
    values = dict(assignments)
    if touch and spec.last_modified:
        values[spec.last_modified] = now_literal(ctx, spec.column(spec.last_modified).dtype)
    typed = {c: v.cast(spec.column(c).spark_type) for c, v in values.items()}
    next_table = table.withColumns({c: F.when(matched, v).otherwise(F.col(c)) for c, v in typed.items()})
    hit = table.where(matched)
    if check:
        after = hit.withColumns(typed)
        _check_rows(after, spec, related, f"update of {spec.name}")
        if set(spec.primary_key) & set(typed):
            require_valid(primary_key_rows(next_table, spec.primary_key), f"update of {spec.name}")
        _check_unique(after, next_table, spec, f"update of {spec.name}",
                      [c for c in spec.unique if c in typed])
    changes = _feed(hit, spec, ctx, "UPDATE", _image(spec), _image(spec, typed))
    return Mutation(next_table, changes, ctx)


def delete_where(table: DataFrame, pred: Column, spec: TableSpec, ctx: WriteContext,
                 check: bool = False, children: Sequence[tuple[DataFrame, str]] = ()) -> Mutation:
    """``DELETE FROM t WHERE pred``; a row whose predicate is null stays.

    With ``check`` the delete fails if any of ``children`` (child rows and their reference
    column) still points at a removed row, since references never cascade.
    """
    ctx = ctx.next_statement()
    matched = F.coalesce(pred, F.lit(False))
    removed = table.where(matched)
    if check:
        pk = spec.primary_key[0]
        for child, column in children:
            blocking = check_referenced(child, removed, column, pk)
            require_valid(blocking.select(F.col(column).alias("referenced")), f"delete from {spec.name}")
    changes = _feed(removed, spec, ctx, "DELETE", _image(spec), None)
    return Mutation(table.where(~matched), changes, ctx)


def check_write(result: Mutation, spec: TableSpec, related: Mapping[str, DataFrame] | None = None,
                children: Sequence[tuple[DataFrame, str]] = ()) -> None:
    """Refuse a write that leaves a changed row with a broken rule, or a child without its parent.

    ``related`` holds the parents by table name, ``children`` rows that refer to the table and the
    column in which they do.  Only changed rows are checked, against the whole next table.
    """
    pk, what = spec.primary_key[0], f"write {result.ctx.stmt_seq} to {spec.name}"
    changed = result.changes.select(pk, "op")
    kept = result.table.join(changed.where("op <> 'DELETE'"), pk, "left_semi")
    _check_rows(kept, spec, related, what)
    require_valid(primary_key_rows(result.table.select(pk), pk).join(
        changed, pk, "left_semi").withColumn("rule", F.lit("primary_key")), what)
    _check_unique(kept, result.table, spec, what, spec.unique)
    for child, column in children:
        blocking = check_referenced(child, changed.where("op = 'DELETE'"), column, pk)
        require_valid(blocking.select(F.col(column).alias("referenced")), what)


def table_difference(before: DataFrame, after: DataFrame, spec: TableSpec, ctx: WriteContext) -> DataFrame:
    """The change feed of one statement that turns the table ``before`` into ``after``."""
    pk, columns = spec.primary_key[0], image_columns(spec)
    old, new = (rows.select(pk, F.struct(*columns).alias(name))
                for rows, name in ((before, "__old"), (after, "__new")))
    old_image, new_image = F.col("__old"), F.col("__new")
    both = old.join(new, pk, "full").where(~old_image.eqNullSafe(new_image))
    op = F.when(old_image.isNull(), "INSERT").when(new_image.isNull(), "DELETE").otherwise("UPDATE")
    return _feed(both, spec, ctx, op, old_image, new_image)


def percent_factor(pct) -> Decimal | None:
    """``1 + pct / 100`` as an exact decimal; at most six decimal places of ``pct``."""
    if pct is None:
        return None
    value = Decimal(str(pct))
    if value.as_tuple().exponent < -6:
        raise ValueError("percentage has more than six decimal places")
    return Decimal(1) + value / Decimal(100)


def adjust_prices(table: DataFrame, pred: Column, price_col: str, pct, spec: TableSpec,
                  ctx: WriteContext, check: bool = True,
                  related: Mapping[str, DataFrame] | None = None) -> Mutation:
    """Multiply the matched rows' prices by ``1 + pct/100``, exactly, rounded to the column.

    The product is computed in decimals and rounded half away from zero to the column scale;
    negative prices follow the same rule and a null ``pct`` sets the group's prices to null.
    A new price that overflows the column type fails the write before anything is returned.
    """
    dtype = spec.column(price_col).dtype
    factor = percent_factor(pct)
    raw = F.col(price_col) * (F.lit(factor) if factor is not None else F.lit(None).cast("decimal(12,6)"))
    if check:
        precision, scale = (int(x) for x in dtype[dtype.index("(") + 1:-1].split(","))
        probe = table.where(F.coalesce(pred, F.lit(False))).select(raw.alias("__new_price"))
        require_valid(check_numeric(probe, "__new_price", precision, scale), f"repricing of {spec.name}")
    new_price = money(raw, *(int(x) for x in dtype[dtype.index("(") + 1:-1].split(",")))
    return update_where(table, pred, {price_col: new_price}, spec, ctx, check=False, related=related)
