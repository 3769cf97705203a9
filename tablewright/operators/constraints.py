"""Declared constraints as table-wide validation jobs.

Parquet accepts ``NOT NULL`` without enforcing it and rejects keys, checks and references, so
each rule here is a job over a whole table that returns the offending rows.  A rule fails only
when its condition is false: a null status or price passes its check, and a null foreign key
passes its reference.  ``validate`` runs every rule of a table and returns one row per row and
broken rule.

Row rules (required, length, allowed values, minimum) are evaluated together in a single pass.
Key rules aggregate on the key with map-side partial aggregation, then join back with a semi
join, so a value held by a large share of rows does not gather in one task.  Reference rules
are anti joins of the non-null child keys against the parent keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.columns import exceeds_length, loose_text, rule_list
from tablewright.spec import TableSpec


#: Tasks over which the rows of one crowded value are spread when they meet its count.
SPREAD = 32


def _keys(key: Sequence[str] | str) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def join_groups(df: DataFrame, groups: DataFrame, names: Sequence[str], how: str = "inner") -> DataFrame:
    """Join ``df`` with its per-value ``groups`` on ``names``.

    Each group is repeated ``SPREAD`` times and the rows choose one by a hash of their other
    columns, so a value that many rows hold isn't joined in one task.
    """
    others = [c for c in df.columns if c not in names]
    slot = F.pmod(F.xxhash64(*others), F.lit(SPREAD)) if others else F.lit(0).cast("bigint")
    slots = F.sequence(F.lit(0).cast("bigint"), F.lit(SPREAD - 1).cast("bigint"))
    return (df.withColumn("__slot", slot)
              .join(groups.withColumn("__slot", F.explode(slots)), [*names, "__slot"], how).drop("__slot"))


def check_not_null(df: DataFrame, cols: Sequence[str], key: Sequence[str] | str) -> DataFrame:
    """One row per row and required column holding null: ``key..., column_name``.

    All columns are tested in one scan.  Empty strings and blanks are not null.
    """
    names = F.explode(rule_list({c: F.col(c).isNull() for c in cols})).alias("column_name")
    return df.select(*_keys(key), names)


def check_unique(df: DataFrame, cols: Sequence[str] | str, count_name: str = "holders") -> DataFrame:
    """Rows whose non-null value of ``cols`` is also held by another row, with the holder count.

    Comparison is exact; nulls never clash.
    """
    names = _keys(cols)
    present = df
    for c in names:
        present = present.where(F.col(c).isNotNull())
    dups = (present.groupBy(*names).agg(F.count(F.lit(1)).alias(count_name))
                   .where(F.col(count_name) > 1))
    return join_groups(present, dups, names)


def _lacks_key(keys: Sequence[str]) -> Column:
    nulls = [F.col(k).isNull() for k in keys]
    return F.greatest(*nulls) if len(nulls) > 1 else nulls[0]


def check_primary_key(df: DataFrame, key: Sequence[str] | str) -> DataFrame:
    """Key values that are null or held by two or more rows, with the number of rows.

    Returns ``key..., rows``; null keys form one group.
    """
    keys = _keys(key)
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    return counted.where((F.col("rows") > 1) | _lacks_key(keys))


def primary_key_rows(df: DataFrame, key: Sequence[str] | str) -> DataFrame:
    """The rows of ``df`` whose key is null or shared with another row."""
    keys = _keys(key)
    bad = check_primary_key(df, keys).select(*[F.col(k).alias(f"__bad_{k}") for k in keys])
    cond = [F.col(k).eqNullSafe(F.col(f"__bad_{k}")) for k in keys]
    return df.join(bad, cond, "left_semi")


def _key_match(child_col: Column, parent_col: Column, trim: bool) -> Column:
    if trim:
        return F.rtrim(child_col) == F.rtrim(parent_col)
    return child_col == parent_col


def check_foreign_key(child: DataFrame, parent: DataFrame, column: str, parent_column: str,
                      trim: bool = False) -> DataFrame:
    """Children whose non-null ``column`` matches no ``parent_column`` of ``parent``.

    With ``trim`` both sides are compared after trailing blanks are removed; case counts.
    """
    keys = parent.select(F.col(parent_column).alias("__parent_key")).where(F.col("__parent_key").isNotNull())
    candidates = child.where(F.col(column).isNotNull())
    return candidates.join(keys, _key_match(F.col(column), F.col("__parent_key"), trim), "left_anti")


def check_referenced(child: DataFrame, removed: DataFrame, column: str, removed_column: str) -> DataFrame:
    """Children that block removing the parent keys in ``removed``; nothing cascades.

    A null reference never blocks.
    """
    keys = removed.select(F.col(removed_column).alias("__removed_key")).where(F.col("__removed_key").isNotNull())
    return child.join(keys, F.col(column) == F.col("__removed_key"), "left_semi")


def check_allowed_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Rows whose non-null ``column`` is not exactly one of ``values``."""
    return df.where(~F.col(column).isin(list(values)))


def loose_clashes(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` equals another row's once case and surrounding blanks are ignored,
    where the group holds two or more exact spellings.

    Adds ``normalized``, ``holders`` (rows in the group) and ``spellings`` (distinct exact
    values).  Such rows pass an exact unique rule yet name the same thing.  The group counts
    combine map-side, and ``join_groups`` spreads the rows of a crowded group.
    """
    keyed = df.where(F.col(column).isNotNull()).withColumn("normalized", loose_text(column))
    groups = (keyed.groupBy("normalized")
                   .agg(F.count(F.lit(1)).alias("holders"), F.countDistinct(column).alias("spellings"))
                   .where(F.col("spellings") > 1))
    return join_groups(keyed, groups, ["normalized"])


def allowed_spellings(df: DataFrame, column: str, values: Sequence[str],
                      fixed: str = "allowed_value") -> DataFrame:
    """Rows whose ``column`` is not one of ``values`` exactly but is once case and surrounding
    blanks are ignored, with the allowed spelling in ``fixed``.

    These rows break the allowed-values rule only by spelling, so they can be corrected
    instead of rejected.  The lookup is a literal map, evaluated inside the scan's stage.
    """
    spelling = F.create_map(*[x for v in values for x in (F.lit(v.strip().lower()), F.lit(v))])
    matched = F.try_element_at(spelling, loose_text(column))
    return (df.where(~F.col(column).isin(list(values)))
              .withColumn(fixed, matched)
              .where(F.col(fixed).isNotNull()))


def check_minimum(df: DataFrame, column: str, minimum=0) -> DataFrame:
    """Rows whose ``column`` is below ``minimum``; the minimum itself and nulls pass."""
    return df.where(F.col(column) < F.lit(minimum))


def check_numeric(df: DataFrame, column: str, precision: int, scale: int) -> DataFrame:
    """Rows whose non-null number does not fit ``decimal(precision, scale)`` once rounded."""
    c = F.col(column)
    return df.where(c.isNotNull() & c.try_cast(f"decimal({precision},{scale})").isNull())


def row_rules(spec: TableSpec) -> dict[str, Column]:
    """Predicates, true when broken, of every per-row rule declared by ``spec``.

    Rule names are ``<prefix>_required``, ``<prefix>_length``, ``<prefix>_minimum`` and, for an
    allowed-values check, the prefix itself; the prefix is the column's alias or name.
    """
    rules: dict[str, Column] = {}
    for c in spec.columns:
        col = F.col(c.name)
        if c.required and c.name not in spec.primary_key:
            rules[f"{c.rule_prefix}_required"] = col.isNull()
        if c.length is not None:
            rules[f"{c.rule_prefix}_length"] = exceeds_length(col, c.length)
        if c.minimum is not None:
            rules[f"{c.rule_prefix}_minimum"] = col < F.lit(c.minimum)
        if c.allowed is not None:
            rules[c.rule_prefix] = ~col.isin(list(c.allowed))
    return rules


def row_rule_violations(df: DataFrame, spec: TableSpec, key: Sequence[str] | str | None = None,
                        rules: Mapping[str, Column] | None = None) -> DataFrame:
    """``key..., rule`` for every row rule broken, in one scan of ``df``."""
    keys = _keys(key or spec.primary_key)
    chosen = dict(rules if rules is not None else row_rules(spec))
    if not chosen:
        return df.select(*keys, F.lit(None).cast("string").alias("rule")).where(F.lit(False))
    return df.select(*keys, F.explode(rule_list(chosen)).alias("rule"))


def validate(df: DataFrame, spec: TableSpec, related: Mapping[str, DataFrame] | None = None,
             primary_key: bool = True, unique: bool = True,
             rules: Mapping[str, Column] | None = None) -> DataFrame:
    """Every declared rule of ``spec`` over ``df``: one row ``key..., rule`` per broken rule.

    ``df`` should hold distinct rows (see ``distinct_rows``); exact copies would otherwise
    break the key.  ``related`` maps parent table names to their rows; references to a parent
    that is not given are not checked.  Key rules are ``primary_key`` and
    ``<prefix>_unique``; reference rules are ``<prefix>_fk``.
    """
    keys = list(spec.primary_key)
    parts = [row_rule_violations(df, spec, keys, rules)]
    if primary_key:
        parts.append(primary_key_rows(df, keys).select(*keys, F.lit("primary_key").alias("rule")))
    if unique:
        for u in spec.unique:
            prefix = spec.column(u).rule_prefix
            parts.append(check_unique(df.select(*keys, u), u).select(*keys, F.lit(f"{prefix}_unique").alias("rule")))
    for fk in spec.foreign_keys:
        parent = (related or {}).get(fk.parent)
        if parent is None:
            continue
        bad = check_foreign_key(df, parent, fk.column, fk.parent_column, fk.trim)
        parts.append(bad.select(*keys, F.lit(spec.fk_rule(fk)).alias("rule")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def with_rules(df: DataFrame, spec: TableSpec, related: Mapping[str, DataFrame] | None = None,
               primary_key: bool = True, unique: bool = True,
               rules: Mapping[str, Column] | None = None, column: str = "rules") -> DataFrame:
    """``df`` with an array ``column`` of the rules each row breaks, ascending, each once.

    Unlike ``validate`` this keeps row identity, so two distinct rows sharing a key each carry
    their own rules.  The key rule counts each key's rows where they are: ``distinct_rows`` leaves
    ``df`` partitioned by key, so no row moves for it.  Unique and reference rules become flags
    from left joins against small per-key tables (duplicate values, unique parent keys); none
    multiplies a row.
    """
    keys = list(spec.primary_key)
    chosen = dict(rules if rules is not None else row_rules(spec))
    out = df
    flags: dict[str, Column] = {}
    if primary_key:
        holders = F.count(F.lit(1)).over(Window.partitionBy(*keys))
        out = out.withColumn("__pk_broken", (holders > 1) | _lacks_key(keys))
        flags["primary_key"] = F.col("__pk_broken")
    if unique:
        for i, u in enumerate(spec.unique):
            dup = (df.where(F.col(u).isNotNull()).groupBy(u).agg(F.count(F.lit(1)).alias("__n"))
                     .where(F.col("__n") > 1).select(u, F.lit(True).alias(f"__u{i}_dup")))
            out = join_groups(out, dup, [u], "left")
            flags[f"{spec.column(u).rule_prefix}_unique"] = F.col(f"__u{i}_dup").isNotNull()
    for i, fk in enumerate(spec.foreign_keys):
        parent = (related or {}).get(fk.parent)
        if parent is None:
            continue
        pk = F.rtrim(F.col(fk.parent_column)) if fk.trim else F.col(fk.parent_column)
        parent_keys = parent.select(pk.alias(f"__fk{i}")).where(F.col(f"__fk{i}").isNotNull())
        if fk.trim:  # only exact keys are sure to be unique
            parent_keys = parent_keys.distinct()
        child = F.rtrim(F.col(fk.column)) if fk.trim else F.col(fk.column)
        out = out.join(parent_keys.withColumn(f"__fk{i}_hit", F.lit(True)), child == F.col(f"__fk{i}"), "left")
        flags[spec.fk_rule(fk)] = F.col(fk.column).isNotNull() & F.col(f"__fk{i}_hit").isNull()
    # Listed last, so that the joins above move no arrays.
    lists = [rule_list(found) for found in (chosen, flags) if found] or [F.array().cast("array<string>")]
    out = out.withColumn(column, F.array_sort(F.array_distinct(F.concat(*lists))))
    return out.select(*df.columns, column)


class ValidationError(ValueError):
    """A strict write found broken rules; nothing was written."""


def require_valid(violations: DataFrame, what: str) -> None:
    """Raise ``ValidationError`` when ``violations`` has any row (strict mode)."""
    sample = violations.limit(5).collect()
    if sample:
        shown = ", ".join(str(r.asDict()) for r in sample)
        raise ValidationError(f"{what}: rules broken, nothing written (first: {shown})")
