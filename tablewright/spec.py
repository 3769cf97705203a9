"""Declared table schemas and the write context.

A ``TableSpec`` is what a ``CREATE TABLE`` statement declares: column types, required columns,
length limits, fixed-length codes, defaults, identity columns, allowed values, minimums,
primary and unique keys, foreign keys, the audited columns and the last-modified column.
Parquet enforces none of this; the operators in ``tablewright.operators`` do.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass, field, replace

from pyspark.sql.types import (
    BooleanType, DataType, DateType, DecimalType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampNTZType, TimestampType,
)

_SIMPLE_TYPES = {
    "bigint": LongType(), "int": IntegerType(), "string": StringType(), "date": DateType(),
    "timestamp": TimestampType(), "timestamp_ntz": TimestampNTZType(), "boolean": BooleanType(),
}


def parse_type(name: str) -> DataType:
    """The Spark type of a declared type name such as ``decimal(10,2)``."""
    found = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", name)
    if found:
        return DecimalType(int(found.group(1)), int(found.group(2)))
    return _SIMPLE_TYPES[name]


@dataclass(frozen=True)
class Column:
    """One declared column.

    ``length`` is the character limit of ``varchar(n)``/``char(n)``; ``fixed`` marks ``char(n)``,
    which is padded with blanks.  ``default`` is ``"now"``, ``"user"``, ``"today"`` or ``None``.
    ``identity`` is ``"serial"`` (explicit ids allowed) or ``"always"`` (explicit ids refused).
    ``alias`` prefixes the rule names this column produces (``<alias>_length`` and so on).
    """

    name: str
    dtype: str
    required: bool = False
    length: int | None = None
    fixed: bool = False
    default: str | None = None
    identity: str | None = None
    minimum: object = None
    allowed: tuple[str, ...] | None = None
    alias: str | None = None

    @property
    def rule_prefix(self) -> str:
        return self.alias or self.name

    @property
    def spark_type(self) -> DataType:
        return parse_type(self.dtype)


@dataclass(frozen=True)
class ForeignKey:
    """``column REFERENCES parent(parent_column)``.

    ``trim`` compares after trailing blanks are removed on both sides, as ``char(n)`` does.
    ``rule`` names the violation; it defaults to ``<alias>_fk`` of the child column.
    """

    column: str
    parent: str
    parent_column: str
    trim: bool = False
    rule: str | None = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    primary_key: tuple[str, ...]
    unique: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    audited: tuple[str, ...] = ()
    last_modified: str | None = None

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> StructType:
        return StructType([StructField(c.name, c.spark_type, True) for c in self.columns])

    def identity_column(self) -> Column | None:
        for c in self.columns:
            if c.identity:
                return c
        return None

    def fk_rule(self, fk: ForeignKey) -> str:
        return fk.rule or f"{self.column(fk.column).rule_prefix}_fk"


@dataclass(frozen=True)
class WriteContext:
    """Frozen session values for one write: the clock, the user and issued ids.

    ``now`` is one instant for the whole write, so an updated row and its audit row carry the
    same time.  ``last_ids`` holds the last issued id per table; ids are never reused, even
    after the row holding the largest id is deleted.  ``stmt_seq`` numbers the statements.
    """

    now: dt.datetime
    user: str = "tablewright"
    last_ids: dict[str, int] = field(default_factory=dict)
    stmt_seq: int = 0

    @property
    def today(self) -> dt.date:
        return self.now.date()

    @property
    def wall_clock(self) -> dt.datetime:
        """``now`` as a naive UTC value for ``timestamp_ntz`` columns."""
        if self.now.tzinfo is None:
            return self.now
        return self.now.astimezone(dt.timezone.utc).replace(tzinfo=None)

    def last_id(self, table: str) -> int:
        return self.last_ids.get(table, 0)

    def with_last_id(self, table: str, value: int) -> "WriteContext":
        return replace(self, last_ids={**self.last_ids, table: value})

    def next_statement(self) -> "WriteContext":
        return replace(self, stmt_seq=self.stmt_seq + 1)
