"""tablewright: constraint, identity, mutation and audit jobs for related tables on Spark.

Parquet tables have no keys, checks, identity columns, triggers or UPDATE/DELETE. This package
supplies them as DataFrame jobs: declared schemas (``spec``), table-wide validation
(``operators.constraints``), generated ids and defaults (``operators.identity``), set-based
writes that yield the next table state (``operators.mutate``), change feeds turned into audit
logs (``operators.audit``) and change feeds folded into tables (``operators.changes``).
``plans`` holds the ready-made jobs over the airline, inventory and blog tables and
``streaming`` the Structured Streaming versions.
"""

from tablewright.session import build_session, work_root
from tablewright.spec import Column, ForeignKey, TableSpec, WriteContext

__all__ = ["Column", "ForeignKey", "TableSpec", "WriteContext", "build_session", "work_root"]
