"""Reading tables and writing datasets: the only I/O in the library."""

from tablewright.sources.datasets import (
    read_current, refuse_overlap, replace_dataset, write_new,
)
from tablewright.sources.tables import read_table, table_path

__all__ = ["read_current", "read_table", "refuse_overlap", "replace_dataset", "table_path", "write_new"]
