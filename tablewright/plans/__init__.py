"""Ready-made jobs over the airline, inventory and blog tables.

Each job is a function ``(spark, root, **parameters) -> DataFrame`` where ``root`` is the folder
holding one Parquet dataset per table.
"""

from pathlib import Path

_SQL = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """DuckDB SQL stating what each job returns, over views named like the tables.

    Keyed by job name; jobs whose result depends on the write time or is an estimate have none.
    """
    return {p.stem: p.read_text() for p in sorted(_SQL.glob("*.sql"))}
