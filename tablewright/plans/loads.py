"""Loading raw tables into their declared schemas, with quarantines and replaceable outputs.

A load collapses exact copies, conforms the rows to the declared types, validates every
declared rule (children against the *accepted* rows of their parents), writes accepted rows
and a quarantine of rejected rows with every broken rule, and reports the counts.  Outputs go
to a fixed target as versioned datasets (``sources.datasets``), so a rerun replaces the
earlier outputs without deleting anything and gives the same tables.  Accepted and rejected
rows leave in one write, split by outcome; the counts come from the written
files, in one aggregation per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.catalog import AIRLINES, AIRPORTS, BOOKINGS, COMMENTS, FLIGHTS, PASSENGERS, POSTS, USERS
from tablewright.operators.constraints import require_valid, validate, with_rules
from tablewright.operators.rows import distinct_rows
from tablewright.operators.schema import conform_schema
from tablewright.plans.common import Tables
from tablewright.session import work_root
from tablewright.sources.datasets import read_current, refuse_overlap, replace_datasets, replace_split
from tablewright.spec import TableSpec

REPORT_SCHEMA = "table_name string, rows_read bigint, rows_distinct bigint, rows_accepted bigint, rows_rejected bigint"


def load_tables(spark: SparkSession, root: str, target: str,
                plan: list[tuple[TableSpec, tuple[str, ...]]], fit_lengths: bool = True) -> DataFrame:
    """Load each table of ``plan`` (spec and parent names, parents first) into ``target``.

    Returns one report row per table: rows read, distinct, accepted and rejected.
    """
    t = Tables(spark, root)
    accepted: dict[str, DataFrame] = {}
    report = []
    for spec, parents in plan:
        raw = t.raw(spec.name)
        refuse_overlap(target, [raw])
        distinct = distinct_rows(raw, spec.primary_key)
        conformed = conform_schema(distinct, spec, fit_lengths=fit_lengths)
        checked = with_rules(conformed, spec, {p: accepted[p] for p in parents})
        outcome = F.when(F.size("rules") == 0, F.lit("accepted")).otherwise(F.lit("rejected"))
        written = replace_split(checked.withColumn("outcome", outcome), target, "outcome", {
            "accepted": (spec.name, spec.names),
            "rejected": (f"{spec.name}_quarantine", [*spec.names, "rules"]),
        })
        accepted[spec.name] = written["accepted"]
        counts = {r["outcome"]: r["n"] for r in
                  written[None].groupBy("outcome").agg(F.count(F.lit(1)).alias("n")).collect()}
        kept, dropped = counts.get("accepted", 0), counts.get("rejected", 0)
        report.append((spec.name, raw.count(), kept + dropped, kept, dropped))
    return spark.createDataFrame(report, REPORT_SCHEMA)


AIRLINE_PLAN = [(AIRLINES, ()), (AIRPORTS, ()), (FLIGHTS, ("airlines", "airports")),
                (PASSENGERS, ()), (BOOKINGS, ("flights", "passengers"))]

BLOG_PLAN = [(USERS, ()), (POSTS, ("users",)), (COMMENTS, ("posts", "users"))]


def load_airline_tables(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load airlines, airports, flights, passengers and bookings; report counts per table."""
    return load_tables(spark, root, target or f"{work_root(spark)}/airline_load", AIRLINE_PLAN)


def load_blog_tables(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load users, posts and comments; report counts per table."""
    return load_tables(spark, root, target or f"{work_root(spark)}/blog_load", BLOG_PLAN, fit_lengths=False)


def reload_dimensions(spark: SparkSession, frames: dict[str, DataFrame], specs: dict[str, TableSpec],
                      target: str, strict: bool = False) -> None:
    """Check all ``frames``, then replace their datasets at ``target`` together.

    A target holding any input file is refused before anything is written.  The broken rules found
    are written beside the datasets.  With ``strict`` any of them leaves all datasets as they were.
    """
    refuse_overlap(target, frames.values())
    replace_datasets({f"{name}_violations": validate(df, specs[name]) for name, df in frames.items()}, target)
    if strict:
        for name in frames:
            require_valid(read_current(spark, target, f"{name}_violations"), f"reload of {name}")
    replace_datasets(frames, target)


def reload_dimension_tables(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Replace the airlines and airports datasets at ``target`` twice; read airports back."""
    t = Tables(spark, root)
    dest = target or f"{work_root(spark)}/dimensions"
    frames = {"airlines": t.raw("airlines"), "airports": t.raw("airports")}
    specs = {"airlines": AIRLINES, "airports": AIRPORTS}
    for _ in range(2):
        reload_dimensions(spark, frames, specs, dest)
    return read_current(spark, dest, "airports")
