"""What the airline and blog tables' references mean for removing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.catalog import AIRLINES, AIRPORTS, BOOKINGS, COMMENTS, FLIGHTS, PASSENGERS, POSTS, USERS
from tablewright.operators.references import count_dependents
from tablewright.plans.common import Tables

#: All tables with declared references between them, parents first.
REFERENCED = (AIRLINES, AIRPORTS, FLIGHTS, PASSENGERS, BOOKINGS, USERS, POSTS, COMMENTS)


def removal_impact(spark: SparkSession, root: str) -> DataFrame:
    """For every row that others depend on, how many rows of each table would have to go with it."""
    t = Tables(spark, root)
    return count_dependents({spec.name: t.raw(spec.name) for spec in REFERENCED}, REFERENCED)
