"""How soon one airport can be reached from another, changing flights as often as it takes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.ordered import ordered_extremes
from tablewright.plans.common import Tables
from tablewright.sources.datasets import write_new


def best_legs(flights: DataFrame, start: str) -> DataFrame:
    """The earliest arrival from ``origin`` at ``destination`` for whoever is ready at a given time.

    ``arrival`` holds for those ready after ``after`` (null: at any time) and up to ``until``.  There is
    one row for each ``day`` that this stretch touches, so that a lookup by day meets few of them.
    """
    pair = ["origin", "destination"]
    times = flights.groupBy(*pair, F.col("departure_time").alias("until")).agg(F.min("arrival_time").alias("own"))
    legs = ordered_extremes(times, ["until"], pair, max_before={"after": "until"}, min_after={"later": "own"})
    first = F.to_date(F.coalesce("after", F.lit(start).cast("timestamp_ntz")))
    return legs.select(*pair, "after", "until", F.least("own", "later").alias("arrival"),
                       F.explode(F.sequence(first, F.to_date("until"))).alias("day"))


def earliest_arrivals(spark: SparkSession, root: str, start: str = "2026-03-01 00:00:00",
                      changing_minutes: int = 60) -> DataFrame:
    """For each pair of airports, the earliest arrival of any journey and the fewest flights for it.

    Turn k finds the earliest arrivals with k flights, from those that turn k - 1 improved.  There are
    as many turns as the longest journey has flights; a turn handles one row for each pair of airports
    and onward route, however many flights there are.
    """
    t = Tables(spark, root)
    known = t.raw("airports").select(F.rtrim("airport_code").alias("code")).distinct()
    flights = (t.raw("flights").where("arrival_time > departure_time")
               .where(F.col("departure_time") >= F.lit(start).cast("timestamp_ntz"))
               .select(F.rtrim("origin_airport").alias("origin"), F.rtrim("destination_airport").alias("destination"),
                       "departure_time", "arrival_time"))
    for side in ("origin", "destination"):
        flights = flights.join(known.withColumnRenamed("code", side), side, "left_semi")
    legs = spark.read.parquet(write_new(best_legs(flights, start), "legs")).withColumnRenamed("origin", "airport")

    ready = known.select(F.col("code").alias("origin"), F.col("code").alias("airport"),
                         F.lit(start).cast("timestamp_ntz").alias("ready"))
    best = spark.createDataFrame([], "origin string, destination string, arrival_time timestamp_ntz, flights int")
    turn = 0
    while not ready.isEmpty():
        turn += 1
        onward = ready.withColumn("day", F.to_date("ready")).join(legs, ["airport", "day"]).where(
            (F.col("ready") <= F.col("until")) & F.coalesce(F.col("ready") > F.col("after"), F.lit(True)))
        reached = onward.where("origin <> destination").groupBy("origin", "destination").agg(
            F.min("arrival").alias("arrival"))
        better = F.coalesce(F.col("arrival") < F.col("arrival_time"), F.col("arrival").isNotNull())
        merged = best.join(reached, ["origin", "destination"], "full").select(
            "origin", "destination", F.when(better, F.col("arrival")).otherwise(F.col("arrival_time")).alias("arrival_time"),
            F.when(better, F.lit(turn)).otherwise(F.col("flights")).alias("flights"))
        best = spark.read.parquet(write_new(merged, "arrivals"))
        ready = best.where(F.col("flights") == turn).select(
            "origin", F.col("destination").alias("airport"),
            (F.col("arrival_time") + F.expr(f"INTERVAL {changing_minutes} MINUTES")).alias("ready"))
    return best
