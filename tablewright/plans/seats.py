"""Selling the seats that flights have: parties booked together, and places for those who wait.

Both jobs serve requests one after the other, yet no task has to: whether a request is served follows
from which requests come before it, and that is found for all of them at once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.catalog import BOOKINGS
from tablewright.operators.identity import assign_ids
from tablewright.operators.ordered import ordered_extremes
from tablewright.operators.rows import drop_copies
from tablewright.plans.common import Tables, max_value, write_context
from tablewright.session import new_location
from tablewright.sources.datasets import write_new
from tablewright.sources.growing import GrowingTable, run_name

PARTY = ["flight_id", "passenger_id"]


def has_seat(seat: Column, rows: Column, letters: Column) -> Column:
    """Whether ``seat`` is a number from 1 to ``rows`` followed by one of ``letters``."""
    def fits(letter: Column) -> Column:
        number = F.left(seat, F.greatest(F.length(seat) - F.length(letter), F.lit(0)))
        return seat.endswith(letter) & number.rlike("^[1-9][0-9]*$") & (number.try_cast("bigint") <= rows)

    return F.coalesce(F.exists(letters, lambda letter: F.coalesce(fits(letter), F.lit(False))), F.lit(False))


def settle_parties(asked: DataFrame) -> DataFrame:
    """The parties that get all their seats when each is served in order of its ``turn``.

    ``asked`` holds ``PARTY``, ``turn`` and ``seat``, one row per seat.  A party that comes first for
    every seat it asks for is sure of them; whoever asked for one of these seats too is out.  Without
    both, others come first, and so on until nobody is left.
    """
    spark, seat, accepted = asked.sparkSession, ["flight_id", "seat"], None
    while not asked.isEmpty():
        first = asked.groupBy(*seat).agg(F.min("turn").alias("first"))
        sure = (asked.join(first, seat).groupBy(*PARTY)
                .agg(F.bool_and(F.col("turn") == F.col("first")).alias("sure")).where("sure").select(*PARTY))
        sure = spark.read.parquet(write_new(sure, "sure_parties"))
        taken = asked.join(sure, PARTY, "left_semi").select(*seat)
        settled = asked.join(taken, seat, "left_semi").select(*PARTY).distinct()
        asked = spark.read.parquet(write_new(asked.join(settled, PARTY, "left_anti"), "open_parties"))
        accepted = sure if accepted is None else accepted.unionByName(sure)
    return asked.select(*PARTY) if accepted is None else accepted


def book_parties(spark: SparkSession, root: str, run_date: dt.date | None = None, target: str | None = None,
                 run: str | None = None) -> DataFrame:
    """Book each passenger's requests for a flight as one call: all its seats or none.

    Parties take turns by their earliest request.  One is refused if its passenger or flight is
    unknown, if the flight lacks a seat, or if a confirmed booking or an earlier party holds it.
    Appends a Confirmed booking for each seat sold and the refused parties with their reasons to tables
    at ``target``, by default new ones.
    """
    t = Tables(spark, root)
    day, name = run_date or write_context().today, run_name(target, run)
    requests = t.raw("booking_requests").where(
        "passenger_id is not null and flight_id is not null and seat_number is not null")
    asked = requests.groupBy(*PARTY, F.trim("seat_number").alias("seat")).agg(
        F.min(F.struct("requested_at", "request_id")).alias("asked_at"))
    turns = asked.groupBy(*PARTY).agg(F.min("asked_at").alias("turn"))
    maps = t.raw("seat_maps").distinct()
    held = t.raw("bookings").where("status = 'Confirmed' and seat_number is not null").select(
        "flight_id", F.trim("seat_number").alias("seat"), F.lit(True).alias("held")).distinct()
    seats = (asked.join(maps, "flight_id", "left").join(held, ["flight_id", "seat"], "left")
             .join(t.raw("flights").select("flight_id", F.lit(True).alias("flies")), "flight_id", "left")
             .select(*PARTY, "seat", "flies", "held",
                     has_seat(F.col("seat"), F.col("seat_rows"), F.col("seat_letters")).alias("exists")))
    reasons = F.array_compact(F.array(
        F.when(F.first("flies").isNull(), "flight_fk"), F.when(~F.bool_and("exists"), "seat_unknown"),
        F.when(F.bool_or("held"), "seat_held")))
    parties = (seats.groupBy(*PARTY).agg(F.count(F.lit(1)).alias("seats"), reasons.alias("reasons"))
               .join(turns, PARTY)
               .join(t.raw("passengers").select("passenger_id", F.lit(True).alias("known")), "passenger_id", "left")
               .withColumn("reasons", F.when(F.col("known").isNull(), F.array_append("reasons", "passenger_fk"))
                           .otherwise(F.col("reasons"))).drop("known"))
    parties = spark.read.parquet(write_new(parties, "parties"))
    wanted = asked.join(parties.where(F.size("reasons") == 0).select(*PARTY, "turn"), PARTY).select(
        *PARTY, "turn", "seat")
    wanted = spark.read.parquet(write_new(wanted, "wanted_seats"))
    accepted = settle_parties(wanted)

    base = target or new_location(spark, "party_bookings")
    judged = parties.join(accepted.withColumn("accepted", F.lit(True)), PARTY, "left").withColumn(
        "accepted", F.coalesce("accepted", F.lit(False)))
    refused = judged.where("not accepted").select(*PARTY, "seats", F.when(
        F.size("reasons") == 0, F.array(F.lit("seat_taken"))).otherwise(F.col("reasons")).alias("reasons"))

    def build(last: int) -> DataFrame:
        GrowingTable(spark, f"{base}/refused").append(name, lambda _: refused)
        sold = wanted.join(accepted, PARTY, "left_semi").withColumns({
            "booking_date": F.lit(day).cast("date"), "status": F.lit("Confirmed"), "seat_number": F.col("seat")})
        return assign_ids(sold, "booking_id", ["turn", "seat"], last).select(*BOOKINGS.names)

    GrowingTable(spark, f"{base}/bookings").append(
        name, build, "booking_id", max_value(t.raw("bookings"), "booking_id"))
    return judged.select(*PARTY, "seats", "accepted")


def clear_waitlists(spark: SparkSession, root: str) -> DataFrame:
    """Give waitlisted bookings the free places of their own flight or of later ones on its route.

    On each route those who wait form a queue, which every flight serves from the front as far as its
    places go.  How many have been served after a flight follows from running sums and a running
    maximum, as places that nobody was left to take stay empty.  Writes the next bookings.
    """
    t = Tables(spark, root)
    bookings = drop_copies(t.raw("bookings"), "booking_id")
    letters = F.size(F.array_distinct(F.array_compact("seat_letters")))
    places = t.raw("seat_maps").distinct().select("flight_id", (F.col("seat_rows").cast("bigint") * letters).alias("places"))
    counts = bookings.groupBy("flight_id").agg(F.count_if(F.col("status") == "Confirmed").alias("confirmed"),
                                               F.count_if(F.col("status") == "Waitlisted").alias("waiting"))
    route, order = ["origin", "destination"], ["departure_time", "flight_id"]
    flights = (t.raw("flights").select(*order, F.rtrim("origin_airport").alias("origin"),
                                       F.rtrim("destination_airport").alias("destination"))
               .where("departure_time is not null and origin is not null and destination is not null")
               .join(places, "flight_id", "left").join(counts, "flight_id", "left")
               .select(*route, *order, F.coalesce("waiting", F.lit(0)).alias("waiting"),
                       F.greatest(F.coalesce("places", F.lit(0)) - F.coalesce("confirmed", F.lit(0)),
                                  F.lit(0)).alias("places")))
    sums = ordered_extremes(flights, order, route, sum_before={"queued": "waiting", "offered": "places"})
    empty = F.col("offered") + F.col("places") - F.col("queued") - F.col("waiting")
    turns = ordered_extremes(sums.withColumn("empty", empty), order, route, max_before={"left_empty": "empty"})
    before = F.greatest(F.coalesce("left_empty", F.lit(0)), F.lit(0))
    served = turns.select(*route, F.col("flight_id").alias("new_flight_id"),
                          (F.col("offered") - before).alias("from"),
                          (F.col("offered") + F.col("places") - F.greatest(before, F.col("empty"))).alias("to"))
    taken = served.where("`to` > `from`").select(*route, "new_flight_id", F.explode(
        F.sequence(F.col("from") + 1, F.col("to"))).alias("position"))
    waiting = bookings.where("status = 'Waitlisted'").join(flights.select(*route, *order), "flight_id").select(
        "booking_id", *route, *order, F.lit(1).alias("one"))
    queue = ordered_extremes(waiting, [*order, "booking_id"], route, sum_before={"ahead": "one"}).withColumn(
        "position", F.col("ahead") + 1)
    moved = queue.join(taken, [*route, "position"], "left").select("booking_id", "flight_id", "new_flight_id")
    moved = spark.read.parquet(write_new(moved, "cleared_waitlists"))
    found = moved.where("new_flight_id is not null").select("booking_id", "new_flight_id")
    seated = F.col("new_flight_id").isNotNull()
    write_new(bookings.join(found, "booking_id", "left").withColumns({
        "flight_id": F.coalesce("new_flight_id", "flight_id"),
        "status": F.when(seated, "Confirmed").otherwise(F.col("status"))}).select(*BOOKINGS.names), "bookings")
    return moved
