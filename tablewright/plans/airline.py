"""Jobs over the airline tables: airlines, airports, flights, passengers, bookings and
booking requests.

Every function takes the session and the folder holding the tables and returns a DataFrame.
Jobs that write (next table states, rejects) write below the session's work folder and return
what they wrote, read back.  ``flights`` and ``passengers`` grow with the bookings, so their
joins are left to Spark's size-based choice and adaptive skew handling; only ``airlines`` and
``airports``, which have a fixed size, are broadcast, and only after their size is checked.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.catalog import AIRLINES, AIRPORTS, BOOKING_STATUSES, BOOKINGS, FLIGHTS, PASSENGERS
from tablewright.functions.columns import as_text, duration, exceeds_length, loose_text, price_category
from tablewright.operators.constraints import (
    allowed_spellings, check_allowed_values, check_foreign_key, check_numeric, check_referenced,
    check_unique, join_groups, loose_clashes, row_rules, validate,
)
from tablewright.operators.identity import assign_ids
from tablewright.operators.mutate import adjust_prices, delete_where, update_where
from tablewright.operators.ordered import ordered_extremes
from tablewright.operators.rows import count_where, drop_copies, filter_eq, keyed_lookup
from tablewright.operators.schema import conform_schema
from tablewright.plans.common import (
    Tables, max_value, write_context,
)
from tablewright.session import new_location
from tablewright.sources.datasets import write_new
from tablewright.sources.growing import GrowingTable, run_name

# ---------------------------------------------------------------- flight reports


def flight_duration_report(spark: SparkSession, root: str) -> DataFrame:
    """Each flight's scheduled duration, arrival minus departure, signed."""
    f = Tables(spark, root).raw("flights")
    return f.select("flight_id", "flight_number",
                    duration("departure_time", "arrival_time").alias("duration"))


def flight_duration_by_number(spark: SparkSession, root: str, number: str = "MB1430") -> DataFrame:
    """Durations of the flights carrying one flight number, matched exactly."""
    f = filter_eq(Tables(spark, root).raw("flights"), "flight_number", number)
    return f.select("flight_id", "flight_number",
                    duration("departure_time", "arrival_time").alias("duration"))


def flight_price_categories(spark: SparkSession, root: str) -> DataFrame:
    """Every flight's base price banded into Budget, Standard or Premium."""
    f = Tables(spark, root).raw("flights")
    return f.select("flight_id", "flight_number", "base_price",
                    price_category("base_price").alias("category"))


def arrival_before_departure(spark: SparkSession, root: str) -> DataFrame:
    """Flights scheduled to arrive before they depart (negative durations)."""
    f = Tables(spark, root).raw("flights")
    return (f.where(F.col("arrival_time") < F.col("departure_time"))
             .select("flight_id", "departure_time", "arrival_time"))


def airline_fares(spark: SparkSession, root: str, airline: int = 1) -> DataFrame:
    """Flight numbers and base prices of one airline's flights."""
    f = filter_eq(Tables(spark, root).raw("flights"), "airline_id", airline)
    return f.select("flight_id", "flight_number", "base_price")


def departures_per_airport_day(spark: SparkSession, root: str) -> DataFrame:
    """Departing flights per origin airport (trailing blanks cut) and calendar day."""
    f = Tables(spark, root).raw("flights")
    return (f.groupBy(F.rtrim("origin_airport").alias("origin_airport"),
                      F.to_date("departure_time").alias("departure_date"))
             .agg(F.count(F.lit(1)).alias("flights")))


def flights_per_route(spark: SparkSession, root: str) -> DataFrame:
    """Flights per directed origin and destination pair (trailing blanks cut)."""
    f = Tables(spark, root).raw("flights")
    return (f.groupBy(F.rtrim("origin_airport").alias("origin_airport"),
                      F.rtrim("destination_airport").alias("destination_airport"))
             .agg(F.count(F.lit(1)).alias("flights")))


def category_counts_per_airline(spark: SparkSession, root: str) -> DataFrame:
    """Flights per airline and price category."""
    f = Tables(spark, root).raw("flights")
    return (f.groupBy("airline_id", price_category("base_price").alias("category"))
             .agg(F.count(F.lit(1)).alias("flights")))


# ---------------------------------------------------------------- booking reports


def flight_booking_count(spark: SparkSession, root: str, flight: int | None = 1) -> DataFrame:
    """Bookings of one flight, any status; always one row."""
    b = Tables(spark, root).raw("bookings").where(F.col("flight_id") == F.lit(flight))
    counted = count_where(drop_copies(b.select("booking_id"), "booking_id"), None, "bookings")
    return counted.select(F.lit(flight).cast("bigint").alias("flight_id"), "bookings")


def booking_flight_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each booking with its flight's number, departure and base price, looked up by key."""
    t = Tables(spark, root)
    b = t.distinct("bookings").select("booking_id", "flight_id")
    return keyed_lookup(b, t.raw("flights"), "flight_id", "flight_id",
                        ["flight_number", "departure_time", "base_price"])


def booking_details(spark: SparkSession, root: str) -> DataFrame:
    """Each booking with flight number, departure, duration, price category and passenger."""
    t = Tables(spark, root)
    b = t.distinct("bookings").select("booking_id", "flight_id", "passenger_id", "status")
    flights = t.raw("flights").select(
        "flight_id", "flight_number", "departure_time", "base_price",
        duration("departure_time", "arrival_time").alias("duration"))
    with_flight = keyed_lookup(b, flights, "flight_id", "flight_id",
                               ["flight_number", "departure_time", "duration", "base_price"])
    both = keyed_lookup(with_flight, t.raw("passengers"), "passenger_id", "passenger_id",
                        ["first_name", "last_name"])
    return both.select("booking_id", "flight_number", "departure_time", "duration",
                       price_category("base_price").alias("category"),
                       "first_name", "last_name", "status")


def bookings_after_departure(spark: SparkSession, root: str) -> DataFrame:
    """Bookings dated after their flight's departure day."""
    t = Tables(spark, root)
    b = t.raw("bookings").select("booking_id", "flight_id", "booking_date")
    f = t.raw("flights").select("flight_id", "departure_time")
    late = (b.join(f, "flight_id")
             .where(F.col("booking_date") > F.to_date("departure_time"))
             .select("booking_id", "flight_id", "booking_date", "departure_time"))
    return drop_copies(late, "booking_id")


def passenger_itinerary(spark: SparkSession, root: str, passenger: int = 1) -> DataFrame:
    """One passenger's bookings with flight details, by departure (nulls last), then id."""
    t = Tables(spark, root)
    b = filter_eq(t.raw("bookings"), "passenger_id", passenger)
    b = b.dropDuplicates().select("booking_id", "flight_id", "status")
    out = keyed_lookup(b, t.raw("flights"), "flight_id", "flight_id",
                       ["flight_number", "origin_airport", "destination_airport", "departure_time"])
    return (out.select("booking_id", "flight_id", "flight_number", "origin_airport",
                       "destination_airport", "departure_time", "status")
               .orderBy(F.col("departure_time").asc_nulls_last(), F.col("booking_id").asc()))


def _status_counts() -> list:
    return [F.count(F.lit(1)).alias("bookings")] + [
        F.count(F.when(F.col("status") == s, F.lit(1))).alias(s.lower()) for s in BOOKING_STATUSES]


def bookings_per_flight(spark: SparkSession, root: str) -> DataFrame:
    """Each flight's bookings in total and per allowed status; flights without bookings get 0."""
    t = Tables(spark, root)
    counts = t.distinct("bookings").groupBy("flight_id").agg(*_status_counts())
    flights = t.raw("flights").select("flight_id")
    out = flights.join(counts, "flight_id", "left")
    return out.select("flight_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                     for c in ("bookings", "confirmed", "cancelled", "waitlisted")])


def passenger_booking_counts(spark: SparkSession, root: str) -> DataFrame:
    """Each passenger's bookings and distinct flights; passengers without bookings get 0.

    The distinct-flight count aggregates on (passenger, flight) first, map-side, so the
    passenger holding a large share of all bookings is spread over many tasks.
    """
    t = Tables(spark, root)
    known = (t.raw("bookings").where(F.col("passenger_id").isNotNull())
              .select("booking_id", "passenger_id", "flight_id"))
    counts = (drop_copies(known, "booking_id")
               .groupBy("passenger_id")
               .agg(F.count(F.lit(1)).alias("bookings"), F.countDistinct("flight_id").alias("flights")))
    out = t.raw("passengers").select("passenger_id").join(counts, "passenger_id", "left")
    return out.select("passenger_id", F.coalesce("bookings", F.lit(0)).cast("bigint").alias("bookings"),
                      F.coalesce("flights", F.lit(0)).cast("bigint").alias("flights"))


def airline_booking_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bookings per airline of the booked flight; unknown flights fall in the null group."""
    t = Tables(spark, root)
    b = t.distinct("bookings").select("booking_id", "flight_id", "status")
    with_airline = keyed_lookup(b, t.raw("flights"), "flight_id", "flight_id", ["airline_id"])
    return (with_airline.groupBy("airline_id")
            .agg(F.count(F.lit(1)).alias("bookings"),
                 F.count(F.when(F.col("status") == "Confirmed", F.lit(1))).alias("confirmed")))


def airline_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Confirmed bookings and their fares summed per airline of the booked flight.

    A booking's fare is its flight's base price.  Bookings of unknown flights fall in the null
    airline group; a null price adds nothing to the sum but the booking still counts.  The sum
    is exact (``decimal(20,2)``) and combines map-side, so the busiest airline is spread over
    many tasks.
    """
    t = Tables(spark, root)
    b = drop_copies(t.raw("bookings").where(F.col("status") == "Confirmed").select("booking_id", "flight_id"),
                    "booking_id")
    priced = keyed_lookup(b, t.raw("flights"), "flight_id", "flight_id", ["airline_id", "base_price"])
    return (priced.groupBy("airline_id")
                  .agg(F.count(F.lit(1)).alias("confirmed"),
                       F.sum("base_price").cast("decimal(20,2)").alias("revenue")))


def category_booking_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bookings by the price category of the booked flight."""
    t = Tables(spark, root)
    b = t.distinct("bookings").select("booking_id", "flight_id")
    priced = keyed_lookup(b, t.raw("flights"), "flight_id", "flight_id", ["base_price"])
    return (priced.groupBy(price_category("base_price").alias("category"))
                  .agg(F.count(F.lit(1)).alias("bookings")))


def seat_clash_report(spark: SparkSession, root: str) -> DataFrame:
    """Seats held by two or more confirmed bookings on the same flight."""
    b = Tables(spark, root).raw("bookings")
    held = drop_copies(b.where((F.col("status") == "Confirmed") & F.col("flight_id").isNotNull()
                               & F.col("seat_number").isNotNull()), "booking_id")
    return (held.groupBy("flight_id", "seat_number").agg(F.count(F.lit(1)).alias("confirmed"))
                .where(F.col("confirmed") > 1))


def overlapping_passenger_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Confirmed bookings whose flight overlaps another confirmed flight of the same passenger.

    Booking checks neither a passenger's other flights nor their times, so one passenger can
    hold seats on flights that are in the air together.  Take a passenger's confirmed flights in
    order of departure, then flight id: a flight clashes with an earlier one when it departs
    before the latest arrival among the earlier ones, and with a later one when the next
    departure comes before its own arrival.  Every booking of every such flight is listed,
    without forming the pairs; several seats on one flight don't clash.  Bookings with an unknown flight, passenger or time are left out.
    """
    t = Tables(spark, root)
    held = drop_copies(t.raw("bookings")
                        .where((F.col("status") == "Confirmed") & F.col("passenger_id").isNotNull())
                        .select("booking_id", "passenger_id", "flight_id"), "booking_id")
    times = (t.raw("flights").where(F.col("departure_time").isNotNull() & F.col("arrival_time").isNotNull())
              .select("flight_id", "departure_time", "arrival_time"))
    trips = held.select("passenger_id", "flight_id").distinct().join(times, "flight_id")
    scanned = ordered_extremes(trips, ["departure_time", "flight_id"], ["passenger_id"],
                               max_before={"earlier_arrival": "arrival_time"},
                               min_after={"next_departure": "departure_time"})
    with_earlier = F.coalesce(F.col("departure_time") < F.col("earlier_arrival"), F.lit(False))
    with_later = F.coalesce(F.col("next_departure") < F.col("arrival_time"), F.lit(False))
    clashing = scanned.where(with_earlier | with_later).select(
        "passenger_id", "flight_id", "departure_time", "arrival_time",
        with_earlier.alias("clashes_with_earlier"), with_later.alias("clashes_with_later"))
    return held.join(clashing, ["passenger_id", "flight_id"]).select(
        "passenger_id", "booking_id", "flight_id", "departure_time", "arrival_time",
        "clashes_with_earlier", "clashes_with_later")


def approx_distinct_passengers_per_flight(spark: SparkSession, root: str,
                                          sketch_bits: int = 14) -> DataFrame:
    """Estimated distinct passengers per flight, by sketches of 2**``sketch_bits`` buckets.

    The standard error is about 1%, and a flight with few passengers has a small, exact sketch.
    Copies need no removal: a sketch counts a repeated passenger once.
    """
    b = Tables(spark, root).raw("bookings")
    known = b.where(F.col("flight_id").isNotNull() & F.col("passenger_id").isNotNull())
    return (known.groupBy("flight_id")
                 .agg(F.hll_sketch_estimate(F.hll_sketch_agg("passenger_id", sketch_bits))
                       .cast("double").alias("passengers")))


# ---------------------------------------------------------------- checks


def check_fk_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Bookings pointing to a flight or passenger that does not exist."""
    t = Tables(spark, root)
    b = t.raw("bookings")
    parts = []
    for column, parent in (("flight_id", t.raw("flights")), ("passenger_id", t.raw("passengers"))):
        bad = drop_copies(check_foreign_key(b, parent, column, column), "booking_id")
        parts.append(bad.select("booking_id", F.lit(column).alias("column_name"),
                                F.col(column).alias("value")))
    return parts[0].unionByName(parts[1])


def check_fk_flights(spark: SparkSession, root: str) -> DataFrame:
    """Flights whose airline or airports do not exist (codes compared without trailing blanks)."""
    t = Tables(spark, root)
    f = t.raw("flights")
    airlines = t.raw("airlines")
    airports = t.raw("airports")
    parts = [check_foreign_key(f, airlines, "airline_id", "airline_id")
             .select("flight_id", F.lit("airline_id").alias("column_name"), as_text("airline_id").alias("value"))]
    for column in ("origin_airport", "destination_airport"):
        bad = check_foreign_key(f, airports, column, "airport_code", trim=True)
        parts.append(bad.select("flight_id", F.lit(column).alias("column_name"), F.col(column).alias("value")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def check_referenced_airline_removal(spark: SparkSession, root: str,
                                     removed: DataFrame | None = None) -> DataFrame:
    """Flights that block removing airlines (by default those with over-long names)."""
    t = Tables(spark, root)
    if removed is None:
        removed = t.raw("airlines").where(exceeds_length("airline_name", 100)).select("airline_id")
    blocking = check_referenced(t.raw("flights"), removed, "airline_id", "airline_id")
    return blocking.select("flight_id", "airline_id")


def check_referenced_flight_removal(spark: SparkSession, root: str,
                                    removed: DataFrame | None = None) -> DataFrame:
    """Bookings that block removing flights (by default airline 1 before 2026-03-01)."""
    t = Tables(spark, root)
    if removed is None:
        removed = (t.raw("flights")
                   .where((F.col("airline_id") == 1)
                          & (F.col("departure_time") < F.lit("2026-03-01 00:00:00").cast("timestamp_ntz")))
                   .select("flight_id"))
    blocking = check_referenced(t.raw("bookings"), removed, "flight_id", "flight_id")
    return drop_copies(blocking.select("booking_id", "flight_id"), "booking_id")


def check_booking_status(spark: SparkSession, root: str) -> DataFrame:
    """Bookings whose non-null status is not exactly an allowed value."""
    b = Tables(spark, root).raw("bookings")
    bad = check_allowed_values(b, "status", BOOKING_STATUSES).select("booking_id", "status")
    return drop_copies(bad, "booking_id")


def check_fare_precision(spark: SparkSession, root: str, precision: int = 5, scale: int = 2) -> DataFrame:
    """Base prices that would not fit ``decimal(precision, scale)``."""
    f = Tables(spark, root).raw("flights")
    return check_numeric(f, "base_price", precision, scale).select("flight_id", "base_price")


def check_unique_emails(spark: SparkSession, root: str) -> DataFrame:
    """Passengers whose email is also held by another passenger, exactly."""
    p = Tables(spark, root).raw("passengers")
    return check_unique(p.select("passenger_id", "email"), "email").select("passenger_id", "email", "holders")


def validate_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Every declared rule of bookings, one row per booking and broken rule."""
    t = Tables(spark, root)
    rules = {k: v for k, v in row_rules(BOOKINGS).items() if k in ("status", "seat_length")}
    return validate(t.distinct_rows("bookings"), BOOKINGS,
                    {"flights": t.raw("flights"), "passengers": t.raw("passengers")}, rules=rules)


def validate_flights(spark: SparkSession, root: str) -> DataFrame:
    """Every declared rule of flights, one row per flight and broken rule."""
    t = Tables(spark, root)
    related = {"airlines": t.raw("airlines"), "airports": t.raw("airports")}
    return validate(t.raw("flights"), FLIGHTS, related, primary_key=False)


def validate_passengers(spark: SparkSession, root: str) -> DataFrame:
    """Every declared rule of passengers, one row per passenger and broken rule."""
    return validate(Tables(spark, root).raw("passengers"), PASSENGERS, primary_key=False)


def validate_bookings_strict(spark: SparkSession, root: str) -> DataFrame:
    """Write all distinct bookings only if no rule is broken; report the outcome."""
    t = Tables(spark, root)
    violations = validate_bookings(spark, root).count()
    written = 0
    if violations == 0:
        path = write_new(t.distinct_rows("bookings"), "bookings")
        written = spark.read.parquet(path).count()
    return spark.createDataFrame([(violations == 0, violations, written)],
                                 "accepted boolean, violations bigint, rows_written bigint")


# ---------------------------------------------------------------- shaping


def conform_flights(spark: SparkSession, root: str) -> DataFrame:
    """Raw flights in declared order and types, fixed-length codes, blank excess cut."""
    return conform_schema(Tables(spark, root).raw("flights"), FLIGHTS)


def conform_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Raw bookings in declared order and types, blank excess cut, every raw row kept."""
    return conform_schema(Tables(spark, root).raw("bookings"), BOOKINGS)


def dedupe_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Raw bookings with redelivered copies collapsed to one row each."""
    return Tables(spark, root).distinct("bookings").select(*BOOKINGS.names)


# ---------------------------------------------------------------- writes


def assign_booking_ids(spark: SparkSession, root: str, last_id: int | None = None) -> DataFrame:
    """New booking ids for the distinct requests, after the last issued id, in request order."""
    t = Tables(spark, root)
    last = max_value(t.raw("bookings"), "booking_id") if last_id is None else last_id
    reqs = t.distinct("booking_requests").select("request_id", "requested_at")
    return assign_ids(reqs, "booking_id", ["requested_at", "request_id"], last).select("request_id", "booking_id")


def request_rules(requests: DataFrame, flights: DataFrame, passengers: DataFrame) -> DataFrame:
    """Requests with the booking rules they break: ``flight_fk``, ``passenger_fk``, ``seat_length``.

    Parent ids are unique, so no join multiplies a request.  Null ids and seats pass.  Seat clashes, capacity, repeat passengers and departed flights
    are not checked.
    """
    f = flights.select(F.col("flight_id").alias("__flight"))
    p = passengers.select(F.col("passenger_id").alias("__passenger"))
    joined = (requests.join(f.withColumn("__has_flight", F.lit(True)), F.col("flight_id") == F.col("__flight"), "left")
                      .join(p.withColumn("__has_passenger", F.lit(True)),
                            F.col("passenger_id") == F.col("__passenger"), "left"))
    rules = F.array_compact(F.array(
        F.when(F.col("flight_id").isNotNull() & F.col("__has_flight").isNull(), F.lit("flight_fk")),
        F.when(F.col("passenger_id").isNotNull() & F.col("__has_passenger").isNull(), F.lit("passenger_fk")),
        F.when(exceeds_length("seat_number", 4), F.lit("seat_length"))))
    return joined.select(*requests.columns, rules.alias("rules"))


def booking_rows(accepted: DataFrame, run_date: dt.date) -> DataFrame:
    """Accepted, numbered requests as Confirmed bookings dated ``run_date``."""
    seat = F.when(F.char_length("seat_number") > 4, F.substring("seat_number", 1, 4)).otherwise(F.col("seat_number"))
    return accepted.select("request_id", "booking_id", "flight_id", "passenger_id",
                           F.lit(run_date).cast("date").alias("booking_date"),
                           seat.alias("seat_number"), F.lit("Confirmed").alias("status"))


def book_requests(requests: DataFrame, flights: DataFrame, passengers: DataFrame,
                  run_date: dt.date, last_id: int) -> tuple[DataFrame, DataFrame]:
    """Turn distinct requests into bookings; returns (new bookings, rejected requests).

    Bookings are numbered ``last_id + 1, ...`` without gaps in order of request time, then
    request id, so a rerun with the same inputs gives the same bookings.
    """
    checked = requests.sparkSession.read.parquet(
        write_new(request_rules(requests, flights, passengers), "checked_requests"))
    accepted = checked.where(F.size("rules") == 0).drop("rules")
    rejected = checked.where(F.size("rules") > 0)
    numbered = assign_ids(accepted, "booking_id", ["requested_at", "request_id"], last_id)
    return booking_rows(numbered, run_date), rejected


def book_flights(spark: SparkSession, root: str, run_date: dt.date | None = None,
                 last_id: int | None = None, target: str | None = None,
                 run: str | None = None) -> DataFrame:
    """Book the distinct requests; append the bookings and the rejects to tables at ``target``.

    Booking ids go on from the stored bookings and from earlier runs at ``target``; repeating
    ``run``, which a ``target`` needs, books nothing.  Without ``target`` the tables are new.
    """
    t = Tables(spark, root)
    day = run_date or write_context().today
    bookings = t.raw("bookings")
    start = max_value(bookings, "booking_id") if last_id is None else last_id
    base, run = target or new_location(spark, "booked"), run_name(target, run)

    def build(last: int) -> DataFrame:
        booked, rejected = book_requests(t.distinct("booking_requests"), t.raw("flights"),
                                         t.raw("passengers"), day, last)
        GrowingTable(spark, f"{base}/rejects").append(run, lambda _: rejected)
        return booked

    return GrowingTable(spark, f"{base}/bookings").append(run, build, "booking_id", start)


def flight_count_after_booking(spark: SparkSession, root: str, flight: int = 1) -> DataFrame:
    """One flight's bookings before and after the booking requests are applied."""
    t = Tables(spark, root)
    existing = (drop_copies(t.raw("bookings").where(F.col("flight_id") == F.lit(flight)).select("booking_id"),
                            "booking_id")
                .select(F.lit(1).alias("__before"), F.lit(0).alias("__added")))
    reqs = filter_eq(t.raw("booking_requests"), "flight_id", flight).dropDuplicates()
    accepted = (request_rules(reqs, t.raw("flights"), t.raw("passengers"))
                .where(F.size("rules") == 0)
                .select(F.lit(0).alias("__before"), F.lit(1).alias("__added")))
    totals = existing.unionByName(accepted).agg(
        F.coalesce(F.sum("__before"), F.lit(0)).cast("bigint").alias("before"),
        F.coalesce(F.sum("__added"), F.lit(0)).cast("bigint").alias("added"))
    return totals.select(F.lit(flight).cast("bigint").alias("flight_id"), "before",
                         (F.col("before") + F.col("added")).alias("after"))


def reprice_airline(spark: SparkSession, root: str, airline: int = 1, pct=10.0) -> DataFrame:
    """Raise one airline's base prices by ``pct`` percent, rounded to cents; new flights state."""
    flights = conform_schema(Tables(spark, root).raw("flights"), FLIGHTS, fit_lengths=False)
    result = adjust_prices(flights, F.col("airline_id") == F.lit(airline), "base_price", pct,
                           FLIGHTS, write_context())
    path = write_new(result.table, "flights")
    return spark.read.parquet(path).select("flight_id", "airline_id", "base_price")


def cancel_flight_bookings(spark: SparkSession, root: str, flight: int = 1) -> DataFrame:
    """Set every booking of one flight to Cancelled; new bookings state."""
    b = Tables(spark, root).distinct("bookings")
    result = update_where(b, F.col("flight_id") == F.lit(flight), {"status": F.lit("Cancelled")},
                          BOOKINGS, write_context())
    path = write_new(result.table, "bookings")
    return spark.read.parquet(path).select("booking_id", "flight_id", "status")


def delete_cancelled_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Remove bookings whose status is exactly Cancelled; new bookings state."""
    b = Tables(spark, root).distinct("bookings")
    result = delete_where(b, F.col("status") == F.lit("Cancelled"), BOOKINGS, write_context())
    path = write_new(result.table, "bookings")
    return spark.read.parquet(path).select("booking_id", "status")


def email_case_clashes(spark: SparkSession, root: str) -> DataFrame:
    """Passengers whose email matches another's once case and surrounding blanks are ignored.

    The declared unique rule compares exactly, so ``Ann@x`` and ``ann@x `` both pass it; this
    report lists every holder of such an address group that has two or more spellings.
    """
    p = Tables(spark, root).raw("passengers").select("passenger_id", "email")
    return loose_clashes(p, "email").select("passenger_id", "email", "normalized", "holders", "spellings")


def booking_status_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Bookings whose status is an allowed value but for case or surrounding blanks.

    The allowed-values rule rejects ``confirmed`` and ``Cancelled `` like any unknown status;
    this lists them with the allowed spelling, so a load can correct them instead.
    """
    b = Tables(spark, root).raw("bookings").select("booking_id", "status")
    found = allowed_spellings(b, "status", BOOKING_STATUSES, "allowed_status")
    return drop_copies(found, "booking_id")


def bookings_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Distinct bookings per booking date, in total and per allowed status."""
    b = Tables(spark, root).distinct("bookings")
    return b.groupBy("booking_date").agg(*_status_counts())


def airline_booking_curve(spark: SparkSession, root: str) -> DataFrame:
    """Each airline's confirmed bookings by days before departure, running up to departure.

    The running total is taken over daily counts, at most a few hundred rows per airline.
    """
    t = Tables(spark, root)
    b = drop_copies(t.raw("bookings").where((F.col("status") == "Confirmed") & F.col("booking_date").isNotNull())
                     .select("booking_id", "flight_id", "booking_date"), "booking_id")
    f = t.raw("flights").where(F.col("departure_time").isNotNull()).select("flight_id", "airline_id", "departure_time")
    days = F.date_diff(F.to_date("departure_time"), "booking_date").alias("days_before")
    daily = b.join(f, "flight_id").groupBy("airline_id", days).agg(F.count(F.lit(1)).alias("new_bookings"))
    airline = Window.partitionBy("airline_id")
    so_far = F.sum("new_bookings").over(airline.orderBy(F.desc("days_before")))
    return daily.select("airline_id", "days_before", "new_bookings", so_far.alias("total_bookings"),
                        (so_far / F.sum("new_bookings").over(airline)).alias("share"))


def merge_duplicate_passengers(spark: SparkSession, root: str) -> DataFrame:
    """Merge passengers whose emails agree but for case and surrounding spaces.

    The smallest id of each group stays and takes over the bookings of the others.  Writes the next
    passengers and bookings and the list of merged passengers; returns each booking's old and new
    passenger.
    """
    t = Tables(spark, root)
    passengers = t.raw("passengers")
    known = passengers.select("passenger_id", loose_text("email").alias("address")).where("address <> ''")
    shared = known.groupBy("address").agg(F.min("passenger_id").alias("kept_id"), F.count(F.lit(1)).alias("n"))
    merged = (join_groups(known, shared.where("n > 1").drop("n"), ["address"])
              .where("passenger_id <> kept_id").select("passenger_id", "kept_id"))
    merged = spark.read.parquet(write_new(merged, "merged_passengers"))
    write_new(passengers.join(merged, "passenger_id", "left_anti"), "passengers")
    moved = keyed_lookup(t.distinct("bookings"), merged, "passenger_id", "passenger_id", ["kept_id"])
    moved = (moved.withColumn("old_passenger_id", F.col("passenger_id"))
                  .withColumn("passenger_id", F.coalesce("kept_id", "passenger_id")))
    path = write_new(moved.select(*BOOKINGS.names, "old_passenger_id"), "bookings")
    return spark.read.parquet(path).select("booking_id", "old_passenger_id", "passenger_id")


def clean_passenger_emails(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite emails in lower case without surrounding spaces unless the address is taken.

    An address belongs to the passenger who holds it in that form already, else to the smallest id
    that would take it.  Refused changes leave the email as stored and are written with the holder.
    """
    passengers = Tables(spark, root).raw("passengers")
    known = passengers.select("passenger_id", "email", loose_text("email").alias("clean")).where("clean <> ''")
    owners = known.groupBy("clean").agg(
        F.coalesce(F.min(F.when(F.col("email") == F.col("clean"), F.col("passenger_id"))),
                   F.min("passenger_id")).alias("holder_id"),
        F.max(F.col("email") != F.col("clean")).alias("wanted")).where("wanted").drop("wanted")
    changes = join_groups(known.where("email <> clean"), owners, ["clean"])
    changes = spark.read.parquet(write_new(changes, "email_changes"))
    write_new(changes.where("passenger_id <> holder_id"), "refused_email_changes")
    both = keyed_lookup(passengers, changes, "passenger_id", "passenger_id", ["clean", "holder_id"])
    refused = F.coalesce(F.col("passenger_id") != F.col("holder_id"), F.lit(False))
    both = (both.withColumn("refused", refused)
                .withColumn("email", F.when(refused | F.col("clean").isNull(), F.col("email")).otherwise(F.col("clean"))))
    path = write_new(both.select(*passengers.columns, "refused"), "passengers")
    return spark.read.parquet(path).select("passenger_id", "email", "refused")
