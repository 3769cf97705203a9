"""Unique values on writes, exact text, missing columns, reload targets and two airline reports.

Names and addresses are made up for the tests.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tablewright.catalog import PASSENGERS, POSTS, USERS
from tablewright.functions.columns import utc_instant, utc_wall_clock
from tablewright.operators.constraints import ValidationError
from tablewright.operators.mutate import insert_rows, update_where
from tablewright.operators.schema import conform_schema
from tablewright.plans import airline
from tablewright.plans.common import write_context
from tablewright.sources.datasets import refuse_overlap

CTX = write_context(dt.datetime(2026, 1, 1), last_ids={"users": 2, "passengers": 2, "posts": 0})


@pytest.fixture(scope="module")
def users(spark):
    return spark.createDataFrame([(1, "ada", None), (2, "bob", None)],
                                 "id long, username string, created_at timestamp_ntz")


def test_insert_refuses_a_taken_username(spark, users):
    for names in (["ada"], ["eve", "eve"]):
        rows = spark.createDataFrame([(name,) for name in names], "username string")
        with pytest.raises(ValidationError, match="unique"):
            insert_rows(users, rows, USERS, CTX, ["username"], check=True)
    new = spark.createDataFrame([("eve",)], "username string")
    assert insert_rows(users, new, USERS, CTX, ["username"], check=True).table.count() == 3


def test_update_refuses_a_taken_email(spark):
    passengers = spark.createDataFrame(
        [(1, "Ada", "A", "a@example.com"), (2, "Bob", "B", "b@example.com")],
        "passenger_id long, first_name string, last_name string, email string")
    with pytest.raises(ValidationError, match="unique"):
        update_where(passengers, F.col("passenger_id") == 2, {"email": F.lit("a@example.com")},
                     PASSENGERS, CTX, check=True)


def test_inserted_text_can_stay_exact(spark):
    title = "t" * 250 + " " * 10
    rows = spark.createDataFrame([(1, title, "b")], "user_id long, title string, body string")
    empty = spark.createDataFrame([], POSTS.schema)
    kept = insert_rows(empty, rows, POSTS, CTX, ["title"], fit_lengths=False)
    assert kept.table.first().title == title


def test_a_missing_column_is_an_error(users):
    with pytest.raises(ValueError, match="username"):
        conform_schema(users.drop("username"), USERS)


def test_every_way_to_write_a_target_is_refused(spark, scratch):
    folder = os.path.join(scratch, "with space")
    spark.range(3).write.parquet(os.path.join(folder, "t"))
    held = spark.read.parquet(os.path.join(folder, "t"))
    for target in (folder, f"file://{folder}", os.path.relpath(folder), folder + "/./"):
        with pytest.raises(ValueError, match="refusing"):
            refuse_overlap(target, [held])


def test_hours_do_not_follow_the_session_zone(spark):
    rows = spark.sql("SELECT timestamp_ntz'2026-03-08 02:30:00' AS t UNION ALL "
                     "SELECT timestamp_ntz'2026-03-08 03:10:00'")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        back = rows.select("t", utc_instant("t").alias("i")).select("t", utc_wall_clock("i").alias("u"))
        assert back.filter("t <> u").count() == 0
        assert rows.groupBy(F.window(utc_instant("t"), "1 hour")).count().count() == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_two_seats_on_one_flight_do_not_overlap(spark, scratch):
    flights = spark.sql("""SELECT * FROM VALUES
        (1, timestamp_ntz'2026-01-01 08:00', timestamp_ntz'2026-01-01 10:00'),
        (2, timestamp_ntz'2026-01-01 09:00', timestamp_ntz'2026-01-01 11:00')
        AS t(flight_id, departure_time, arrival_time)""")
    bookings = spark.createDataFrame(
        [(1, 1, 7, "Confirmed"), (2, 1, 7, "Confirmed"), (3, 1, 8, "Confirmed"),
         (4, 2, 8, "Confirmed"), (5, 1, 8, "Confirmed")],
        "booking_id long, flight_id int, passenger_id long, status string")
    flights.write.parquet(f"{scratch}/flights.parquet")
    bookings.write.parquet(f"{scratch}/bookings.parquet")
    found = airline.overlapping_passenger_bookings(spark, scratch).collect()
    assert sorted((row.booking_id, row.clashes_with_earlier, row.clashes_with_later)
                  for row in found) == [(3, False, True), (4, True, False), (5, False, True)]


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_distinct_estimates_are_close(spark, data_dir, size):
    root = f"{data_dir}/{size}"
    if not os.path.isdir(root):
        pytest.skip(f"no {size} tables")
    exact = (spark.read.parquet(f"{root}/bookings.parquet").groupBy("flight_id")
             .agg(F.countDistinct("passenger_id").alias("exact")))
    both = airline.approx_distinct_passengers_per_flight(spark, root).join(exact, "flight_id")
    assert both.filter(F.abs(F.col("passengers") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0
