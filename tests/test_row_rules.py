"""Every row with the rules it breaks, whatever its key, and what finding that out moves."""

from __future__ import annotations

import datetime as dt

import pytest

from tablewright.catalog import BOOKINGS, PASSENGERS
from tablewright.operators.constraints import with_rules
from tablewright.operators.rows import distinct_rows


@pytest.fixture()
def no_broadcasts(spark):
    """Joins as they are once no table is small."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def bookings(spark):
    day = dt.date(2026, 2, 1)
    rows = [(1, 1, 1, day, "1A", "Confirmed"), (1, 1, 1, day, "1A", "Confirmed"),   # copies
            (2, 1, 1, day, "1B", "Confirmed"), (2, 9, 1, day, "1B", "Confirmed"),   # one key, two rows
            (None, 1, 9, day, "1C", "Confirmed"), (None, None, None, day, "1D", "confirmed"),
            (3, 9, 9, day, None, None), (4, None, None, None, None, "Cancelled")]
    return distinct_rows(spark.createDataFrame(rows, BOOKINGS.schema), "booking_id")


def test_each_row_carries_its_own_rules(spark, no_broadcasts):
    related = {"flights": spark.createDataFrame([(1,)], "flight_id long"),
               "passengers": spark.createDataFrame([(1,)], "passenger_id long")}
    found = [(r.booking_id, r.flight_id, r.rules) for r in with_rules(bookings(spark), BOOKINGS, related).collect()]
    assert sorted(found, key=str) == sorted([
        (1, 1, []), (2, 1, ["primary_key"]), (2, 9, ["flight_fk", "primary_key"]),
        (None, 1, ["passenger_fk", "primary_key"]), (None, None, ["primary_key", "status"]),
        (3, 9, ["flight_fk", "passenger_fk"]), (4, None, [])], key=str)


def test_rows_that_share_an_email_or_a_key(spark, no_broadcasts):
    # Names and addresses are made up for the test.
    rows = [(1, "Ada", "A", "a@example.test"), (2, "Bob", "B", "a@example.test"), (2, "Bo", "B", None),
            (3, "Eve", "E", None), (3, "Eve", "E", None)]
    df = distinct_rows(spark.createDataFrame(rows, PASSENGERS.schema), "passenger_id")
    found = {(r.passenger_id, r.first_name): r.rules for r in with_rules(df, PASSENGERS).collect()}
    assert found == {(1, "Ada"): ["email_unique"], (2, "Bob"): ["email_unique", "primary_key"],
                     (2, "Bo"): ["primary_key"], (3, "Eve"): []}


def test_the_key_rule_moves_no_row_again(spark, no_broadcasts):
    plan = with_rules(bookings(spark), BOOKINGS)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
