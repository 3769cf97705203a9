"""Tables that runs add to: ids go on, and a repeated run changes nothing."""

from __future__ import annotations

import datetime as dt

import pytest

from tablewright.plans import airline
from tablewright.sources.growing import GrowingTable, run_name

import seeds


def test_runs_add_rows_and_a_repeated_run_adds_none(spark, scratch):
    table = GrowingTable(spark, f"{scratch}/log")
    with pytest.raises(FileNotFoundError):
        table.read()

    def three(last):
        return spark.range(last + 1, last + 4)

    for run in ("a", "b", "a"):
        table.append(run, three, "id")
    table.append("empty", lambda last: spark.range(0), "id")
    assert sorted(r.id for r in table.read().collect()) == [1, 2, 3, 4, 5, 6]
    assert {r.run: (r.rows, r.first_id, r.last_id) for r in table.runs().collect()} == {
        "a": (3, 1, 3), "b": (3, 4, 6), "empty": (0, None, None)}
    assert table.last_id() == 6


def test_a_run_without_its_record_counts_for_nothing(spark, scratch):
    table = GrowingTable(spark, f"{scratch}/log")
    spark.range(5).write.parquet(f"{scratch}/log/rows/abandoned")
    table.append("a", lambda last: spark.range(last + 1, last + 3), "id")
    assert sorted(r.id for r in table.read().collect()) == [1, 2]


def test_two_booking_days_share_one_table(spark, scratch):
    at = dt.datetime(2026, 3, 1, 8)
    tables = {"bookings": seeds.bookings(spark), "flights": seeds.flights(spark),
              "passengers": seeds.passengers(spark),
              # Flight 99 is unknown.
              "booking_requests": spark.createDataFrame(
                  [(1, 1, 1, "1A", at), (2, 99, 1, "1B", at), (1, 1, 1, "1A", at)],
                  "request_id long, flight_id long, passenger_id long, seat_number string, "
                  "requested_at timestamp_ntz")}
    for name, rows in tables.items():
        rows.write.parquet(f"{scratch}/{name}.parquet")
    last = tables["bookings"].count()
    for day in (1, 2, 1):
        booked = airline.book_flights(spark, scratch, dt.date(2026, 3, day), target=f"{scratch}/out",
                                      run=f"day {day}")
        assert [r.booking_id for r in booked.collect()] == [last + day]
    assert GrowingTable(spark, f"{scratch}/out/bookings").read().count() == 2
    rejects = GrowingTable(spark, f"{scratch}/out/rejects").read().collect()
    assert [(r.request_id, r.rules) for r in rejects] == [(2, ["flight_fk"])] * 2


def test_a_lasting_table_needs_a_name_for_each_run():
    with pytest.raises(ValueError):
        run_name("/data/log", None)
    assert run_name(None, None) and run_name("/data/log", "march") == "march"
