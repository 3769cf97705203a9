"""Seats sold and places given, against serving everybody in turn."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from tablewright.plans import seats
from tablewright.sources.growing import GrowingTable

T0 = dt.datetime(2026, 3, 1)


def write(spark, root, tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")


BOOKING = "booking_id long, flight_id long, passenger_id long, booking_date date, seat_number string, status string"
FLIGHT = "flight_id long, origin_airport string, destination_airport string, departure_time timestamp_ntz"
MAP = "flight_id long, seat_rows int, seat_letters array<string>"


@pytest.fixture(scope="module")
def tables():
    draw = random.Random(9)
    flights = [(k, draw.choice(["AA ", "AA", "BB", None]), "CC", draw.choice([None] + [T0 + dt.timedelta(
        days=draw.randrange(20)) for _ in range(9)])) for k in range(1, 41)]
    maps = [(k, draw.choice([0, 1, 2, 3, None]), draw.choice([["A", "B", "B", None], ["A"], None, ["C", "1"]]))
            for k in range(1, 38)]
    bookings = [(k, draw.choice([1, 1, 1, *range(1, 45), None]), 1, None, draw.choice(["1A", " 2B ", "2b", None]),
                 draw.choice(["Confirmed", "Waitlisted", "Waitlisted", "waitlisted", None])) for k in range(300)]
    requests = [(k, draw.choice([1, 2, 3, 4, 5, 99, None]), draw.choice([*range(2, 20), 39, 77, None]),
                 draw.choice(["1A"] * 8 + ["1B"] * 4 + ["2A "] * 4 + [ "2B", " 3A", "11", "1C", "0A", "01A", "A", "", None, "9" * 30 + "A"]),
                 T0 + dt.timedelta(minutes=draw.randrange(50))) for k in range(200)]
    return {"flights": (flights, FLIGHT), "seat_maps": (maps, MAP), "bookings": (bookings + bookings[:9], BOOKING),
            "booking_requests": (requests + requests[:9], "request_id long, passenger_id long, flight_id long, "
                                                          "seat_number string, requested_at timestamp_ntz"),
            "passengers": ([(k,) for k in range(1, 6)], "passenger_id long")}


def test_parties_get_all_their_seats_or_none(spark, scratch, tables):
    write(spark, scratch, tables)
    maps = {k: {f"{n}{c}" for n in range(1, (rows or 0) + 1) for c in letters or [] if c}
            for k, rows, letters in tables["seat_maps"][0]}
    held = {(b[1], b[4].strip(" ")) for b in tables["bookings"][0] if b[5] == "Confirmed" and b[4] is not None}
    parties = defaultdict(list)
    for number, passenger, flight, seat, at in set(tables["booking_requests"][0]):
        if None not in (passenger, flight, seat):
            parties[flight, passenger].append((at, number, seat.strip(" ")))
    expected, sold = {}, 0
    for (flight, passenger), asked in sorted(parties.items(), key=lambda one: min(one[1])):
        wanted = {seat for *_, seat in asked}
        good = (passenger < 6 and flight < 41 and wanted <= maps.get(flight, set())
                and not any((flight, seat) in held for seat in wanted))
        if good:
            held |= {(flight, seat) for seat in wanted}
            sold += len(wanted)
        expected[flight, passenger] = (len(wanted), good)
    found = seats.book_parties(spark, scratch, target=f"{scratch}/out", run="a").collect()
    assert {(r.flight_id, r.passenger_id): (r.seats, r.accepted) for r in found} == expected
    assert {good for _, good in expected.values()} == {True, False}
    booked = GrowingTable(spark, f"{scratch}/out/bookings").read()
    assert (booked.count(), booked.where("status = 'Confirmed'").select("booking_id").distinct().count()) == (sold, sold)
    refused = GrowingTable(spark, f"{scratch}/out/refused").read().collect()
    assert len(refused) == sum(not good for _, good in expected.values()) and all(r.reasons for r in refused)


def test_queues_are_served_in_turn(spark, scratch, tables):
    write(spark, scratch, tables)
    bookings = sorted(set(tables["bookings"][0]))
    free = {k: max(0, (rows or 0) * len({c for c in letters or [] if c})) for k, rows, letters in tables["seat_maps"][0]}
    for _, flight, *_, status in bookings:
        if status == "Confirmed" and flight in free:
            free[flight] = max(0, free[flight] - 1)
    queues, expected = defaultdict(list), {}
    for flight, start, end, at in sorted((f for f in tables["flights"][0] if f[3] and f[1]), key=lambda f: (f[3], f[0])):
        queue = queues[start.rstrip(" "), end]
        queue += [b[0] for b in bookings if b[1] == flight and b[5] == "Waitlisted"]
        expected |= {b[0]: (flight, None) for b in bookings if b[1] == flight and b[5] == "Waitlisted"}
        for _ in range(min(free.get(flight, 0), len(queue))):
            one = queue.pop(0)
            expected[one] = (expected[one][0], flight)
    found = {r.booking_id: (r.flight_id, r.new_flight_id) for r in seats.clear_waitlists(spark, scratch).collect()}
    assert found == expected
    assert any(old != new for old, new in found.values() if new)
