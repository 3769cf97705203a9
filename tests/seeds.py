"""Small seed tables built in the tests: the course schemas' sample rows.

Names, e-mails and texts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tablewright.catalog import AIRLINES, BOOKINGS, FLIGHTS, PASSENGERS, PRODUCTS

NOW = dt.datetime(2026, 3, 20, 12, 0, tzinfo=dt.timezone.utc)

# (id, number, airline, from, to, departs, arrives, price)
FLIGHT_ROWS = [
    (1, "GA101", 1, "SFO", "LAX", "2026-03-01 08:00", "2026-03-01 09:30", "250.00"),
    (2, "GA102", 1, "LAX", "SFO", "2026-03-01 11:00", "2026-03-01 12:30", "250.00"),
    (3, "GA202", 1, "JFK", "ORD", "2026-03-05 15:00", "2026-03-05 17:00", "450.00"),
    (4, "GA300", 1, "SFO", "DEN", "2026-03-02 14:00", "2026-03-02 17:30", "320.00"),
    (5, "GA301", 1, "DEN", "SFO", "2026-03-02 19:00", "2026-03-02 20:30", "310.00"),
    (6, "SA201", 2, "JFK", "LHR", "2026-03-05 19:00", "2026-03-06 07:00", "800.00"),
    (7, "SA301", 2, "LHR", "SFO", "2026-03-10 10:00", "2026-03-10 13:00", "1200.00"),
    (8, "SA400", 2, "LHR", "CDG", "2026-03-03 09:00", "2026-03-03 10:15", "150.00"),
    (9, "SA401", 2, "CDG", "LHR", "2026-03-03 12:00", "2026-03-03 13:15", "140.00"),
    (10, "QL500", 3, "LAX", "JFK", "2026-03-04 07:00", "2026-03-04 15:30", "550.00"),
    (11, "QL501", 3, "JFK", "LAX", "2026-03-04 17:00", "2026-03-05 01:30", "540.00"),
    (12, "QL600", 3, "ORD", "ATL", "2026-03-06 10:00", "2026-03-06 12:00", "280.00"),
    (13, "QL700", 3, "SFO", "HND", "2026-03-12 22:00", "2026-03-14 02:00", "1500.00"),
    (14, "CC800", 4, "HND", "SFO", "2026-03-15 11:00", "2026-03-15 04:00", "1600.00"),
    (15, "CC900", 4, "CDG", "JFK", "2026-03-07 11:00", "2026-03-07 13:30", "750.00"),
    (16, "CC901", 4, "JFK", "CDG", "2026-03-07 18:00", "2026-03-08 07:30", "760.00"),
]

BOOKINGS_PER_FLIGHT = [5, 2, 3, 2, 1, 3, 1, 2, 2, 3, 1, 2, 1, 1, 2, 3]


def _ts(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M")


def flights(spark):
    rows = [(i, n, a, o, d, _ts(dep), _ts(arr), Decimal(p)) for i, n, a, o, d, dep, arr, p in FLIGHT_ROWS]
    return spark.createDataFrame(rows, FLIGHTS.schema)


def airlines(spark):
    rows = [(1, "Global Air", "San Francisco"), (2, "Sky Atlantic", "London"),
            (3, "Quantum Lines", "Chicago"), (4, "Coastal Carriers", "Tokyo")]
    return spark.createDataFrame(rows, AIRLINES.schema)


def passengers(spark):
    rows = [(i, f"First{i}", f"Last{i}", f"person{i}@example.test") for i in range(1, 21)]
    return spark.createDataFrame(rows, PASSENGERS.schema)


def bookings(spark):
    """34 bookings: flight 1 has passengers 1-5 in 12A-12E, passenger 4 cancelled."""
    rows = []
    bid = 0
    statuses = ["Cancelled", "Cancelled", "Waitlisted", "Waitlisted", "Waitlisted", "Waitlisted"]
    for flight, n in enumerate(BOOKINGS_PER_FLIGHT, start=1):
        for k in range(n):
            bid += 1
            passenger = (bid - 1) % 20 + 1 if flight > 1 else k + 1
            seat = f"12{'ABCDE'[k]}" if flight == 1 else f"{10 + k}C"
            status = "Confirmed"
            if flight == 1 and passenger == 4:
                status = "Cancelled"
            elif flight > 1 and bid % 4 == 0 and statuses:
                status = statuses.pop()
            rows.append((bid, flight, passenger, dt.date(2026, 2, 1), seat, status))
    return spark.createDataFrame(rows, BOOKINGS.schema)


def products(spark):
    at = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(1, "Super Widget", "Comes in three colours.", Decimal("29.99"), 100, at, at),
            (2, "Mega Gadget", "Runs for a week on one charge.", Decimal("199.50"), 50, at, at),
            (3, "Basic Gizmo", "Fits in a coat pocket.", Decimal("9.75"), 250, at, at)]
    return spark.createDataFrame(rows, PRODUCTS.schema)
