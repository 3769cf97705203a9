"""Earliest arrivals against trying every flight after every journey."""

from __future__ import annotations

import datetime as dt
import random

from tablewright.plans.journeys import earliest_arrivals

T0 = dt.datetime(2026, 3, 1)


def test_equals_trying_every_flight(spark, scratch):
    draw = random.Random(4)
    codes = ["AAA", "BBB", "CCC", "DD ", "EEE", "FFF", "GGG"]
    flights = []
    for k in range(160):
        leaves = T0 + dt.timedelta(minutes=30 * draw.randrange(-20, 400))
        flights.append((k, draw.choice([*codes[:6], "DD", "ZZZ", None]), draw.choice([*codes[:5], None]),
                        draw.choice([leaves, leaves, leaves, None]),
                        leaves + dt.timedelta(minutes=30 * draw.randrange(-1, 12))))
    # A slower way with fewer flights that arrives at the same time as a faster one with a change.
    flights += [(900, "GGG", "AAA", T0, T0 + dt.timedelta(hours=1))]
    spark.createDataFrame(flights, "flight_id long, origin_airport string, destination_airport string, "
                                   "departure_time timestamp_ntz, arrival_time timestamp_ntz").write.parquet(
        f"{scratch}/flights.parquet")
    spark.createDataFrame([(c,) for c in codes], "airport_code string").write.parquet(f"{scratch}/airports.parquet")

    names = {c.strip() for c in codes}
    usable = [(a.strip(), b.strip(), leaves, lands) for _, a, b, leaves, lands in flights
              if a and b and leaves and lands > leaves and {a.strip(), b.strip()} <= names]
    expected = {}
    for origin in names:
        reached = {origin: T0 - dt.timedelta(hours=1)}
        for turn in range(1, 30):
            following = dict(reached)
            for a, b, leaves, lands in usable:
                if a in reached and leaves >= reached[a] + dt.timedelta(hours=1) and lands < following.get(b, dt.datetime.max):
                    following[b] = lands
                    expected[origin, b] = (lands, turn)
            reached = following
        expected.pop((origin, origin), None)
    found = {(r.origin, r.destination): (r.arrival_time, r.flights) for r in earliest_arrivals(spark, scratch).collect()}
    assert found == expected and max(turn for _, turn in found.values()) > 2
