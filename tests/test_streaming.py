"""Streams fed file by file, stopped and restarted, with copies and late rows; feed reports.

Each test writes its own small input files, one micro-batch per file, and compares the sink
with the batch job over the same rows.
"""

from __future__ import annotations

import datetime as dt
import os
import shutil
from decimal import Decimal

from pyspark.sql import functions as F

import seeds
from tablewright.operators.audit import audit_rows
from tablewright.plans.compare import normalize_rows
from tablewright.streaming import jobs
from tablewright.streaming.sinks import BatchSink, read_folder_stream

IMAGE = "struct<name:string,description:string,price:decimal(10,2),stock_quantity:int>"
CHANGE_SCHEMA = (f"change_id bigint, stmt_seq bigint, op string, product_id bigint, old {IMAGE}, "
                 f"new {IMAGE}, changed_at timestamp, changed_by string")
T0 = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def _img(name, price, desc="d", stock=1):
    return (name, desc, Decimal(price) if price is not None else None, stock)


def _changes():
    """A feed with copies, a late change and an update that logs nothing."""
    def at(h):
        return T0 + dt.timedelta(hours=h)

    return [
        (1, 1, "INSERT", 4, None, _img("Lamp", "5.00"), at(1), "loader"),
        (2, 2, "UPDATE", 2, _img("Mega Gadget", "199.50"), _img("Mega Gadget", "210.00"), at(2), "price_bot"),
        (3, 3, "UPDATE", 3, _img("Basic Gizmo", "9.75"), _img("Basic Gizmo", "9.75", "new text"), at(3), "admin"),
        (4, 4, "DELETE", 1, _img("Super Widget", "29.99"), None, at(4), "admin"),
        (5, 5, "UPDATE", 4, _img("Lamp", "5.00"), _img("lamp ", "5.00"), at(5), "admin"),
        (6, 6, "UPDATE", 2, _img("Mega Gadget", "210.00"), _img("Mega Gadget", None), at(6), "price_bot"),
    ]


def _write_batches(spark, folder, batches, schema):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/part{i:03d}")


def _feed_batches(changes):
    late = changes[1]
    first = [changes[0], changes[2]]
    second = [changes[3], changes[0], changes[4]]          # a copy of change 1 arrives again
    third = [changes[5], late, changes[4]]                 # change 2 arrives late, change 5 again
    return [first, second, third]


def _stream_in(spark, scratch, batches, schema):
    src = f"{scratch}/in"
    _write_batches(spark, src, batches, schema)
    return src


def _run_in_two_sessions(start):
    """Run to the end, restart from the checkpoint, run to the end again."""
    for _ in range(2):
        q = start()
        q.awaitTermination()


def test_audit_stream_survives_restart_and_drops_late_copies(spark, scratch):
    src = _stream_in(spark, scratch, _feed_batches(_changes()), CHANGE_SCHEMA)
    schema = spark.read.parquet(f"{src}/part000").schema
    first = jobs.audit_stream_query(read_folder_stream(spark, src, schema, 1), f"{scratch}/sink", f"{scratch}/ck")
    first.awaitTermination()
    extra = [(7, 7, "DELETE", 4, _img("lamp ", "5.00"), None, T0 + dt.timedelta(hours=7), "admin"), _changes()[1]]
    _write_batches(spark, f"{src}/more", [extra], CHANGE_SCHEMA)
    again = jobs.audit_stream_query(read_folder_stream(spark, src, schema, 1), f"{scratch}/sink", f"{scratch}/ck")
    again.awaitTermination()
    got = spark.read.parquet(f"{scratch}/sink").drop("stmt_seq")
    expected = audit_rows(spark.createDataFrame(_changes() + extra[:1], CHANGE_SCHEMA)).drop("stmt_seq")
    assert normalize_rows(got.collect()) == normalize_rows(expected.collect())
    assert got.count() == 6


BOOKING_SCHEMA = ("booking_id bigint, flight_id bigint, passenger_id bigint, booking_date date, "
                  "seat_number string, status string")


def _bookings_batches():
    d = dt.date(2026, 2, 1)
    a = [(1, 1, 1, d, "12A", "Confirmed"), (2, 1, 2, d, "12B", "Cancelled"), (3, 999, 2, d, "1234A", "confirmed")]
    b = [(1, 1, 1, d, "12A", "Confirmed"), (4, None, 3, d, None, None), (5, 2, 77, d, "9C", "Waitlisted")]
    c = [(3, 999, 2, d, "1234A", "confirmed"), (6, 1, 3, d, "12C", "Confirmed")]
    return [a, b, c]


def test_booking_counts_count_copies_once_across_batches(spark, scratch):
    src = _stream_in(spark, scratch, _bookings_batches(), BOOKING_SCHEMA)
    schema = spark.read.parquet(f"{src}/part000").schema
    _run_in_two_sessions(lambda: jobs.booking_counts_query(read_folder_stream(spark, src, schema, 1),
                                                           f"{scratch}/sink", f"{scratch}/ck"))
    got = sorted((r["flight_id"] or 0, r["status"] or "", r["bookings"])
                 for r in jobs.read_booking_counts(spark, f"{scratch}/sink").collect())
    assert got == [(0, "", 1), (1, "Cancelled", 1), (1, "Confirmed", 2), (2, "Waitlisted", 1), (999, "confirmed", 1)]


def test_quarantine_writes_each_booking_once(spark, scratch):
    src = _stream_in(spark, scratch, _bookings_batches(), BOOKING_SCHEMA)
    schema = spark.read.parquet(f"{src}/part000").schema
    flights, passengers = seeds.flights(spark), seeds.passengers(spark)
    _run_in_two_sessions(lambda: jobs.quarantine_query(read_folder_stream(spark, src, schema, 1), flights, passengers,
                                                       f"{scratch}/sink", f"{scratch}/ck"))
    sink = BatchSink(f"{scratch}/sink")
    bad = sorted((r["booking_id"], tuple(r["rules"])) for r in sink.read(spark, "quarantine").collect())
    clean = sorted(r["booking_id"] for r in sink.read(spark, "clean").collect())
    assert bad == [(3, ("flight_fk", "seat_length", "status")), (5, ("passenger_fk",))]
    assert clean == [1, 2, 4, 6]


REQUEST_SCHEMA = "request_id bigint, passenger_id bigint, flight_id bigint, seat_number string, requested_at timestamp_ntz"


def test_stream_booking_ids_are_distinct_and_never_reused(spark, scratch):
    def at(h):
        return dt.datetime(2026, 3, 1) + dt.timedelta(hours=h)

    a = [(1, 1, 1, "1A", at(1)), (2, 2, 999, "1B", at(2)), (3, 3, 2, "123456", at(3))]
    b = [(1, 1, 1, "1A", at(1)), (4, 4, 2, "2A  ", at(4)), (5, None, None, None, at(0))]
    c = [(6, 5, 3, "3A", at(6)), (4, 4, 2, "2A  ", at(4))]
    src = _stream_in(spark, scratch, [a, b, c], REQUEST_SCHEMA)
    schema = spark.read.parquet(f"{src}/part000").schema
    flights, passengers = seeds.flights(spark), seeds.passengers(spark)
    _run_in_two_sessions(lambda: jobs.book_query(read_folder_stream(spark, src, schema, 1), flights, passengers,
                                                 dt.date(2026, 3, 20), 34, f"{scratch}/sink", f"{scratch}/ck"))
    sink = BatchSink(f"{scratch}/sink")
    booked = sink.read(spark, "bookings").collect()
    assert sorted(r["request_id"] for r in booked) == [1, 4, 5, 6]
    ids = [r["booking_id"] for r in booked]
    assert len(set(ids)) == len(ids) and min(ids) > 34
    assert {r["request_id"]: r["seat_number"] for r in booked}[4] == "2A  "
    rejected = sorted(r["request_id"] for r in sink.read(spark, "rejects").collect())
    assert rejected == [2, 3]


def test_hourly_counts_equal_batch_counts(spark, scratch):
    def at(h, m=0):
        return dt.datetime(2026, 3, 1) + dt.timedelta(hours=h, minutes=m)

    a = [(1, 1, 1, "1A", at(1, 5)), (2, 1, 1, "1A", at(1, 50)), (3, 1, 1, "1A", at(5))]
    b = [(1, 1, 1, "1A", at(1, 5)), (4, 1, 1, "1A", at(2, 10)), (5, 1, 1, "1A", at(60))]
    c = [(6, 1, 1, "1A", at(3)), (5, 1, 1, "1A", at(60))]
    src = _stream_in(spark, scratch, [a, b, c], REQUEST_SCHEMA)
    schema = spark.read.parquet(f"{src}/part000").schema
    _run_in_two_sessions(lambda: jobs.hourly_requests_query(read_folder_stream(spark, src, schema, 1),
                                                            f"{scratch}/sink", f"{scratch}/ck"))
    got = jobs.read_hourly_requests(spark, f"{scratch}/sink")
    counts = sorted((r["window_start"], r["requests"]) for r in got.collect())
    assert counts == [(at(1), 2), (at(2), 1), (at(3), 1), (at(5), 1), (at(60), 1)]


def test_requests_months_late_correct_their_window(spark, scratch):
    march, may = dt.datetime(2026, 3, 1, 10), dt.datetime(2026, 5, 1, 10)

    def request(number, at):
        return (number, 1, 1, "1A", at + dt.timedelta(minutes=number))

    batches = [[request(1, march)], [request(2, may)], [request(3, march), request(1, march)],
               [request(4, may), request(5, march - dt.timedelta(days=300))]]
    src = _stream_in(spark, scratch, batches, REQUEST_SCHEMA)
    schema = spark.read.parquet(f"{src}/part000").schema
    _run_in_two_sessions(lambda: jobs.hourly_requests_query(read_folder_stream(spark, src, schema, 1),
                                                            f"{scratch}/sink", f"{scratch}/ck"))
    found = jobs.read_hourly_requests(spark, f"{scratch}/sink").collect()
    assert sorted((r.window_start, r.requests) for r in found) == [
        (march - dt.timedelta(days=300), 1), (march, 2), (may, 2)]
    reports = BatchSink(f"{scratch}/sink").read(spark, "reported").collect()
    assert sorted((r.window_start, r.requests, r.batch_id) for r in reports) == [
        (march - dt.timedelta(days=300), 1, 3), (march, 1, 1), (march, 2, 2)]


def test_lateness_flags_match_a_brute_force_scan(spark, scratch):
    def at(h):
        return dt.datetime(2026, 3, 1) + dt.timedelta(hours=h)

    batches = [[(1, 1, 1, "1A", at(5)), (2, 1, 1, "1A", at(3)), (3, 1, 1, "1A", at(6))],
               [(4, 1, 1, "1A", at(2)), (5, 1, 1, "1A", at(9))],
               [(6, 1, 1, "1A", at(9)), (7, 1, 1, "1A", at(1))]]
    src = _stream_in(spark, scratch, batches, REQUEST_SCHEMA)
    schema = spark.read.parquet(f"{src}/part000").schema
    _run_in_two_sessions(lambda: jobs.lateness_query(read_folder_stream(spark, src, schema, 1),
                                                     f"{scratch}/sink", f"{scratch}/ck"))
    flags = {r["request_id"]: r["late"] for r in BatchSink(f"{scratch}/sink").read(spark, "flags").collect()}
    latest, expected = None, {}
    for rows in batches:
        for rid, *_, t in rows:
            expected[rid] = latest is not None and t < latest
            latest = t if latest is None else max(latest, t)
    assert flags == expected


def test_table_streams_from_a_single_file_or_a_folder_of_parts(spark, scratch):
    feed = spark.createDataFrame(_changes(), CHANGE_SCHEMA)
    single, folder = f"{scratch}/single", f"{scratch}/folder"
    feed.coalesce(1).write.parquet(f"{scratch}/staging")
    staged = spark.read.parquet(f"{scratch}/staging").inputFiles()[0]
    spark.read.parquet(staged).write.parquet(f"{folder}/product_changes.parquet")      # part files
    os.makedirs(single)
    shutil.copyfile(staged.removeprefix("file:"), f"{single}/product_changes.parquet")  # one file
    expected = normalize_rows(audit_rows(feed).drop("stmt_seq").collect())
    for root in (single, folder):
        got = jobs.audit_stream(spark, root).drop("stmt_seq")
        assert normalize_rows(got.collect()) == expected
