"""The course scenarios and one test per semantic rule, on small seed tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import seeds
from tablewright.catalog import AIRPORTS, BOOKINGS, FLIGHTS, PASSENGERS, PRODUCTS, USERS
from tablewright.functions.columns import duration, price_category
from tablewright.operators.audit import apply_audited, audit_rows
from tablewright.operators.constraints import (
    ValidationError, check_allowed_values, check_foreign_key, check_minimum, check_referenced,
    check_unique, validate,
)
from tablewright.operators.mutate import adjust_prices, delete_where, insert_rows, update_where
from tablewright.operators.rows import count_where, keyed_lookup
from tablewright.operators.schema import conform_schema
from tablewright.plans.airline import book_requests
from tablewright.plans.common import write_context

CTX = write_context(seeds.NOW, "tester")


def _minutes(td):
    return None if td is None else td.total_seconds() / 60


def test_duration_of_sa201(spark):
    f = seeds.flights(spark)
    row = f.where(F.col("flight_number") == "SA201").select(duration("departure_time", "arrival_time").alias("d")).first()
    assert row["d"] == dt.timedelta(hours=12)


def test_category_of_every_flight(spark):
    f = seeds.flights(spark).select("flight_id", price_category("base_price").alias("c"))
    got = {r["flight_id"]: r["c"] for r in f.collect()}
    counts = {c: list(got.values()).count(c) for c in ("Budget", "Standard", "Premium")}
    assert counts == {"Budget": 5, "Standard": 8, "Premium": 3}
    assert got[6] == "Standard" and got[7] == "Premium" and got[12] == "Budget"


def test_booking_adds_one_to_the_flight(spark):
    b, f, p = seeds.bookings(spark), seeds.flights(spark), seeds.passengers(spark)
    assert count_where(b, F.col("flight_id") == 1).first()[0] == 5
    req = spark.createDataFrame([(1, 3, 1, "14C", dt.datetime(2026, 3, 20, 9))],
                                "request_id bigint, passenger_id bigint, flight_id bigint, seat_number string, requested_at timestamp_ntz")
    booked, rejected = book_requests(req, f, p, CTX.today, 34)
    assert rejected.count() == 0
    row = booked.first()
    assert (row["booking_id"], row["booking_date"], row["status"]) == (35, CTX.today, "Confirmed")
    after = b.unionByName(booked.select(*BOOKINGS.names))
    assert count_where(after, F.col("flight_id") == 1).first()[0] == 6


def test_repricing_airline_one(spark):
    f = seeds.flights(spark)
    result = adjust_prices(f, F.col("airline_id") == 1, "base_price", 10.0, FLIGHTS, CTX)
    prices = [r["base_price"] for r in result.table.orderBy("flight_id").collect()]
    assert prices[:5] == [Decimal(x) for x in ("275.00", "275.00", "495.00", "352.00", "341.00")]
    assert prices[5:] == [Decimal(r[7]) for r in seeds.FLIGHT_ROWS[5:]]


def _four_writes(spark, products):
    new_row = spark.createDataFrame([("Miniature Thingamabob", "Sold in bags of ten.", Decimal("4.99"), 500)],
                                    "name string, description string, price decimal(10,2), stock_quantity int")
    return [
        lambda t, c: insert_rows(t, new_row, PRODUCTS, c, order_by=["name"]),
        lambda t, c: update_where(t, F.col("name") == "Mega Gadget",
                                  {"price": F.lit(Decimal("225.00")), "name": F.lit("Mega Gadget v2")}, PRODUCTS, c),
        lambda t, c: update_where(t, F.col("name") == "Basic Gizmo",
                                  {"description": F.lit("Comes with a spare battery.")}, PRODUCTS, c),
        lambda t, c: delete_where(t, F.col("name") == "Super Widget", PRODUCTS, c),
    ]


def test_four_writes_give_three_audit_rows(spark):
    products = seeds.products(spark)
    ctx = write_context(seeds.NOW, "tester", {"products": 3})
    final, log, _ = apply_audited(products, _four_writes(spark, products), PRODUCTS, ctx)
    rows = [tuple(r) for r in log.orderBy("audit_id").select(
        "audit_id", "product_id", "change_type", "old_name", "new_name", "old_price", "new_price").collect()]
    assert rows == [
        (1, 4, "INSERT", None, "Miniature Thingamabob", None, Decimal("4.99")),
        (2, 2, "UPDATE", "Mega Gadget", "Mega Gadget v2", Decimal("199.50"), Decimal("225.00")),
        (3, 1, "DELETE", "Super Widget", None, Decimal("29.99"), None),
    ]
    assert sorted(r[0] for r in final.select("product_id").collect()) == [2, 3, 4]
    stamped = {r["product_id"]: r["last_modified"] for r in final.collect()}
    assert stamped[2] == stamped[3] == seeds.NOW.replace(tzinfo=None)


def test_one_bad_write_cancels_the_whole_script(spark):
    products = seeds.products(spark)
    ctx = write_context(seeds.NOW, "tester", {"products": 3})
    writes = _four_writes(spark, products)
    final, log, _ = apply_audited(products, writes, PRODUCTS, ctx, check=True)
    assert (final.count(), log.count()) == (3, 3)

    def price(value):
        return lambda t, c: update_where(t, F.col("product_id") == 3, {"price": F.lit(Decimal(value))}, PRODUCTS, c)

    # The last write would repair the third.
    with pytest.raises(ValidationError, match="write 3"):
        apply_audited(products, [*writes[:2], price("-1"), price("1")], PRODUCTS, ctx, check=True)
    orders = spark.createDataFrame([(1,)], "product long")
    with pytest.raises(ValidationError, match="write 4"):
        apply_audited(products, writes, PRODUCTS, ctx, check=True, children=[(orders, "product")])


# ---------------------------------------------------------------- rules S1 to S19


def test_s1_duration_over_a_day_negative_and_null(spark):
    f = seeds.flights(spark).unionByName(spark.createDataFrame(
        [(17, "NU1", 1, "SFO", "LAX", dt.datetime(2026, 3, 1), None, Decimal("1.00"))], FLIGHTS.schema))
    got = {r["flight_id"]: _minutes(r["d"]) for r in f.select("flight_id", duration("departure_time", "arrival_time").alias("d")).collect()}
    assert (got[13], got[14], got[17]) == (28 * 60, -7 * 60, None)


def test_s2_and_s3_unknown_flight_and_null_price(spark):
    f = seeds.flights(spark)
    ids = spark.createDataFrame([(999,)], "flight_id bigint")
    looked = keyed_lookup(ids, f, "flight_id", "flight_id", ["departure_time", "arrival_time", "base_price"])
    row = looked.select(duration("departure_time", "arrival_time").alias("d"), price_category("base_price").alias("c")).first()
    assert row["d"] is None and row["c"] == "Premium"
    nulls = spark.createDataFrame([(None,)], "p decimal(10,2)").select(price_category("p")).first()[0]
    assert nulls == "Premium"


def test_s4_band_edges(spark):
    df = spark.createDataFrame([(Decimal(x),) for x in ("299.99", "300.00", "800.00", "800.01")], "p decimal(10,2)")
    assert [r[0] for r in df.select(price_category("p")).collect()] == ["Budget", "Standard", "Standard", "Premium"]


def _reprice(spark, price, pct, times=1):
    t = spark.createDataFrame([(1, Decimal(price) if price else None)], "id bigint, base_price decimal(10,2)")
    spec = FLIGHTS.__class__(name="t", columns=(FLIGHTS.column("flight_id").__class__("id", "bigint"),
                                                 FLIGHTS.column("base_price")), primary_key=("id",))
    for _ in range(times):
        t = adjust_prices(t, F.lit(True), "base_price", pct, spec, CTX).table
    return t.first()["base_price"]


def test_s5_rounding_negative_null_and_overflow(spark):
    assert _reprice(spark, "0.15", 10) == Decimal("0.17")
    assert _reprice(spark, "0.04", 10, times=2) == Decimal("0.04")
    assert _reprice(spark, "100.00", -150) == Decimal("-50.00")
    assert _reprice(spark, "100.00", None) is None
    with pytest.raises(ValidationError):
        _reprice(spark, "99999999.99", 10)


def test_s6_check_fails_only_when_false(spark):
    b = spark.createDataFrame([(1, None), (2, "confirmed"), (3, "Confirmed")], "booking_id bigint, status string")
    assert [r[0] for r in check_allowed_values(b, "status", ["Confirmed", "Cancelled", "Waitlisted"]).collect()] == [2]
    p = spark.createDataFrame([(1, Decimal("0")), (2, Decimal("-0.01"))], "product_id bigint, price decimal(10,2)")
    assert [r[0] for r in check_minimum(p, "price", 0).collect()] == [2]


def test_s7_unique_allows_many_nulls(spark):
    p = spark.createDataFrame([(1, None), (2, None), (3, "a@example.test"), (4, "a@example.test"), (5, "A@example.test")],
                              "passenger_id bigint, email string")
    assert sorted(r["passenger_id"] for r in check_unique(p, "email").collect()) == [3, 4]


def test_s8_null_reference_passes_and_delete_is_blocked(spark):
    f = seeds.flights(spark)
    b = spark.createDataFrame([(100, None), (101, 999)], "booking_id bigint, flight_id bigint")
    assert [r[0] for r in check_foreign_key(b, f, "flight_id", "flight_id").collect()] == [101]
    removed = f.where(F.col("flight_id") == 1)
    assert check_referenced(seeds.bookings(spark), removed, "flight_id", "flight_id").count() == 5
    with pytest.raises(ValidationError):
        delete_where(f, F.col("flight_id") == 1, FLIGHTS, CTX, check=True,
                     children=[(seeds.bookings(spark), "flight_id")])


def test_s9_ids_are_never_reused_and_always_identity_refuses_ids(spark):
    ctx = write_context(seeds.NOW, last_ids={"products": 3})
    gone = delete_where(seeds.products(spark), F.col("product_id") == 3, PRODUCTS, ctx)
    row = spark.createDataFrame([("New", Decimal("1.00"), 1)], "name string, price decimal(10,2), stock_quantity int")
    added = insert_rows(gone.table, row, PRODUCTS, gone.ctx, order_by=["name"])
    assert sorted(r[0] for r in added.table.select("product_id").collect()) == [1, 2, 4]
    explicit = spark.createDataFrame([(9, "X", Decimal("1.00"), 1)], "product_id bigint, name string, price decimal(10,2), stock_quantity int")
    with pytest.raises(ValidationError):
        insert_rows(gone.table, explicit, PRODUCTS, gone.ctx)


def test_s10_default_only_for_omitted_columns(spark):
    empty = spark.createDataFrame([], USERS.schema)
    omitted = spark.createDataFrame([("ann",)], "username string")
    given_null = spark.createDataFrame([("bob", None)], "username string, created_at timestamp_ntz")
    a = insert_rows(empty, omitted, USERS, CTX, order_by=["username"]).table.first()
    b = insert_rows(empty, given_null, USERS, CTX, order_by=["username"]).table.first()
    assert a["created_at"] == CTX.wall_clock and b["created_at"] is None


def test_s11_one_clock_for_row_and_audit(spark):
    upd = update_where(seeds.products(spark), F.col("product_id") == 2, {"price": F.lit(Decimal("1.00"))}, PRODUCTS, CTX)
    stamp = upd.table.where("product_id = 2").first()["last_modified"]
    logged = audit_rows(upd.changes).first()["change_timestamp"]
    assert stamp == logged


def test_s12_booking_checks_no_seat_clash(spark):
    req = spark.createDataFrame([(1, 9, 1, "12A", dt.datetime(2026, 3, 20, 9))],
                                "request_id bigint, passenger_id bigint, flight_id bigint, seat_number string, requested_at timestamp_ntz")
    booked, rejected = book_requests(req, seeds.flights(spark), seeds.passengers(spark), CTX.today, 34)
    assert booked.count() == 1 and rejected.count() == 0


def test_s13_predicate_and_values_see_the_old_row(spark):
    upd = update_where(seeds.products(spark), F.col("name") == "Mega Gadget",
                       {"name": F.lit("Mega Gadget v2"), "price": F.col("price") + F.lit(Decimal("1.00"))}, PRODUCTS, CTX)
    row = upd.table.where("product_id = 2").first()
    assert (row["name"], row["price"]) == ("Mega Gadget v2", Decimal("200.50"))


def test_s14_null_predicate_neither_updates_nor_deletes(spark):
    p = seeds.products(spark).withColumn("description", F.when(F.col("product_id") == 3, None).otherwise(F.col("description")))
    gone = delete_where(p, F.col("description") != "Runs for a week on one charge.", PRODUCTS, CTX)
    assert sorted(r[0] for r in gone.table.select("product_id").collect()) == [2, 3]


def test_s15_only_tracked_changes_are_logged(spark):
    p = seeds.products(spark)
    stock = update_where(p, F.col("product_id") == 3, {"stock_quantity": F.lit(1)}, PRODUCTS, CTX)
    tiny = update_where(p, F.col("product_id") == 3, {"price": F.lit(Decimal("9.751"))}, PRODUCTS, CTX)
    real = update_where(p, F.col("product_id") == 3, {"price": F.lit(Decimal("9.76"))}, PRODUCTS, CTX)
    assert audit_rows(stock.changes).count() == 0
    assert audit_rows(tiny.changes).count() == 0
    row = audit_rows(real.changes).first()
    assert (row["old_name"], row["new_name"], row["new_price"]) == ("Basic Gizmo", "Basic Gizmo", Decimal("9.76"))


def test_s16_history_outlives_the_row(spark):
    p = seeds.products(spark)
    ctx = write_context(seeds.NOW, last_ids={"products": 3})
    row = spark.createDataFrame([("Temp", Decimal("1.00"), 1)], "name string, price decimal(10,2), stock_quantity int")
    writes = [lambda t, c: insert_rows(t, row, PRODUCTS, c, order_by=["name"]),
              lambda t, c: delete_where(t, F.col("name") == "Temp", PRODUCTS, c)]
    final, log, _ = apply_audited(p, writes, PRODUCTS, ctx)
    assert sorted(tuple(r) for r in final.select("product_id", "name").collect()) == \
        sorted(tuple(r) for r in p.select("product_id", "name").collect())
    assert [r["change_type"] for r in log.orderBy("audit_id").collect()] == ["INSERT", "DELETE"]


def test_s17_every_matched_row_is_stamped(spark):
    p = seeds.products(spark)
    same = update_where(p, F.col("product_id") == 1, {"name": F.col("name")}, PRODUCTS, CTX)
    hand = update_where(p, F.col("product_id") == 1, {"last_modified": F.lit("2000-01-01 00:00:00+00:00").cast("timestamp")},
                        PRODUCTS, CTX)
    for upd in (same, hand):
        assert upd.table.where("product_id = 1").first()["last_modified"] == CTX.wall_clock
    assert audit_rows(same.changes).count() == 0


def test_s18_length_counts_characters_and_blank_excess_is_cut(spark):
    rows = spark.createDataFrame([(1, 1, 1, None, "1234A", "Confirmed"), (2, 1, 1, None, "123A  ", "Confirmed")],
                                 BOOKINGS.schema)
    v = validate(rows, BOOKINGS)
    assert [tuple(r) for r in v.collect()] == [(1, "seat_length")]
    stored = conform_schema(rows, BOOKINGS).where("booking_id = 2").first()["seat_number"]
    assert stored == "123A"
    code = spark.createDataFrame([("AB", None, None, None)], AIRPORTS.schema)
    assert conform_schema(code, AIRPORTS).first()["airport_code"] == "AB "


def test_s19_one_bad_row_cancels_the_write(spark):
    p = seeds.products(spark)
    ctx = write_context(seeds.NOW, last_ids={"products": 3})
    rows = spark.createDataFrame([("Good", Decimal("1.00"), 1), ("Bad", Decimal("-1.00"), 1)],
                                 "name string, price decimal(10,2), stock_quantity int")
    with pytest.raises(ValidationError):
        insert_rows(p, rows, PRODUCTS, ctx, order_by=["name"], check=True)
    assert p.count() == 3


def test_passenger_rules(spark):
    p = spark.createDataFrame([(1, "x" * 51, "y", "a@example.test"), (2, "x", "y", "a@example.test"), (3, "x", "y", None)],
                              PASSENGERS.schema)
    got = sorted(tuple(r) for r in validate(p, PASSENGERS, primary_key=False).collect())
    assert got == [(1, "email_unique"), (1, "first_name_length"), (2, "email_unique")]
