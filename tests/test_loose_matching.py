"""Case-and-blank clashes, allowed-value spellings and exact percentage changes, on small rows."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from tablewright.catalog import BOOKING_STATUSES
from tablewright.functions.columns import percent_change
from tablewright.operators.constraints import allowed_spellings, loose_clashes


def test_loose_clashes_need_two_spellings(spark):
    users = spark.createDataFrame(
        [(1, "Alice"), (2, " alice"), (3, "ALICE "), (4, "bob"), (5, "bob"), (6, None), (7, None), (8, "carol")],
        "id bigint, username string")
    got = {r["id"]: (r["normalized"], r["holders"], r["spellings"]) for r in loose_clashes(users, "username").collect()}
    # "bob" twice is one spelling: the exact unique rule reports it, this report does not.
    assert got == {1: ("alice", 3, 3), 2: ("alice", 3, 3), 3: ("alice", 3, 3)}


def test_allowed_spellings_only_fix_case_and_blanks(spark):
    bookings = spark.createDataFrame(
        [(1, "Confirmed"), (2, "confirmed"), (3, " Waitlisted "), (4, "CANCELLED"), (5, "Confirm"),
         (6, None), (7, ""), (8, "Con firmed")],
        "booking_id bigint, status string")
    got = {r["booking_id"]: r["fixed"] for r in allowed_spellings(bookings, "status", BOOKING_STATUSES, "fixed").collect()}
    assert got == {2: "Confirmed", 3: "Waitlisted", 4: "Cancelled"}


def _brute_pct(old, new):
    if old is None or new is None or old == 0:
        return None
    return ((new - old) * 100 / old).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def test_percent_change_is_exact_and_rounds_half_away_from_zero(spark):
    pairs = [("200.00", "200.29"), ("200.00", "199.71"), ("8.00", "8.81"), ("0.00", "5.00"), ("5.00", None),
             (None, "5.00"), ("3.00", "4.00"), ("99999999.99", "0.01"), ("0.01", "99999999.99"), ("-4.00", "-2.00")]
    rows = [(i, Decimal(o) if o else None, Decimal(n) if n else None) for i, (o, n) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "i int, old_price decimal(10,2), new_price decimal(10,2)")
    got = {r["i"]: r["pct"] for r in df.select("i", percent_change("old_price", "new_price").alias("pct")).collect()}
    assert got == {i: _brute_pct(o, n) for i, o, n in rows}
    assert got[0] == Decimal("0.15") and got[1] == Decimal("-0.15") and got[2] == Decimal("10.13")
    assert df.select(percent_change("old_price", "new_price")).schema[0].dataType.simpleString() == "decimal(18,2)"


def test_percent_change_stays_inside_codegen(spark):
    df = spark.range(3).select(F.col("id").cast("decimal(10,2)").alias("o"), F.lit(Decimal("1.50")).alias("n"))
    plan = df.select(percent_change("o", "n"))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
