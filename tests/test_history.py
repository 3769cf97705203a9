"""Histories of rows against a replay one change after the other; most changes hit one row."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tablewright.catalog import PRODUCTS
from tablewright.operators.history import dated_versions, replay_changed_columns, with_state_before
from tablewright.operators.mutate import table_difference
from tablewright.operators.ordered import ordered_extremes
from tablewright.plans.common import write_context

import seeds

IMAGE = "struct<name:string,price:int>"
CHANGES = (f"change_id long, stmt_seq long, key long, op string, old {IMAGE}, new {IMAGE}, "
           "changed_at int, changed_by string")
START = [(1, "a", 1), (2, None, None), (3, "c", 3)]


def make_changes():
    draw = random.Random(3)
    rows = []
    for k in range(400):
        op = draw.choice(["UPDATE"] * 6 + ["INSERT", "DELETE"])
        old, new = ((draw.choice(["a", "A", "b ", None]), draw.choice([1, 2, None])) for _ in range(2))
        rows.append((k, k // 2, 1 if k % 4 else draw.choice([2, 3, 4, 5]), op,
                     None if op == "INSERT" else old,
                     None if op == "DELETE" or draw.random() < 0.1 else new, 10 * k,
                     draw.choice(["x", "y", None])))
    draw.shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def tables(spark):
    rows = make_changes()
    return (spark.createDataFrame(START, "key long, name string, price int"),
            spark.createDataFrame(rows, CHANGES).repartition(4), sorted(rows, key=lambda r: (r[1], r[0])))


def test_states_and_versions_equal_a_replay(tables):
    initial, changes, rows = tables
    state = {key: (name, price) for key, name, price in START}
    versions = {key: [[value, None, None]] for key, value in state.items()}
    before = {}
    for change, _, key, op, _, new, at, _ in rows:
        was = state.get(key)
        before[change] = was
        if op == "DELETE":
            state.pop(key, None)
        elif op == "INSERT" or key in state:
            state[key] = new or (None, None)
        if was != state.get(key):
            if was is not None:
                versions[key][-1][2] = at
            if key in state:
                versions.setdefault(key, []).append([state[key], at, None])

    found = with_state_before(initial, changes, "key", ["name", "price"]).where("op <> 'START'").collect()
    assert {r.change_id: r.before and tuple(r.before) for r in found} == before
    twice = changes.unionByName(changes.where("change_id % 3 = 0"))
    found = with_state_before(initial, twice, "key", ["name", "price"], copies=True).where("op <> 'START'").collect()
    assert len(found) == len(rows) and {r.change_id: r.before and tuple(r.before) for r in found} == before
    found = dated_versions(initial, changes, "key", ["name", "price"]).collect()
    assert {(r.key, r.version): [(r["name"], r.price), r.valid_from, r.valid_to] for r in found} == {
        (key, number): version for key, all_of in versions.items() for number, version in enumerate(all_of, 1)}


def test_a_busy_row_spans_several_ranges(spark, tables):
    rows = tables[1].withColumn("n", F.lit(1))
    seen = ordered_extremes(rows, ["stmt_seq", "change_id"], ["key"], sum_before={"earlier": "n"})
    ranges = seen.where("key = 1").select(F.spark_partition_id()).distinct().count()
    assert ranges > 1
    assert sorted(r.earlier for r in seen.where("key = 1").collect()) == list(range(300))


def test_changes_of_many_rows_move_once(spark):
    image = F.struct(F.lit("a").alias("name"), F.lit(1).alias("price"))
    changes = spark.range(400).select(
        F.col("id").alias("change_id"), F.col("id").alias("stmt_seq"), (F.col("id") % 100).alias("key"),
        F.lit("UPDATE").alias("op"), image.alias("new"))
    initial = spark.createDataFrame(START, "key long, name string, price int")
    state = with_state_before(initial, changes, "key", ["name", "price"], copies=True)
    plan = state._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_leaving_out_a_writer_keeps_what_others_changed(tables):
    initial, changes, rows = tables
    state = {key: [name, price] for key, name, price in START}
    for _, _, key, op, old, new, _, writer in rows:
        if writer == "x":
            continue
        old, new = old or (None, None), new or (None, None)
        if op == "DELETE":
            state.pop(key, None)
        elif op == "INSERT":
            state[key] = list(new)
        elif key in state:
            state[key] = [b if a != b else now for a, b, now in zip(old, new, state[key], strict=True)]
    kept = changes.where(~F.col("changed_by").eqNullSafe("x"))
    found = replay_changed_columns(initial, kept, "key", ["name", "price"]).collect()
    assert {r.key: [r["name"], r.price] for r in found} == state


def test_difference_of_two_tables(spark):
    before = seeds.products(spark)
    after = before.where("product_id > 1").withColumn(
        "name", F.when(F.col("product_id") == 2, "Tiny Gadget").otherwise(F.col("name"))).union(
        before.where("product_id = 1").withColumn("product_id", F.lit(9)))
    feed = table_difference(before, after, PRODUCTS, write_context(seeds.NOW)).collect()
    assert sorted((r.product_id, r.op, r.old and r.old["name"], r.new and r.new["name"]) for r in feed) == [
        (1, "DELETE", "Super Widget", None), (2, "UPDATE", "Mega Gadget", "Tiny Gadget"),
        (9, "INSERT", None, "Super Widget")]
