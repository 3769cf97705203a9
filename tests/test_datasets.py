"""Datasets that are replaced together, or part by part."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from tablewright.catalog import AIRLINES, AIRPORTS
from tablewright.operators.constraints import ValidationError
from tablewright.plans.loads import reload_dimensions
from tablewright.sources.datasets import read_current, replace_datasets
from tablewright.sources.parted import PartedTable

import seeds


def test_one_bad_table_leaves_both_as_they_were(spark, scratch):
    def frames(city, code="AAA"):
        return {"airlines": seeds.airlines(spark).withColumn("headquarters", F.lit(city)),
                "airports": spark.createDataFrame([(code, "Field", city, "X")], AIRPORTS.schema)}

    specs = {"airlines": AIRLINES, "airports": AIRPORTS}

    def cities():
        return {read_current(spark, scratch, "airlines").first()["headquarters"],
                read_current(spark, scratch, "airports").first()["city"]}

    reload_dimensions(spark, frames("Oslo"), specs, scratch, strict=True)
    with pytest.raises(ValidationError):
        reload_dimensions(spark, frames("Rome", "TOO LONG"), specs, scratch, strict=True)
    assert cities() == {"Oslo"}
    assert [r.rule for r in read_current(spark, scratch, "airports_violations").collect()] == ["airport_code_length"]
    failing = frames("Rome") | {"airports": frames("Rome")["airports"].withColumn(
        "city", F.raise_error(F.lit("unreadable")).cast("string"))}
    with pytest.raises(Exception, match="unreadable"):
        replace_datasets(failing, scratch)
    assert cities() == {"Oslo"}
    reload_dimensions(spark, frames("Rome", "TOO LONG"), specs, scratch)
    assert cities() == {"Rome"}


def test_the_last_write_wins_whatever_the_clock_says(spark, scratch, monkeypatch):
    for hour, number in ((9e9, 1), (1.0, 2)):
        monkeypatch.setattr(time, "time_ns", lambda hour=hour: int(hour * 1e9))
        replace_datasets({"n": spark.range(number)}, scratch)
    assert read_current(spark, scratch, "n").count() == 2


def test_a_write_leaves_untouched_parts_alone(spark, scratch):
    start = spark.range(100).withColumn("value", F.lit(0))
    table = PartedTable(start, scratch, "numbers", "id", parts=8)
    assert table.read(spark).count() == 100

    def put(ids, value):
        touched = spark.createDataFrame([(i,) for i in ids], "id long")
        new = touched.withColumn("value", F.lit(value))
        table.update(touched, lambda rows: rows.join(touched, "id", "left_anti").unionByName(
            new if value else new.limit(0)))

    put(range(100), 1)
    before = set(table.read(spark).inputFiles())
    put([5], 2)
    after = set(table.read(spark).inputFiles())
    replaced = {file.rsplit("/", 2)[1] for file in before - after}
    assert len(replaced) == 1 and len(after & before) == len(before) - len(before - after)
    values = {r.id: r.value for r in table.read(spark).collect()}
    assert values == {i: 2 if i == 5 else 1 for i in range(100)}
    put(range(100), 0)
    assert table.read(spark).isEmpty()
    put([], 1)
    put([3], 4)
    assert [tuple(r) for r in table.read(spark).collect()] == [(3, 4)]
