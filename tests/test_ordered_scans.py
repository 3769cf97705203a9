"""Running extremes per group, against brute force, with a group spanning many ranges."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tablewright.operators.ordered import ordered_extremes


def _rows():
    rnd = random.Random(7)
    t0 = dt.datetime(2026, 5, 1)
    rows = []
    for i in range(1, 301):
        # Passenger 1 holds most rows so that it crosses every range boundary.
        passenger = 1 if i % 5 else rnd.choice([2, 3, None])
        dep = t0 + dt.timedelta(hours=rnd.randrange(0, 400))
        arr = dep + dt.timedelta(hours=rnd.randrange(-3, 9))
        rows.append((i, passenger, dep, arr))
    rows.append((301, 2, t0, t0 + dt.timedelta(hours=2)))      # same departure as 302
    rows.append((302, 2, t0, t0 + dt.timedelta(hours=1)))
    return rows


def _brute(rows):
    out = {}
    for i, p, dep, arr in rows:
        group = [r for r in rows if r[1] == p]
        earlier = [r[3] for r in group if (r[2], r[0]) < (dep, i)]
        later = [r[2] for r in group if (r[2], r[0]) > (dep, i)]
        out[i] = (max(earlier) if earlier else None, min(later) if later else None)
    return out


def test_ordered_extremes_match_brute_force_across_ranges(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id bigint, passenger bigint, dep timestamp_ntz, arr timestamp_ntz")
    got = ordered_extremes(df, ["dep", "id"], ["passenger"], max_before={"prev_arr": "arr"},
                           min_after={"next_dep": "dep"}, partitions=6)
    assert got.columns == ["id", "passenger", "dep", "arr", "prev_arr", "next_dep"]
    found = {r["id"]: (r["prev_arr"], r["next_dep"]) for r in got.collect()}
    assert found == _brute(rows)


def test_sums_and_copies_in_small_and_large_groups(spark):
    rows = [(i, None if i % 2 else i % 7, i) for i in range(200)]
    df = spark.createDataFrame(rows + rows[::3], "id bigint, place bigint, n bigint")
    got = ordered_extremes(df, ["id"], ["place"], max_before={"last": F.col("n") * 2}, sum_before={"sum": "n"},
                           partitions=5, copies_by=["n"])
    earlier = {i: [n for j, p, n in rows if p == place and j < i] for i, place, _ in rows}
    assert sorted((r.id, r.last, r.sum) for r in got.collect()) == [
        (i, 2 * max(found) if found else None, sum(found)) for i, found in sorted(earlier.items())]
    assert ordered_extremes(df.limit(0), ["id"], ["place"], max_before={"last": "n"}).count() == 0


def test_ordered_extremes_without_groups(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id bigint, passenger bigint, dep timestamp_ntz, arr timestamp_ntz")
    got = ordered_extremes(df.drop("passenger"), ["dep", "id"], max_before={"prev_arr": "arr"}, partitions=5)
    found = {r["id"]: r["prev_arr"] for r in got.collect()}
    flat = [(i, 0, dep, arr) for i, _, dep, arr in rows]
    assert found == {i: v[0] for i, v in _brute(flat).items()}
