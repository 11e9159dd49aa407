"""Distributed numbering and running totals against a brute-force version."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from leaguestat.functions.ordering import running_total, with_ordinal


def rows():
    rng = random.Random(3)
    data = [("hot", f"n{rng.randrange(5000):05d}", rng.randrange(1, 4)) for _ in range(4000)]
    data += [("cold", f"n{i:05d}", 1) for i in range(7)] + [(None, "a", 2), (None, "b", 5)]
    return data


def test_running_total_matches_brute_force(spark):
    df = spark.createDataFrame(rows(), "g string, name string, v int")
    df = df.withColumn("row", F.monotonically_increasing_id())
    got = {r.row: r.before for r in running_total(df, ["g"], ["name", "row"], "v", "before").collect()}
    expected = {}
    for r in sorted(df.collect(), key=lambda r: (r.g is not None, r.g or "", r.name, r.row)):
        key = r.g
        expected[r.row] = expected.get(("sum", key), 0)
        expected[("sum", key)] = expected[r.row] + r.v
    assert got == {k: v for k, v in expected.items() if not isinstance(k, tuple)}


def test_ordinal_is_a_permutation_in_order(spark):
    df = spark.createDataFrame([(i % 97, i) for i in range(3000)], "a int, b int")
    out = with_ordinal(df, [F.desc("a"), F.asc("b")], "place").collect()
    ordered = sorted(out, key=lambda r: r.place)
    assert [r.place for r in ordered] == list(range(1, 3001))
    assert [(r.a, r.b) for r in ordered] == sorted(((r.a, r.b) for r in out), key=lambda x: (-x[0], x[1]))


def test_previous_value_matches_brute_force(spark):
    from leaguestat.functions.ordering import previous_value
    data = [("hot", t, f"d{t % 7}") for t in range(3000)] + [("cold", 5, "x"), ("cold", 9, "y"), (None, 1, "z")]
    df = spark.createDataFrame(data, "g string, t int, v string")
    got = {(r.g, r.t): r.prev for r in previous_value(df, ["g"], ["t"], "v", "prev").collect()}
    expected, last = {}, {}
    for g, t, v in sorted(data, key=lambda x: (x[0] is not None, x[0] or "", x[1])):
        expected[(g, t)] = last.get(g)
        last[g] = v
    assert got == expected
