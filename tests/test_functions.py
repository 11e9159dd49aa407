"""Column expressions and snapshot storage, checked on small built rows.

Names and texts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import sys
import tempfile

import pyarrow as pa
from pyspark.sql import functions as F

from leaguestat.functions import columns as C
from leaguestat.sources import storage


def one_col(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {kind}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_listing_dates(spark):
    got = one_col(spark, ["07.03.2024", "7.3.2024", "31.02.2024", "007.03.2024", "7.3.24", "", None],
                  lambda c: C.parse_listing_date(c))
    assert got == [dt.date(2024, 3, 7), dt.date(2024, 3, 7), None, None, None, None, None]


def test_href_ids(spark):
    got = one_col(spark, ["/b/player/7/", "/b/player/7", "plain", "/", None], C.href_id)
    assert got == ["7", "player", None, "", None]


def test_team_name_rule(spark):
    names = ["Alpha-1, b_c", "Ёжик ёлка", "tab\\there", "line\\n", "", "Wow!", "ë", "Ок 42"]
    names = [n.replace("\\t", "\t").replace("\\n", "\n") for n in names]
    assert one_col(spark, names, C.team_name_ok) == [True, True, False, False, False, False, False, True]


def test_history_splitting(spark):
    assert one_col(spark, ["1,2,,2", "", None], C.split_history) == [["1", "2", "", "2"], [], None]
    assert one_col(spark, ["1,2", "", None], C.history_tokens) == [["1", "2"], [], []]


def test_points_rounding_halves_up(spark):
    df = spark.createDataFrame([(23, 40), (1, 8), (22, 3), (0, 5), (1, 200)], "s long, n long")
    got = [r[0] for r in df.select(C.mean_points("s", "n")).collect()]
    assert [str(g) for g in got] == ["0.58", "0.13", "7.33", "0.00", "0.01"]


def test_whitespace_strip(spark):
    assert one_col(spark, ["\n  7.3.2024 \t", " x "], C.strip_ws) == ["7.3.2024", "x"]


def test_snapshots_never_overwrite_and_latest_wins(spark):
    root = tempfile.mkdtemp(prefix="run-snap-")
    assert storage.latest_snapshot(spark, root) is None
    first = storage.write_snapshot(spark.createDataFrame([(1,)], "v int"), root)
    second = storage.write_snapshot(spark.createDataFrame([(2,)], "v int"), root)
    assert first != second
    assert storage.latest_snapshot(spark, root) == second
    assert [r.v for r in spark.read.parquet(first).collect()] == [1]
    again = storage.write_snapshot(spark.createDataFrame([(3,)], "v int"), root, snapshot_id="b7")
    storage.write_snapshot(spark.createDataFrame([(4,)], "v int"), root, snapshot_id="b7")
    assert [r.v for r in spark.read.parquet(again).collect()] == [4]
    assert [r.v for r in storage.read_latest(spark, root).collect()] == [4]


def test_json_lines_are_compressed_and_read_back(spark):
    record = '{"team_name":"Ёж"' + ',"2024-03-07":null' * 600 + "}"
    folder = storage.write_json_lines(spark.range(50).select(F.lit(record).alias("record")), tempfile.mkdtemp(prefix="run-"))
    written = spark.read.text(folder)
    assert [row.value for row in written.collect()] == [record] * 50
    assert all(name.endswith(".gz") for name in written.inputFiles())
