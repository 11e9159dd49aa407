"""Bucketed tables: a change rewrites one bucket, a replay none, and a stop is not seen."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from leaguestat.sources import buckets
from leaguestat.sources.tables import SCHEMAS
from leaguestat.streaming import histories

PLAYERS = [(k, f"Player {k}", str(100 + k), 1, "1,2") for k in range(200)]


def versions(root: str) -> dict:
    """Version folders and the buckets each of them holds."""
    return {name: {part for part in os.listdir(f"{root}/{name}") if part.startswith("bucket=")}
            for name in os.listdir(root) if name.startswith("version=")}


def response(player_id, day, ids):
    body = "[" + ",".join(f'{{"idtournament": {k}}}' for k in ids) + "]"
    return player_id, dt.datetime(2025, 1, day), 200, body


def test_a_stream_batch_rewrites_what_it_changes(spark, scratch):
    players, landing = spark.createDataFrame(PLAYERS, SCHEMAS["players"]), f"{scratch}/landing/"

    def arrive(*rows):
        spark.createDataFrame(rows, SCHEMAS["history_responses"]).coalesce(1).write.mode("append").parquet(landing)
        found = histories.refresh_histories_stream(spark, players, landing, f"{scratch}/work").collect()
        return {r.id: r.tournaments for r in found if r.changed}

    assert arrive(response("105", 5, [9])) == {5: "9"}
    assert arrive(response("105", 3, [8])) == {5: "9"}  # late, so not applied
    assert arrive(response("106", 3, [1, 2])) == {5: "9"}
    assert {len(held) for name, held in versions(f"{scratch}/work/players").items() if name != "version=start"} == {1}
    assert len(versions(f"{scratch}/work/players")) == 2
    assert arrive(response("105", 6, [1, 2])) == {}  # back to the first text


def test_readers_see_the_old_rows_until_the_new_ones_are_published(spark, scratch, monkeypatch):
    table = buckets.BucketedTable(spark, scratch, SCHEMAS["teams"], "id", buckets=4)
    table.write(spark.createDataFrame([(k, "old") for k in range(20)], SCHEMAS["teams"]), "a")

    def stop(*_):
        raise RuntimeError("stopped by the test")

    monkeypatch.setattr(buckets, "publish_parts", stop)
    with pytest.raises(RuntimeError):
        table.write(spark.createDataFrame([(1, "new")], SCHEMAS["teams"]), "b")
    monkeypatch.undo()
    now = buckets.BucketedTable(spark, scratch, SCHEMAS["teams"], "id")
    assert now.buckets == 4 and {r.name for r in now.read().collect()} == {"old"}
    now.write(spark.createDataFrame([(1, "new")], SCHEMAS["teams"]), "b")
    assert [tuple(r) for r in buckets.BucketedTable(spark, scratch, SCHEMAS["teams"], "id").read().collect()] == [(1, "new")]
