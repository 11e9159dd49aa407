"""Streams fed in several out-of-order files equal the batch jobs, also after a restart."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from leaguestat.operators import ingest, scoring, standings
from leaguestat.sources.tables import load_league_tables, read_table, split_required
from leaguestat.streaming import histories, pages, standings as live, submissions
from tests.compare import assert_same, spark_rows


def land(df, order_col, pieces=3):
    """Write ``df`` as several files, newest rows first, to a landing folder."""
    folder = tempfile.mkdtemp(prefix="run-landing-") + "/"
    ranked = df.withColumn("_piece", F.abs(F.xxhash64(*df.columns)) % pieces)
    for piece in range(pieces):
        part = ranked.filter(F.col("_piece") == piece).drop("_piece").orderBy(F.desc(order_col))
        part.coalesce(1).write.mode("append").parquet(folder)
    return folder


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_submission_stream_equals_batch(spark, folder):
    teams = split_required(read_table(spark, folder, "teams"), "teams")[0]
    games = split_required(read_table(spark, folder, "games"), "games")[0]
    subs = read_table(spark, folder, "result_submissions")
    source, work = land(subs, "submitted_on"), tempfile.mkdtemp(prefix="run-")
    forms, entries, _ = ingest.judge_submissions(subs, teams)
    base = int(games.agg(F.max("id")).first()[0])
    expected = spark_rows(ingest.new_game_rows(forms, entries, base)[1])
    assert_same(spark_rows(submissions.submission_ingest_stream(spark, teams, games, source, work, max_files=1)),
                expected)
    assert_same(spark_rows(submissions.submission_ingest_stream(spark, teams, games, source, work, max_files=1)),
                expected)


def test_standings_stream_equals_batch(spark, data_root):
    t = load_league_tables(spark, f"{data_root}/sf0.001")
    source, work = land(t["game_result"], "game_id"), tempfile.mkdtemp(prefix="run-")
    facts = scoring.result_facts(t["game_result"], t["teams"], t["games"])
    expected = spark_rows(standings.season_standings(scoring.points_table(facts, scoring.checked_ladder(t["scores"]))))
    out = live.standings_stream(spark, t["teams"], t["games"], t["scores"], source, work, max_files=1)
    assert_same(spark_rows(out), expected)


def stop_once(monkeypatch, module, name):
    """Make ``name`` raise after its work in batch 1, the first time only."""
    work, stopped = getattr(module, name), []

    def wrapper(*args):
        done = work(*args)
        if int(args[-1]) == 1 and not stopped:
            stopped.append(True)
            raise RuntimeError("stopped by the test")
        return done
    monkeypatch.setattr(module, name, wrapper)


@pytest.mark.parametrize("table, order, module, step, start", [
    ("history_responses", "fetched_at", histories, "write_batch",
     lambda t, *a: histories.refresh_histories_stream(t["players"].sparkSession, t["players"], *a, max_files=1)),
    ("result_submissions", "submitted_on", submissions, "ingest_submissions",
     lambda t, *a: submissions.submission_ingest_stream(t["teams"].sparkSession, t["teams"], t["games"], *a, max_files=1)),
    ("fetched_pages", "fetched_at", pages, "write_batch",
     lambda t, *a: pages.page_change_stream(t["teams"].sparkSession, *a, max_files=1)),
    ("game_result", "game_id", live, "write_batch",
     lambda t, *a: live.standings_stream(t["teams"].sparkSession, t["teams"], t["games"], t["scores"], *a, max_files=1)),
])
def test_stream_stopped_in_a_batch_goes_on(spark, data_root, monkeypatch, table, order, module, step, start):
    tables = load_league_tables(spark, f"{data_root}/sf0.001")
    source = land(read_table(spark, f"{data_root}/sf0.001", table), order)
    expected = spark_rows(start(tables, source, tempfile.mkdtemp(prefix="run-")))
    work = tempfile.mkdtemp(prefix="run-")
    stop_once(monkeypatch, module, step)
    with pytest.raises(Exception, match="stopped by the test"):
        start(tables, source, work)
    assert_same(spark_rows(start(tables, source, work)), expected)
