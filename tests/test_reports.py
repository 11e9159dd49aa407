"""Reports over seasons, game days, histories and harvests, on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from leaguestat.plans import ingest, participation, standings
from leaguestat.session import session_setting
from tests.compare import spark_rows
from tests.tables import league, write_tables

RESULTS = [(1, 1, 9), (1, 2, 8), (2, 1, 3), (2, 2, 7), (2, 3, 5), (3, 2, 4), (3, 3, 6)]  # days 7, 14 and 21 March


def test_a_game_counts_in_every_season_that_holds_it(spark):
    day = lambda d: dt.date(2024, 3, d)
    seasons = [(1, "Spring", day(1), day(14)), (2, "Spring", day(14), day(30)), (3, "Backwards", day(20), day(10)),
               (4, "Later", dt.date(2025, 1, 1), dt.date(2025, 2, 1))]
    found = {(r.season_id, r.team_name, r.label): r.value
             for r in standings.season_standings_range(spark, league(spark, RESULTS, seasons=seasons)).collect()}
    assert {key[0] for key in found} == {1, 2}
    assert found[1, "Team 2", "2024-03-14"] == found[2, "Team 2", "2024-03-14"] == 10
    assert (found[1, "Team 2", "_sum_"], found[2, "Team 2", "_sum_"]) == (17, 17)


def test_form_over_single_days_adds_up_to_the_season(spark):
    folder = league(spark, RESULTS)
    for days in (1, 2):
        rows = standings.team_form(spark, folder, days).collect()
        assert max(r.days_counted for r in rows) == days
        if days == 1:
            for team in {r.team_name for r in rows}:
                assert {sum(r.form_points for r in rows if r.team_name == team)} == {r.season_total for r in rows if r.team_name == team}


def test_the_same_ladder_moves_nobody(spark):
    folder = league(spark, RESULTS)
    assert {r.place_change for r in standings.ladder_sensitivity(spark, folder).collect()} == {0}


def test_report_of_the_last_day_ends_in_the_leaderboard(spark):
    folder = league(spark, [*RESULTS, (3, 4, 9)])
    report = standings.game_day_report(spark, folder).collect()
    board = {r.team_name: (r.place, r._sum_minus_2) for r in standings.leaderboard(spark, folder).collect()}
    assert {r.team_name: (r.place, r.total) for r in report} == board
    by_team = {r.team_name: r for r in report}
    assert by_team["Team 1"].points is None and by_team["Team 4"].points == 10
    assert by_team["Team 4"].previous_place is None and by_team["Team 4"].place_change is None
    assert spark_rows(standings.game_day_report(spark, league(spark, []))) == []


def test_forms_of_one_game_match_in_any_order(spark):
    on = dt.date(2024, 3, 15)
    forms = [(5, on, '{"Team 1": "9", "Team 2": ""}'), (6, on, '{"Team 2": "", "\\u0054eam 1": "09", "bad!": "1"}'),
             (7, on, '{"Team 1": "9", "Team 2": "0"}'), (8, dt.date(2024, 3, 16), '{"Team 1": "9", "Team 2": ""}'),
             (9, on, '{"Team 2": "", "Team 1": "9"}'), (10, on, "{}"), (11, on, "{}"), (12, on, '{"Team 1": "x"}')]
    found = ingest.resent_forms(spark, league(spark, [(1, 1, 1), (1, 2, 1)], result_submissions=forms)).collect()
    assert sorted(tuple(r) for r in found) == [(6, 5, dt.date(2024, 3, 14), 2), (9, 5, dt.date(2024, 3, 14), 2)]


@pytest.mark.parametrize("job", [participation.packet_team_conflicts, participation.player_tournament_pairs])
def test_long_histories_spread_over_more_tasks(spark, monkeypatch, job):
    """Names and ids are made up for the test."""
    monkeypatch.setattr("leaguestat.operators.participation.HISTORY_CHARS", 9)
    folder = write_tables(spark, teams=[(k, f"T{k}") for k in range(40)], packet_requests=[(1, dt.datetime(2025, 1, 1), '["830", "9"]')],
                          players=[(k, f"P{k}", str(k), k, "830,9,830") for k in range(40)])
    rows = job(spark, folder).withColumn("task", F.spark_partition_id()).collect()
    assert sorted((r.id if "id" in r else r.team_id, r["packet" if "packet" in r else "tournament"]) for r in rows) == [
        (k, packet) for k in range(40) for packet in ("830", "9")]
    assert len({r.task for r in rows}) > int(spark.conf.get("spark.sql.shuffle.partitions"))


@pytest.mark.parametrize("job", [participation.packet_check, participation.packet_answer_links])
def test_long_packet_lists_spread_over_more_tasks(spark, monkeypatch, job):
    """Names and ids are made up for the test."""
    monkeypatch.setattr("leaguestat.operators.participation.LISTED_AT_ONCE", 9, raising=False)
    wanted = [str(k) for k in range(100, 140)]
    folder = write_tables(spark, packet_requests=[(1, dt.datetime(2025, 1, 1), json.dumps([*wanted, "7", "100"]))],
                          players=[(k, f"P{k}", str(k), None, ",".join(wanted)) for k in range(5)])
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):  # small lists would be sent to every task
        rows = job(spark, folder).withColumn("task", F.spark_partition_id()).collect()
    assert {r.request_pos: (r.packet, [p.fio for p in r.players]) for r in rows} == {
        pos: (packet, [] if packet == "7" else [f"P{k}" for k in range(5)]) for pos, packet in enumerate([*wanted, "7", "100"], 1)}
    assert len({r.task for r in rows}) > int(spark.conf.get("spark.sql.shuffle.partitions"))


@pytest.mark.parametrize("job", [participation.packet_check, participation.packet_answer_links])
def test_answers_about_one_packet_spread_over_tasks(spark, monkeypatch, job):
    """Names and ids are made up for the test."""
    monkeypatch.setattr("leaguestat.operators.participation.ANSWERED_AT_ONCE", 20, raising=False)
    folder = write_tables(spark, packet_requests=[(k, dt.datetime(2025, 1, 1), '["830", "9", "830"]') for k in range(40)],
                          players=[(k, f"P{k}", str(k), None, "830") for k in range(5)])
    rows = job(spark, folder).withColumn("task", F.spark_partition_id()).collect()
    assert sorted((r.request_id, r.request_pos, r.packet, [p.fio for p in r.players]) for r in rows) == [
        (k, pos, packet, [f"P{n}" for n in range(5)] if packet == "830" else [])
        for k in range(40) for pos, packet in enumerate(["830", "9", "830"], 1)]
    per_task = Counter(r.task for r in rows if r.packet == "830")
    assert len(per_task) > 4 and max(per_task.values()) < 40

