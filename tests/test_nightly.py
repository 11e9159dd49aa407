"""The nightly league job: all of a batch is seen, or none of it, and never twice."""

from __future__ import annotations

import datetime as dt

import pytest

from leaguestat.operators.scoring import InvalidLadder
from leaguestat.plans import nightly, standings
from leaguestat.sources import storage
from tests.compare import spark_rows
from tests.tables import league

FORMS = [(1, dt.date(2024, 3, 15), '{"Team 1": "9", "Newcomers": "12"}'), (2, dt.date(2024, 3, 15), '{"Nobody": "3"}')]


def tables(spark, **more) -> str:
    return league(spark, [(1, 1, 10), (1, 2, 8)], **({"team_requests": [(1, "Newcomers"), (2, None)],
                                                     "result_submissions": FORMS} | more))


def seen(spark, folder, out) -> dict:
    return {name: spark_rows(table) for name, table in nightly.published_league(spark, folder, out).items()}


def test_forms_may_name_teams_registered_in_the_same_run(spark, scratch):
    folder = tables(spark)
    found = {(r.team_name, r.label): float(r.value or 0) for r in nightly.nightly_league_update(spark, folder, scratch).collect()}
    assert found["Newcomers", "2024-03-14"] == 10 and found["Team 1", "_sum_"] == 17
    assert [r.reason for r in spark.read.parquet(f"{scratch}/rejects").collect()] == ["unknown_team"]
    assert [r.reason for r in spark.read.parquet(f"{scratch}/team_rejects").collect()] == ["null_name"]


def test_a_stopped_run_shows_nothing_and_its_retry_counts_once(spark, scratch, monkeypatch):
    folder = tables(spark)
    before, steps = seen(spark, folder, scratch), []

    def stop_after(count):
        for name in ("append_rows", "publish_parts"):
            real = getattr(storage, name)

            def step(*args, real=real):
                if len(steps) >= count:
                    raise RuntimeError("stopped by the test")
                steps.append(name)
                return real(*args)
            monkeypatch.setattr(storage, name, step)

    for count in (1, 4, 7):  # the eighth step publishes
        steps.clear()
        stop_after(count)
        with pytest.raises(RuntimeError, match="stopped by the test"):
            nightly.nightly_league_update(spark, folder, scratch, "night-1")
        monkeypatch.undo()
        assert seen(spark, folder, scratch) == before
    first = spark_rows(nightly.nightly_league_update(spark, folder, scratch, "night-1"))
    after = seen(spark, folder, scratch)
    assert len(after["game_result"]) == 4 and after["standings"] == first
    assert spark_rows(nightly.nightly_league_update(spark, folder, scratch, "night-1")) == first
    assert seen(spark, folder, scratch) == after


def test_the_next_night_builds_on_the_last(spark, scratch):
    nightly.nightly_league_update(spark, tables(spark), scratch, "night-1")
    folder = tables(spark, team_requests=[], result_submissions=[(3, dt.date(2024, 4, 2), '{"Newcomers": "1"}')])
    found = {(r.team_name, r.label): float(r.value or 0)
             for r in nightly.nightly_league_update(spark, folder, scratch, "night-2").collect()}
    assert found["Newcomers", "_sum_"] == 20 and found["Newcomers", "2024-04-01"] == 10


def test_without_requests_the_standings_stay(spark, scratch):
    folder = tables(spark, team_requests=[], result_submissions=[])
    assert spark_rows(nightly.nightly_league_update(spark, folder, scratch)) == spark_rows(standings.season_standings(spark, folder))


def test_an_invalid_ladder_stops_the_run_before_it_writes(spark, scratch, monkeypatch):
    monkeypatch.setattr(storage, "append_rows", lambda *_: pytest.fail("written"))
    with pytest.raises(InvalidLadder):
        nightly.nightly_league_update(spark, tables(spark, ladder=[(1, 5), (1, 4)]), scratch)


def player_tables(spark, **more) -> str:
    # Pages and responses made up for the test.
    row = '<tr><td>{}</td><td><a href="/b/tournament/{}/">Cup</a></td></tr>'
    listing = "<table><tbody>" + row.format("02.03.2024", 7) + row.format("01.03.2024", 12) + "</tbody></table>"
    roster = '<a class="hover:underline text-sm" href="/b/player/{}/">x</a>'
    day = dt.datetime(2025, 1, 1)
    return league(spark, [(1, 1, 10)], players=[(1, "Ann", "100", 1, "7,5,5"), (2, "Bob", "200", None, None), (3, "Cy", "300", 1, "")], **({
        "team_requests": [(1, "Newcomers")],
        "player_requests": [(1, "Dee", "400", "Newcomers"), (2, "Eve", "500", "Nobody")],
        "history_responses": [("200", day, 200, '[{"idtournament": 3}]'), ("400", day, 500, None)],
        "fetched_pages": [("/b/tournaments/?page=1", day, listing), ("/b/tournament/7/", day, roster.format(100) + roster.format(400)),
                          ("/b/tournament/12/", day, roster.format(100) + roster.format(200) + roster.format(400))]} | more))


def test_players_are_registered_refreshed_and_completed(spark, scratch):
    folder = player_tables(spark)
    found = {r.id: (r.fio, r.team_id, r.tournaments, r.n_added)
             for r in nightly.nightly_player_update(spark, folder, scratch, "night-1").collect()}
    assert found == {1: ("Ann", 1, "7,5,5,12", 1), 2: ("Bob", None, "3,12", 1), 3: ("Cy", 1, "", 0), 4: ("Dee", 2, "12,7", 2)}
    reasons = {name: [r.reason for r in spark.read.parquet(f"{scratch}/{name}").collect()] for name in ("player_rejects", "history_failures")}
    assert reasons == {"player_rejects": ["unknown_team"], "history_failures": ["status"]}
    assert [r.player_id for r in spark.read.parquet(f"{scratch}/worklist").collect()] == ["400"]
    # A second run of the batch changes nothing; the next night finds no gaps left.
    assert nightly.nightly_player_update(spark, folder, scratch, "night-1").count() == 4
    later = player_tables(spark, team_requests=[], player_requests=[], history_responses=[])
    again = nightly.nightly_player_update(spark, later, scratch, "night-2").collect()
    assert {r.id: (r.fio, r.team_id, r.tournaments, r.n_added) for r in again} == {k: (*v[:3], 0) for k, v in found.items()}


def test_a_stopped_player_update_shows_nothing(spark, scratch, monkeypatch):
    folder = player_tables(spark)
    monkeypatch.setattr(storage, "publish_parts", lambda *_: pytest.fail("stopped by the test"))
    with pytest.raises(pytest.fail.Exception, match="stopped by the test"):
        nightly.nightly_player_update(spark, folder, scratch, "night-1")
    seen = nightly.published_players(spark, folder, scratch)
    assert (seen["players"].count(), seen["teams"].count()) == (3, 1)
