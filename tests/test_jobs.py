"""Participation, result entry, history sync and harvest rules on built tables.

All names, ids, responses and pages here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import numpy as np
from pyspark.sql import functions as F

from leaguestat.operators import rating as R
from leaguestat.operators.absence import absence_prediction
from leaguestat.operators.scoring import result_facts
from leaguestat.plans import ingest as I
from leaguestat.plans import participation as P
from tests.tables import write_tables

T0 = dt.datetime(2025, 1, 1, 12, 0)

PLAYERS = [(1, "Ann Lee", "71", 1, "8309,640"), (2, "Bo Kim", "72", 1, "8583,8583,8309"),
           (3, "Ann Lee", "73", None, "640"), (4, "Cy Diaz", "74", 2, None), (5, "Di Roe", "75", 2, "")]
TEAMS = [(1, "Alpha"), (2, "Beta")]


def test_packet_check_answers_in_order(spark):
    body = json.dumps(["8309", "", "830", "8583", 640, "8309", True])
    folder = write_tables(spark, players=PLAYERS, teams=TEAMS, packet_requests=[(1, T0, body), (2, T0, "{}")])
    rows = sorted(P.packet_check(spark, folder).collect(), key=lambda r: r.request_pos)
    got = [(r.request_pos, r.packet, [p.player_id for p in r.players]) for r in rows]
    assert got == [(1, "8309", ["71", "72"]), (3, "830", []), (4, "8583", ["72"]),
                   (5, "640", ["71", "73"]), (6, "8309", ["71", "72"])]
    assert [r.request_id for r in P.packet_request_rejects(spark, folder).collect()] == [2]
    assert sorted(r.id for r in P.roster(spark, folder).collect()) == [1, 2, 4, 5]


def test_player_histories_keep_null_and_empty(spark):
    folder = write_tables(spark, players=PLAYERS)
    hist = {r.id: r.tournaments for r in P.player_histories(spark, folder).collect()}
    assert hist[2] == ["8583", "8583", "8309"] and hist[4] is None and hist[5] == []
    only = {r.id for r in P.player_histories(spark, folder, ids=["72", "75"]).collect()}
    assert only == {2, 5}


def submission_folder(spark, payloads, teams=((2, "Alpha"), (9, "Alpha"), (3, "Beta"))):
    rows = [(i + 1, dt.date(2025, 3, 8), p) for i, p in enumerate(payloads)]
    return write_tables(spark, result_submissions=rows, teams=list(teams), games=[(100, dt.date(2025, 1, 1))])


def test_score_text_rules(spark):
    folder = submission_folder(spark, [json.dumps({"A": "18", "B": "", "C": "abc", "D": "12.5", "E": " 18", "F": 7})])
    got = {r.team_name: (r.team_score, r.valid) for r in I.normalize_scores(spark, folder).collect()}
    assert got == {"A": (18, True), "B": (None, True), "C": (None, False), "D": (None, False),
                   "E": (None, False), "F": (None, False)}


def test_forms_are_judged_whole(spark):
    payloads = [json.dumps({"Alpha": "18", "Beta": ""}),
                json.dumps({"Alpha": "18", "Nobody": "3"}),
                json.dumps({"Alpha": "x1"}),
                "{broken",
                json.dumps({"Alpha": "5", "Bad!name": "zz"})]
    folder = submission_folder(spark, payloads)
    reasons = {r.submission_id: r.reason for r in I.submission_rejects(spark, folder).collect()}
    assert reasons == {2: "unknown_team", 3: "bad_score", 4: "bad_payload"}
    out = tempfile.mkdtemp(prefix="run-ingest-")
    rows = I.ingest_result_submissions(spark, folder, out=out, batch_id="b1").collect()
    got = sorted((r.submission_id, r.team_id, r.team_score, r.game_id, r.game_date) for r in rows)
    assert got == [(1, 3, None, 103, dt.date(2025, 3, 7)), (1, 9, 18, 103, dt.date(2025, 3, 7)),
                   (5, 9, 5, 111, dt.date(2025, 3, 7))]
    I.ingest_result_submissions(spark, folder, out=out, batch_id="b1")
    assert spark.read.parquet(f"{out}/games").count() == 2
    assert spark.read.parquet(f"{out}/game_result").count() == 3


def test_register_players_resolves_smallest_id(spark):
    folder = write_tables(spark, teams=[(2, "Alpha"), (9, "Alpha")], players=PLAYERS,
                          player_requests=[(1, "New One", "900", "Alpha"), (2, None, "901", "Alpha"),
                                           (3, "New Two", "902", "Nowhere")])
    rows = I.register_players(spark, folder, out=tempfile.mkdtemp(prefix="run-")).collect()
    assert [(r.seq, r.id, r.team_id, r.tournaments) for r in rows] == [(1, 6, 2, None)]
    work = I.refresh_worklist(spark, folder, api_base="https://api.example.test", only_new=True).collect()
    assert [(r.player_id, r.url) for r in work] == [("900", "https://api.example.test/players/900/tournaments")]


def test_register_teams_numbers_in_request_order(spark):
    folder = write_tables(spark, teams=TEAMS, team_requests=[(5, "Gamma"), (3, None), (1, "Alpha"), (9, " ")])
    rows = sorted((r.seq, r.id, r.name) for r in I.register_teams(spark, folder, out=tempfile.mkdtemp()).collect())
    assert rows == [(1, 3, "Alpha"), (5, 4, "Gamma"), (9, 5, " ")]


def history_folder(spark, players, responses):
    return write_tables(spark, players=players, history_responses=responses)


def listing_page(rows):
    body = "".join(f"<tr><td> {d} </td><td><a href=\"/b/tournament/{t}/\">{n}</a></td></tr>" for d, t, n in rows)
    return f"<html><table><thead><tr><th>d</th></tr></thead><tbody>{body}</tbody></table></html>"


def roster_page(ids):
    links = "".join(f'<div><a class="hover:underline  text-sm" href="/b/player/{i}/">p</a>'
                    f'<a class="hover:underline" href="/b/team/1/">t</a></div>' for i in ids)
    return f"<html><body>{links}<a class=\"text-sm hover:underline\" href=\"/b/player/0/\">x</a></body></html>"


def harvest_pages():
    listing = listing_page([("07.03.2024", 10, "Cup &amp; Co"), ("30.06.2025", 11, "Today"),
                            ("1.7.2025", 12, "Future"), ("31.02.2024", 13, "Impossible"), ("7.3.2024", 14, "Empty")])
    return [("/b/tournaments/?page=1", T0, listing), ("/b/tournament/10/", T0, roster_page([7, 8, 7])),
            ("/b/tournament/11/", T0, roster_page([9])), ("/b/tournament/12/", T0, roster_page([1])),
            ("/b/tournament/14/", T0, roster_page([]))]


def test_approx_reach_close_to_exact(spark, data_root):
    folder = f"{data_root}/sf0.01"
    exact = {r.tournament: r.n_players for r in P.tournament_players(spark, folder).collect()}
    approx = {r.tournament: r.est_players for r in P.approx_tournament_reach(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    for token, n in exact.items():
        assert (approx[token] == n) if n < 100 else abs(approx[token] - n) <= 0.05 * n


def test_approx_quantiles_within_rank_error(spark, data_root):
    from leaguestat.plans import quality
    folder = f"{data_root}/sf0.01"
    approx = {(r.games_date, r.game_type): r for r in quality.approx_score_quantiles(spark, folder).collect()}
    facts = quality.tables.load_league_tables(spark, folder)
    rows = result_facts(facts["game_result"], facts["teams"], facts["games"]).filter("team_score IS NOT NULL") \
        .groupBy("games_date", "game_type").agg(F.sort_array(F.collect_list("team_score")).alias("s")).collect()
    for r in rows:
        got, n = approx[(r.games_date, r.game_type)], len(r.s)
        assert got.n == n
        for q, v in ((0.5, got.median_score), (0.9, got.p90_score)):
            exact_rank = next(i for i in range(1, n + 1) if i >= q * n)
            ranks = [i + 1 for i, x in enumerate(r.s) if x == v]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= 0.01 * n + 1


def test_rating_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    truth = {t: rng.normal(0, 3) for t in range(1, 13)}
    rows = []
    for g in range(1, 31):
        for t in rng.choice(list(truth), size=6, replace=False):
            rows.append((g, int(t), int(max(0, round(20 + g % 5 + truth[t] + rng.normal(0, 1))))))
    folder = write_tables(spark, teams=[(t, f"T{t}") for t in truth], games=[(g, dt.date(2024, 1, g % 28 + 1)) for g in range(1, 31)],
                          game_result=[(g, "ЧГК", t, s) for g, t, s in rows], scores=[(1, 10)], players=[])
    from leaguestat.sources.tables import load_league_tables
    tb = load_league_tables(spark, folder)
    got = {r.team_id: r.rating for r in R.team_strength_rating(
        result_facts(tb["game_result"], tb["teams"], tb["games"]), rounds=200, tolerance=1e-9).collect()}
    ratings = {t: 0.0 for t in truth}
    for _ in range(200):
        eff = {g: np.mean([s - ratings[t] for gg, t, s in rows if gg == g]) for g in {r[0] for r in rows}}
        raw = {t: sum(s - eff[g] for g, tt, s in rows if tt == t) / (sum(1 for r in rows if r[1] == t) + 2.0) for t in truth}
        mean = np.mean(list(raw.values()))
        ratings = {t: v - mean for t, v in raw.items()}
    assert all(abs(got[t] - ratings[t]) < 1e-4 for t in truth)
    assert np.corrcoef([got[t] for t in truth], [truth[t] for t in truth])[0, 1] > 0.9


def test_absence_prediction_beats_base_rate_on_held_out_days(spark):
    games = [(g, dt.date(2024, 1, 4) + dt.timedelta(days=7 * g)) for g in range(30)]
    results = [(g, "ЧГК", t, None if (t <= 5 or (t == 6 and g % 3 == 0)) else 10 + t) for g, _ in games for t in range(1, 21)]
    folder = write_tables(spark, teams=[(t, f"T{t}") for t in range(1, 21)], games=games, game_result=results,
                          scores=[(1, 10)], players=[])
    from leaguestat.sources.tables import load_league_tables
    tb = load_league_tables(spark, folder)
    out = absence_prediction(result_facts(tb["game_result"], tb["teams"], tb["games"]), train_until=dt.date(2024, 5, 1))
    rows = out.collect()
    accuracy = np.mean([r.predicted_absent == r.absent for r in rows])
    base = max(np.mean([r.absent for r in rows]), 1 - np.mean([r.absent for r in rows]))
    assert rows and accuracy >= base and accuracy > 0.9


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_packet_match_is_an_equi_join(spark, data_root):
    plan = plan_text(P.packet_matches(spark, f"{data_root}/sf0.01"))
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_standings_stay_in_the_jvm(spark, data_root):
    from leaguestat.plans import standings as S
    for df in (S.season_standings(spark, f"{data_root}/sf0.001", out=tempfile.mkdtemp(prefix="run-")),
               S.game_scores(spark, f"{data_root}/sf0.001"), P.packet_check(spark, f"{data_root}/sf0.001")):
        plan = plan_text(df)
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_roster_json_export_keeps_nulls(spark):
    folder = write_tables(spark, players=PLAYERS, teams=TEAMS)
    rows = {r.player_id: json.loads(r.record) for r in P.roster_json_export(spark, folder, out=tempfile.mkdtemp()).collect()}
    assert set(rows) == {"71", "72", "74", "75"}
    assert rows["71"] == {"fio": "Ann Lee", "player_id": "71", "team_name": "Alpha", "player_url": "/b/player/71/"}


def test_chosen_ids_filter_reaches_the_scan(spark, data_root):
    df = P.player_histories(spark, f"{data_root}/sf0.01", ids=["100001", "100002"])
    plan = plan_text(df)
    assert "PushedFilters" in plan and "In(player_id" in plan
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<id:bigint,fio:string,player_id:string,team_id:bigint,tournaments:string>" in scan
    counts = plan_text(P.player_tournament_counts(spark, f"{data_root}/sf0.01"))
    assert "fio" not in [line for line in counts.split("\n") if "FileScan parquet" in line][0].split("ReadSchema")[1]


def test_append_games_matches_result_entry(spark):
    payloads = [json.dumps({"Alpha": "18", "Beta": ""}), json.dumps({"Alpha": "x1"}), json.dumps({})]
    folder = submission_folder(spark, payloads)
    rows = sorted((r.id, r.date) for r in I.append_games(spark, folder, out=tempfile.mkdtemp(prefix="run-")).collect())
    assert rows == [(103, dt.date(2025, 3, 7)), (107, dt.date(2025, 3, 7))]


def test_replace_tables_writes_published_snapshots(spark):
    from leaguestat.plans import quality
    from leaguestat.sources import storage
    folder = write_tables(spark, teams=TEAMS + [(3, None)], games=[], game_result=[], scores=[(1, 10)], players=PLAYERS)
    out = tempfile.mkdtemp(prefix="run-replace-")
    counts = {r.table_name: r.rows_written for r in quality.replace_tables(spark, folder, out=out).collect()}
    assert counts == {"teams": 2, "games": 0, "game_result": 0, "scores": 1, "players": 5}
    assert storage.read_latest(spark, f"{out}/teams").count() == 2
