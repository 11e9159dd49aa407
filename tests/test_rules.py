"""Scoring and standings rules on small tables built by the tests.

Team names are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from leaguestat.operators import standings as wide
from leaguestat.operators.scoring import InvalidLadder
from leaguestat.plans import standings as S
from tests.tables import league

# The seed season: raw scores per team over seven weekly games (None = absent).
SEED = {
    1: [18, 24, 20, 22, 18, 15, 19],
    2: [16, 21, 18, 14, 12, None, 15],
    3: [None, 15, 16, 16, 18, 9, 10],
    4: [12, 21, 21, 20, 23, 20, 19],
    5: [16, 19, 22, 17, 19, 13, 18],
    6: [14, 25, 25, 26, 22, 18, 19],
    7: [None, None, None, None, 15, 12, None],
    8: [None, None, 15, None, None, None, None],
}


def seed_results():
    return [(g + 1, team, score) for team, scores in SEED.items() for g, score in enumerate(scores)]


def D(x):
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def points_of(spark, results, **kw):
    folder = league(spark, results, **kw)
    return sorted((r.team_name, r.games_date, r._score) for r in S.game_scores(spark, folder).collect())


def test_seed_leaderboard(spark):
    folder = league(spark, seed_results())
    board = [(r.place, r.team_name, r._sum_, r._sum_minus_2) for r in S.leaderboard(spark, folder).collect()]
    expected = [(6, 54.33, 44.33), (4, 43.33, 37.33), (1, 41.83, 36.33), (5, 29, 24), (2, 15, 15),
                (3, 8.5, 7.5), (7, 3, 3), (8, 0, 0)]
    assert sorted(board) == [(i + 1, f"Team {t}", D(a), D(b)) for i, (t, a, b) in enumerate(expected)]


def test_seed_cells_and_payouts(spark):
    folder = league(spark, seed_results())
    cells = {(r.team_name, r.label): r.value for r in S.season_standings(spark, folder).collect()}
    assert cells[("Team 6", "2024-04-18")] == D(7.33)
    assert cells[("Team 1", "2024-04-04")] == D(2.5)
    assert cells[("Team 8", "2024-03-21")] == D(0)
    assert ("Team 8", "2024-03-07") in cells and ("Team 8", "2024-03-28") in cells
    paid = sorted(float(r.paid) for r in S.game_payouts(spark, folder).collect())
    assert paid == [27, 27.99, 28, 28, 28, 28, 28]


def test_all_tied_share_mean(spark):
    got = points_of(spark, [(1, t, 5) for t in range(1, 9)])
    assert {p for _, _, p in got} == {D(3.5)}


def test_tie_at_the_bottom(spark):
    got = points_of(spark, [(1, t, s) for t, s in enumerate([9, 8, 7, 6, 5, 4, 4], start=1)])
    assert [p for _, _, p in got] == [D(x) for x in [10, 7, 5, 3, 2, 0.5, 0.5]]


def test_null_scores_no_place_zero_takes_place(spark):
    got = points_of(spark, [(1, 1, 5), (1, 2, 0), (1, 3, None)])
    assert [p for _, _, p in got] == [D(10), D(7), D(0)]


def test_drop_two_counts_absences_not_missing_rows(spark):
    wins = [(g, 1, 20) for g in (1, 2, 3)] + [(g, 2, 10) for g in (1, 2, 3)]
    folder = league(spark, wins + [(4, 2, 5)])
    totals = {r.team_name: r._sum_minus_2 for r in S.leaderboard(spark, folder).collect()}
    assert totals["Team 1"] == D(10)
    folder = league(spark, wins + [(4, 1, None), (4, 2, 5)])
    totals = {r.team_name: r._sum_minus_2 for r in S.leaderboard(spark, folder).collect()}
    assert totals["Team 1"] == D(20)


def test_repeated_rows_once_in_cell_twice_in_total(spark):
    folder = league(spark, [(1, 1, 5), (1, 2, 3), (2, 1, 5), (2, 2, 3)],
                    games=[(1, dt.date(2024, 3, 7)), (2, dt.date(2024, 3, 7))])
    rows = {(r.team_name, r.label): r.value for r in S.season_standings(spark, folder).collect()}
    assert rows[("Team 1", "2024-03-07")] == D(8.5)
    assert rows[("Team 2", "2024-03-07")] == D(4)
    assert rows[("Team 1", "_sum_")] == D(17) and rows[("Team 2", "_sum_")] == D(8)


def test_rounding_forty_way_tie(spark):
    got = points_of(spark, [(1, t, 7) for t in range(1, 41)], ladder=[(1, 23)])
    assert {p for _, _, p in got} == {D(0.58)}


def test_two_games_give_null_drop_total_sorted_last(spark):
    folder = league(spark, [(1, 1, 5), (2, 1, 5), (1, 2, 1), (2, 2, 1), (3, 2, 1)])
    board = [(r.team_name, r._sum_minus_2) for r in S.leaderboard(spark, folder).collect()]
    board.sort(key=lambda x: x[0])
    places = {r.team_name: r.place for r in S.leaderboard(spark, folder).collect()}
    assert dict(board)["Team 1"] is None and places["Team 1"] == 2


def test_types_add_up(spark):
    results = [(g, 1, 20, "X") for g in (1, 2, 3)] + [(4, 1, 20, "Y")] + \
              [(g, 2, 10, "X") for g in (1, 2, 3)] + [(4, 2, 10, "Y")]
    games = [(1, dt.date(2024, 3, 7)), (2, dt.date(2024, 3, 14)), (3, dt.date(2024, 3, 21)), (4, dt.date(2024, 3, 7))]
    folder = league(spark, results, games=games)
    rows = {(r.team_name, r.label): r.value for r in S.season_standings(spark, folder).collect()}
    assert rows[("Team 1", "2024-03-07")] == D(20)
    assert rows[("Team 1", "_sum_")] == D(40)
    assert rows[("Team 1", "_sum_minus_2")] == D(10)


def test_namesakes_merge_and_teams_without_results_absent(spark):
    folder = league(spark, [(1, 1, 5), (1, 2, 3)], teams=[(1, "Same"), (2, "Same"), (3, "Idle")])
    names = [r.team_name for r in S.leaderboard(spark, folder).collect()]
    assert names == ["Same"]


def test_an_eighth_date_adds_a_column(spark):
    folder = league(spark, seed_results() + [(8, 1, 10)])
    assert len(S.standings_wide(spark, folder).columns) == 3 + 8


def test_wide_rows_of_all_teams_never_meet_in_one_task(spark, monkeypatch):
    monkeypatch.setattr(wide, "CELLS_PER_TASK", 120)
    folder = league(spark, [(game, team, team) for team in range(1, 201) for game in (1, 2)])
    table = S.standings_wide(spark, folder)
    per_task = table.groupBy(F.spark_partition_id()).count().collect()
    assert sum(row["count"] for row in per_task) == 200
    assert max(row["count"] for row in per_task) <= 80
    assert {row.team_name for row in table.filter("`2024-03-07` is not null and `2024-03-14` is not null").collect()} \
        == {f"Team {team}" for team in range(1, 201)}


@pytest.mark.parametrize("ladder", [[(1, 10), (1, 7)], [(-1, 5), (1, 10)], [(1, -3)], [(None, 3)]])
def test_invalid_ladder_refused(spark, ladder):
    folder = league(spark, [(1, 1, 5)], ladder=ladder)
    assert S.validate_ladder(spark, folder).count() >= 1
    with pytest.raises(InvalidLadder):
        S.game_scores(spark, folder)


def test_payouts_law_on_test_tables(spark, data_root):
    rows = S.game_payouts(spark, f"{data_root}/sf0.01").collect()
    assert rows and all(abs(float(r.paid) - r.ladder_paid) <= 0.005 * r.tie_groups + 1e-9 for r in rows)


def test_positions_are_a_permutation(spark, data_root):
    from pyspark.sql import functions as F
    pos = S.game_positions(spark, f"{data_root}/sf0.01").filter("pos >= 0")
    bad = pos.groupBy("games_date", "game_type").agg(
        F.count("*").alias("n"), F.min("pos").alias("lo"), F.max("pos").alias("hi"),
        F.count_distinct("pos").alias("d")).filter("lo != 1 OR hi != n OR d != n")
    assert bad.count() == 0


def test_json_export_round_trip(spark, data_root):
    import json as _json
    import tempfile as _tempfile
    folder = f"{data_root}/sf0.01"
    out = _tempfile.mkdtemp(prefix="run-json-")
    records = {r.team_name: _json.loads(r.record) for r in S.standings_json_export(spark, folder, out=out).collect()}
    dates = [r.date_key for r in S.game_dates(spark, folder).collect()]
    cells = {}
    for r in S.season_standings(spark, folder).collect():
        cells.setdefault(r.team_name, {})[r.label] = r.value
    assert records.keys() == cells.keys()
    for team, record in records.items():
        assert set(record) == {"team_name", "_sum_", "_sum_minus_2", *dates}
        for key in ["_sum_", "_sum_minus_2", *dates]:
            want = cells[team].get(key)
            assert (record[key] is None and want is None) or Decimal(str(record[key])) == want
    assert spark.read.text(f"{out}/records").count() == len(records)


def test_empty_ladder_pays_nothing(spark):
    got = points_of(spark, [(1, 1, 5), (1, 2, 3), (1, 3, None)], ladder=[])
    assert [p for _, _, p in got] == [D(0), D(0), D(0)]


def test_short_ladder_pays_only_its_places(spark):
    got = points_of(spark, [(1, t, 10 - t) for t in range(1, 6)], ladder=[(1, 9), (3, 4)])
    assert [p for _, _, p in got] == [D(9), D(0), D(4), D(0), D(0)]


def test_round_points_per_tie_group(spark):
    from leaguestat.plans import columns
    folder = league(spark, seed_results())
    rows = {(str(r.games_date), r.team_score): (r.tie_size, r.places_points, r._score)
            for r in columns.round_points(spark, folder).collect()}
    assert rows[("2024-04-18", 19)] == (3, 22, D(7.33))
    assert rows[("2024-04-04", 18)] == (2, 5, D(2.5))


def test_default_game_date_and_urls(spark):
    import json as _json
    from leaguestat.plans import columns
    from tests.tables import write_tables
    folder = write_tables(spark, result_submissions=[(1, dt.date(2025, 3, 1), _json.dumps({}))],
                          players=[(1, "Made Up", "7", None, None)])
    assert [r.game_date for r in columns.default_game_date(spark, folder).collect()] == [dt.date(2025, 2, 28)]
    urls = columns.entity_urls(spark, folder, api_base="https://api.example.test").collect()
    assert [(r.page_url, r.api_url) for r in urls] == [("/b/player/7/", "https://api.example.test/players/7/tournaments")]
