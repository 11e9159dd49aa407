"""Team ratings against the solved equations, also where groups of teams seldom meet."""

from __future__ import annotations

import numpy as np
import pytest

from leaguestat.operators.rating import team_strength_rating

SCHEMA = "game_id long, team_id long, team_name string, team_score long"


def solved(results: list, prior: float = 2.0) -> dict:
    teams, games = (sorted({row[k] for row in results}) for k in (1, 0))
    size = len(teams) + len(games)
    left, right = np.zeros((size, size)), np.zeros(size)
    for game, team, score in results:
        both = [teams.index(team), len(teams) + games.index(game)]
        left[np.ix_(both, both)] += 1
        right[both] += score
    left[range(len(teams)), range(len(teams))] += prior
    return dict(zip(teams, np.linalg.solve(left, right)))


@pytest.mark.parametrize("meetings", [1, 60])
def test_ratings_settle(spark, meetings):
    rng = np.random.default_rng(meetings)
    results = [(game, team, int(rng.integers(0, 9)) + 14 * (team >= 4)) for game in range(120)
               for team in (range(4) if game % 2 else range(4, 8))]
    results += [(1000 + game, team, 5 + 14 * (team == 4)) for game in range(meetings) for team in (0, 4)]
    results += results[:5]
    rows = [(g, t, f"T{t}", s) for g, t, s in results] + [(1, 3, "T3", None)]
    found = team_strength_rating(spark.createDataFrame(rows, SCHEMA)).collect()
    expected = solved(results)
    assert {r.team_id: round(r.rating, 3) for r in found} == pytest.approx({t: round(v, 3) for t, v in expected.items()}, abs=2e-3)
    assert found[0].rounds <= 9


def test_no_scored_results_give_no_ratings(spark):
    assert team_strength_rating(spark.createDataFrame([(1, 1, "T", None)], SCHEMA)).count() == 0
