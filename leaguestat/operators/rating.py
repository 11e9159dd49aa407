"""Team strength from raw answer counts, beyond the league's place points.

Model: score(game, team) = game_effect(game) + rating(team) + noise.  Ratings
are shrunk towards 0 by ``prior_games`` pseudo-games, so a team with one game is
not extreme, and add up to 0.  A game's effect is the mean of its rows' scores
minus their teams' ratings, which leaves one linear equation per team.

The equations are solved by conjugate gradients: every round reads the results
once, through two group-bys and two joins, and rounds go on until the ratings
have settled.  That takes few of them even where groups of teams seldom meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguestat.session import shared_dir

SMALLEST_STEP = 1e-13  # of the first one; below it, doubles hold no further digits


def _less_game_means(rows: DataFrame, value: str) -> DataFrame:
    """Per team: the sum, over its rows, of ``value`` less its mean in the row's game."""
    means = rows.groupBy("game_id").agg((F.sum(F.col(value) * F.col("n")) / F.sum("n")).alias("_mean"))
    return rows.join(means, "game_id").groupBy("team_id").agg(
        F.sum((F.col(value) - F.col("_mean")) * F.col("n")).alias("_rest"))


def team_strength_rating(facts: DataFrame, prior_games: float = 2.0, tolerance: float = 1e-4,
                         rounds: int | None = None) -> DataFrame:
    """(team_id, team_name, rating, n_games, rounds) fitted to all scored results, to within ``tolerance``.

    ``rounds`` is the most that it may take; without it, the fit goes on until it has settled.
    """
    if prior_games <= 0:
        raise ValueError("prior_games must be above 0")
    shared_dir(facts.sparkSession)
    rows = facts.filter(F.col("team_score").isNotNull()).groupBy("game_id", "team_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("team_score").alias("y")).checkpoint(eager=True)
    weight = rows.groupBy("team_id").agg(F.sum("n").alias("n_games"))
    # gap: what the equations still miss; step: the direction in which ratings move next.
    state = _less_game_means(rows, "y").join(weight, "team_id").select(
        "team_id", "n_games", F.lit(0.0).alias("rating"), F.col("_rest").alias("gap"),
        (F.col("_rest") / (F.col("n_games") + prior_games)).alias("step")).checkpoint(eager=True)
    scaled = F.col("gap") / (F.col("n_games") + prior_games)
    measure = [F.sum(F.col("gap") * scaled).alias("size"), F.max(F.abs(scaled)).alias("most"), F.max("n_games").alias("games")]
    now, done = state.agg(*measure).first(), 0
    # The ratings are off by at most this many times the largest scaled gap.
    enough = max(tolerance * prior_games / ((now.games or 0) + prior_games), SMALLEST_STEP * (now.most or 0))
    while (now.most or 0) > enough and (rounds is None or done < rounds):
        pulled = _less_game_means(rows.join(state.select("team_id", "step"), "team_id"), "step")
        moved = state.join(pulled, "team_id").withColumn("_pull", F.col("_rest") + prior_games * F.col("step")).checkpoint(eager=True)
        length = now.size / moved.agg(F.sum(F.col("step") * F.col("_pull"))).first()[0]
        moved = moved.withColumns({"rating": F.col("rating") + length * F.col("step"),
                                   "gap": F.col("gap") - length * F.col("_pull")})
        before, now, done = now, moved.agg(*measure).first(), done + 1
        state = moved.select("team_id", "n_games", "rating", "gap",
                             (scaled + now.size / before.size * F.col("step")).alias("step"))
    names = facts.select("team_id", "team_name").distinct()
    return state.join(names, "team_id").select("team_id", "team_name", "rating", F.col("n_games").cast("bigint").alias("n_games"),
                                               F.lit(done).cast("int").alias("rounds"))
