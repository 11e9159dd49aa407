"""Data-quality reports over the league tables.

They show what the standings silently drop or merge: results of unknown
teams or games, namesake teams, games without results, and a per-team
attendance summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def orphan_results(game_result: DataFrame, teams: DataFrame, games: DataFrame) -> DataFrame:
    """Result rows whose team or game is unknown (a null id matches nothing)."""
    t = teams.select(F.col("id").alias("team_id"), F.lit(True).alias("_team"))
    g = games.select(F.col("id").alias("game_id"), F.lit(True).alias("_game"))
    joined = game_result.join(t, "team_id", "left").join(g, "game_id", "left")
    reason = (F.when(F.col("_team").isNull() & F.col("_game").isNull(), "both")
              .when(F.col("_team").isNull(), "unknown_team")
              .when(F.col("_game").isNull(), "unknown_game"))
    return joined.select("game_id", "game_type", "team_id", "team_score", reason.alias("reason")) \
        .filter(F.col("reason").isNotNull())


def duplicate_team_names(teams: DataFrame) -> DataFrame:
    """Names held by two or more team ids, with the ids ascending."""
    return (teams.groupBy("name")
            .agg(F.array_sort(F.collect_list("id")).alias("ids"), F.count(F.lit(1)).cast("bigint").alias("n_ids"))
            .filter(F.col("n_ids") > 1))


def empty_games(games: DataFrame, game_result: DataFrame) -> DataFrame:
    """Games with no result rows at all."""
    used = game_result.select(F.col("game_id").alias("id"))
    return games.join(used, "id", "left_anti").select("id", "date")


def team_attendance(facts: DataFrame) -> DataFrame:
    """Per team id: rows scored, absences, first and last game date."""
    return facts.groupBy("team_id", "team_name").agg(
        F.count("team_score").cast("bigint").alias("played"),
        F.count(F.when(F.col("team_score").isNull(), 1)).cast("bigint").alias("absent"),
        F.min("games_date").alias("first_date"),
        F.max("games_date").alias("last_date"))


def approx_score_quantiles(facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of raw scores per game day and type.

    ``percentile_approx`` keeps a mergeable summary per task, so a huge game
    is summarised in parallel; its rank error is at most n / accuracy.
    """
    scored = facts.filter(F.col("team_score").isNotNull())
    q = F.percentile_approx("team_score", [0.5, 0.9], accuracy)
    return scored.groupBy("games_date", "game_type").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")) \
        .select("games_date", "game_type", F.col("n").cast("bigint"),
                F.col("_q")[0].cast("bigint").alias("median_score"),
                F.col("_q")[1].cast("bigint").alias("p90_score"))


def resolve_teams(teams: DataFrame) -> DataFrame:
    """Team id a name resolves to: largest for results, smallest for players."""
    return teams.groupBy("name").agg(
        F.max("id").alias("result_team_id"), F.min("id").alias("player_team_id"),
        F.count(F.lit(1)).cast("bigint").alias("n_ids"))
