"""Scoring and standings jobs over a folder of league tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguestat.operators import scoring, standings
from leaguestat.session import new_run_dir
from leaguestat.sources import storage
from leaguestat.sources.tables import SCHEMAS, load_league_tables, read_table

#: Points of the places that pay under the usual short ladder.
SHORT_LADDER = [(1, 10), (2, 7), (3, 5), (4, 3), (5, 2), (6, 1)]


def _inputs(spark: SparkSession, folder: str):
    tables = load_league_tables(spark, folder)
    facts = scoring.result_facts(tables["game_result"], tables["teams"], tables["games"])
    return tables, facts


def _points(spark: SparkSession, folder: str):
    tables, facts = _inputs(spark, folder)
    ladder = scoring.checked_ladder(tables["scores"])
    return ladder, facts, scoring.points_table(facts, ladder)


def result_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored results with their team name and game date; unknown teams or games drop out."""
    return _inputs(spark, folder)[1]


def validate_ladder(spark: SparkSession, folder: str) -> DataFrame:
    """Problems of the points ladder, one row per row and problem; empty means valid."""
    return scoring.ladder_problems(load_league_tables(spark, folder)["scores"])


def game_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Unique finishing place of every result within its game day and type; absent teams get -1."""
    return scoring.game_positions(_inputs(spark, folder)[1])


def game_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Competition rank (1, 2, 2, 4) of every result within its game day and type; absent teams get -1."""
    return scoring.game_ranks(_inputs(spark, folder)[1])


def ladder_points(spark: SparkSession, folder: str) -> DataFrame:
    """Ladder points each placed result would earn alone at its unique place, before tie sharing."""
    tables, facts = _inputs(spark, folder)
    return scoring.ladder_points(facts, scoring.checked_ladder(tables["scores"]))


def game_scores(spark: SparkSession, folder: str) -> DataFrame:
    """League points of every stored result, tied teams sharing the mean of their places' points."""
    tables, facts = _inputs(spark, folder)
    return scoring.game_scores(facts, scoring.checked_ladder(tables["scores"]))


def games_counted(spark: SparkSession, folder: str) -> DataFrame:
    """Result rows per team name and game type, absences and repeats included."""
    tables, facts = _inputs(spark, folder)
    scoring.checked_ladder(tables["scores"])  # refuses what scoring would refuse
    return facts.groupBy("team_name", "game_type").agg(F.count(F.lit(1)).alias("count_games"))


def result_order(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's results numbered best to worst within each game type."""
    return standings.result_order(_points(spark, folder)[2])


def season_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Season points per team name and game type."""
    return standings.season_totals(_points(spark, folder)[2])


def drop_worst_totals(spark: SparkSession, folder: str, drop: int = 2) -> DataFrame:
    """Season points per team name and game type without the team's two lowest results."""
    return standings.drop_worst_totals(_points(spark, folder)[2], drop)


def standings_long(spark: SparkSession, folder: str, drop: int = 2) -> DataFrame:
    """Detail rows and per-type totals in one relation, the input of the standings pivot."""
    return standings.standings_long(_points(spark, folder)[2], drop)


def game_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Game dates that have results, ascending, with their ISO key and position."""
    return standings.game_dates(_inputs(spark, folder)[1])


def standings_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The standings columns in display order with their titles."""
    return standings.standings_columns(standings.game_dates(_inputs(spark, folder)[1]))


def leaderboard(spark: SparkSession, folder: str, drop: int = 2) -> DataFrame:
    """Teams ranked by the total without their two worst games, highest first."""
    return standings.leaderboard(_points(spark, folder)[2], drop)


def standings_by_name(spark: SparkSession, folder: str, drop: int = 2) -> DataFrame:
    """Team totals listed in team-name order, as the data endpoint returns them."""
    return standings.standings_by_name(_points(spark, folder)[2], drop)


def raw_score_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Team by date sums of raw answer counts with a season total, in long form."""
    return standings.raw_score_matrix(_inputs(spark, folder)[1])


def standings_progression(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's running season total and game count after each of its game days."""
    return standings.standings_progression(_points(spark, folder)[2])


def game_payouts(spark: SparkSession, folder: str) -> DataFrame:
    """Per game day and type: teams placed and absent, points paid and what the ladder pays."""
    ladder, _, points = _points(spark, folder)
    return standings.game_payouts(points, ladder)


def season_standings(spark: SparkSession, folder: str, out: str | None = None, drop: int = 2) -> DataFrame:
    """Standings job: typed tables in, a new standings snapshot out.

    The ladder is checked before any scoring; the result is written as a
    new snapshot under ``out`` (a fresh folder by default) and read back.
    """
    ladder, _, points = _points(spark, folder)
    table_root = out or new_run_dir(spark, "season_standings")
    path = storage.write_snapshot(standings.season_standings(points, drop), table_root)
    return spark.read.parquet(path)


def season_standings_range(spark: SparkSession, folder: str, drop: int = 2) -> DataFrame:
    """Standings of each season on its own, for the season links of the public table."""
    return standings.season_standings_range(_points(spark, folder)[2], read_table(spark, folder, "seasons"), drop)


def type_standings(spark: SparkSession, folder: str, drop: int = 2) -> DataFrame:
    """Standings of each game type on its own."""
    return standings.type_standings(_points(spark, folder)[2], drop)


def team_form(spark: SparkSession, folder: str, days: int = 5) -> DataFrame:
    """Each team's points over its last ``days`` game days, beside its season total."""
    return standings.team_form(_points(spark, folder)[2], days)


def ladder_sensitivity(spark: SparkSession, folder: str, other_ladder: DataFrame | None = None,
                       drop: int = 2) -> DataFrame:
    """How each team's leaderboard place changes under another ladder (a short one by default)."""
    other = scoring.checked_ladder(other_ladder or spark.createDataFrame(SHORT_LADDER, SCHEMAS["scores"]))
    _, facts, points = _points(spark, folder)
    return standings.ladder_sensitivity(points, scoring.points_table(facts, other), drop)


def game_day_report(spark: SparkSession, folder: str, day: dt.date | None = None, drop: int = 2) -> DataFrame:
    """Points, new place and places moved of every team after a game day (the last one by default)."""
    _, facts, points = _points(spark, folder)
    day = day or facts.agg(F.max("games_date")).first()[0]
    return standings.game_day_report(points, day, drop)


def double_counted_results(spark: SparkSession, folder: str) -> DataFrame:
    """Results that season totals count more than once while the date cell shows them once."""
    return standings.double_counted_results(_points(spark, folder)[2])


def standings_wide(spark: SparkSession, folder: str, drop: int = 2) -> DataFrame:
    """The public table: one row per team, totals, then one column per date."""
    ladder, facts, points = _points(spark, folder)
    labels = standings.date_labels(standings.game_dates(facts))
    n_teams = read_table(spark, folder, "teams").count()
    return standings.standings_wide(standings.season_standings(points, drop), labels, n_teams)


def standings_json_export(spark: SparkSession, folder: str, out: str | None = None, drop: int = 2) -> DataFrame:
    """Standings as one JSON object per team, written as JSON lines."""
    ladder, facts, points = _points(spark, folder)
    labels = standings.date_labels(standings.game_dates(facts))
    records = standings.standings_records(standings.season_standings(points, drop), labels)
    target = f"{out or new_run_dir(spark, 'standings_json')}/records"
    storage.write_json_lines(records, target)
    written = spark.read.text(target)
    return written.select(F.get_json_object("value", "$.team_name").alias("team_name"), F.col("value").alias("record"))
