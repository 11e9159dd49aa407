"""The scalar column functions applied to whole tables.

Each job shows one expression of ``leaguestat.functions.columns`` at work on
a full table: tie-group points rounding, date keys and titles, the default
game date of a form, listing-date parsing, history splitting and joining,
link ids and entity urls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguestat.functions import columns as C
from leaguestat.operators import scoring
from leaguestat.operators import sync as S
from leaguestat.sources.tables import load_league_tables, read_table, split_required


def round_points(spark: SparkSession, folder: str) -> DataFrame:
    """Per tie group: the ladder points of its places and each team's rounded share."""
    t = load_league_tables(spark, folder)
    facts = scoring.result_facts(t["game_result"], t["teams"], t["games"])
    groups = scoring.tie_groups(scoring.score_histogram(facts), scoring.checked_ladder(t["scores"]))
    return groups.filter(F.col("team_score").isNotNull()).select(
        "games_date", "game_type", "team_score", "tie_size", "places_points", "_score")


def date_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every game's date as the ISO key and the short display title."""
    games = split_required(read_table(spark, folder, "games"), "games")[0]
    return games.select("id", "date", C.date_key("date").alias("date_key"), C.date_title("date").alias("title"))


def default_game_date(spark: SparkSession, folder: str) -> DataFrame:
    """The game date each submitted form gets: the day before its submission."""
    subs = read_table(spark, folder, "result_submissions")
    return subs.select("submission_id", "submitted_on", C.default_game_date("submitted_on").alias("game_date"))


def split_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored history split into its ordered tokens (null stays null)."""
    players = split_required(read_table(spark, folder, "players"), "players")[0]
    return players.select("id", "tournaments", C.split_history("tournaments").alias("tokens"))


def join_id_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of every good API response joined into the stored history text."""
    parsed = S.parse_history_responses(read_table(spark, folder, "history_responses"))
    return parsed.filter("ok").select("player_id", "fetched_at",
                                      C.join_ids("tournaments", ",").alias("history_text"))


def entity_urls(spark: SparkSession, folder: str, api_base: str = C.DEFAULT_API_BASE,
                site: str = C.DEFAULT_SITE) -> DataFrame:
    """Each player's page link and history API path."""
    players = split_required(read_table(spark, folder, "players"), "players")[0]
    return players.select("id", "player_id", C.entity_url(site, "player", "player_id").alias("page_url"),
                          C.history_api_url(api_base, "player_id").alias("api_url"))
