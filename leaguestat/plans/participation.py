"""Participation jobs: packet checks, histories and rosters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguestat.functions.columns import DEFAULT_SITE, entity_url
from leaguestat.operators import harvest as H
from leaguestat.operators import participation as P
from leaguestat.session import new_run_dir
from leaguestat.sources import storage
from leaguestat.sources.tables import read_table, split_required


def _players(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "players")


def _teams(spark: SparkSession, folder: str) -> DataFrame:
    return split_required(read_table(spark, folder, "teams"), "teams")[0]


def _items(spark: SparkSession, folder: str) -> DataFrame:
    return P.parse_packet_requests(read_table(spark, folder, "packet_requests"))[0]


def clean_packets(spark: SparkSession, folder: str) -> DataFrame:
    """Requested packet ids in request order, empty items dropped and numbers as text."""
    return _items(spark, folder)


def packet_request_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Packet-check requests whose body is not a JSON array."""
    return P.parse_packet_requests(read_table(spark, folder, "packet_requests"))[1]


def packet_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Every player whose history holds a requested packet, once per packet and player."""
    return P.packet_matches(_items(spark, folder), _players(spark, folder))


def packet_match_links(spark: SparkSession, folder: str, site: str = DEFAULT_SITE) -> DataFrame:
    """The packet matches with the page links of the tournament and of the player."""
    return packet_matches(spark, folder).select(
        "packet", entity_url(site, "tournament", "packet").alias("packet_url"),
        "id", "player_id", entity_url(site, "player", "player_id").alias("player_url"), "fio")


def packet_check(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """For each requested packet, in request order, the players who already played it.

    Requests whose body is not a JSON array are written, with the reason,
    to a quarantine folder below ``out`` (a fresh folder by default).
    """
    items, rejects = P.parse_packet_requests(read_table(spark, folder, "packet_requests"))
    rejects.write.mode("overwrite").parquet(f"{out or new_run_dir(spark, 'packet_check')}/rejects")
    return P.packet_check(items, _players(spark, folder))


def packet_answer_links(spark: SparkSession, folder: str, site: str = DEFAULT_SITE) -> DataFrame:
    """Each requested packet and the players who played it, with their page links."""
    return P.packet_answer_links(_items(spark, folder), _players(spark, folder), site)


def packet_choice(spark: SparkSession, folder: str) -> DataFrame:
    """Held tournaments by how many teams and players already know them, fewest first."""
    pages = read_table(spark, folder, "fetched_pages")
    held = H.held_tournaments(H.parse_tournament_index(pages))[0]
    return P.packet_choice(H.harvest_tournaments(held, H.extract_roster_links(pages)), _players(spark, folder),
                           _teams(spark, folder))


def player_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Tournaments played per player and month, dated by the harvested listings."""
    held = H.held_tournaments(H.parse_tournament_index(read_table(spark, folder, "fetched_pages")))[0]
    return P.player_activity(_players(spark, folder), held)


def packet_team_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """For each requested packet, the teams with a player who already played it."""
    return P.packet_team_conflicts(_items(spark, folder), _players(spark, folder), _teams(spark, folder))


def player_histories(spark: SparkSession, folder: str, ids=None) -> DataFrame:
    """Every player's tournament history as an ordered list, optionally for chosen rating ids."""
    return P.player_histories(_players(spark, folder), ids)


def player_tournament_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (player, tournament) pairs with the first position and repeat count."""
    return P.player_tournament_pairs(_players(spark, folder))


def player_tournament_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens and distinct tournaments in each player's history."""
    return P.player_tournament_counts(_players(spark, folder))


def tournament_players(spark: SparkSession, folder: str) -> DataFrame:
    """Per tournament found in any history: distinct players and rating ids."""
    return P.tournament_players(_players(spark, folder))


def approx_tournament_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct players per tournament from mergeable sketches."""
    return P.approx_tournament_reach(_players(spark, folder))


def roster(spark: SparkSession, folder: str) -> DataFrame:
    """Players with their team's name; players without a known team are left out."""
    return P.roster(_players(spark, folder), _teams(spark, folder))


def roster_json_export(spark: SparkSession, folder: str, out: str | None = None,
                       site: str = DEFAULT_SITE) -> DataFrame:
    """The roster as one JSON object per player, written as JSON lines."""
    records = P.roster_records(P.roster(_players(spark, folder), _teams(spark, folder)), site)
    target = f"{out or new_run_dir(spark, 'roster_json')}/records"
    storage.write_json_lines(records, target)
    return spark.read.text(target).select(F.get_json_object("value", "$.player_id").alias("player_id"),
                                          F.col("value").alias("record"))


def unassigned_players(spark: SparkSession, folder: str) -> DataFrame:
    """Players the roster leaves out, and why."""
    return P.unassigned_players(_players(spark, folder), _teams(spark, folder))


def team_names(spark: SparkSession, folder: str) -> DataFrame:
    """All teams for pick lists, namesakes kept."""
    return P.team_names(_teams(spark, folder))
