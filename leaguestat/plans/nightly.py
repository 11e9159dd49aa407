"""The nightly jobs: new rows in, standings or players out, published together.

A run appends its new rows as batch folders below ``out`` and writes the
standings or players that follow from them.  Nobody reads any of these until
one publish record names the whole batch, so a run stopped at any point leaves
the tables as they were, and running it again with the same ``batch_id``
rewrites its own folders.  A batch already published is not applied again.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from leaguestat.functions.columns import DEFAULT_API_BASE
from leaguestat.operators import harvest, scoring, standings, sync
from leaguestat.operators import ingest as I
from leaguestat.plans.ingest import ingest_submissions, max_id
from leaguestat.session import new_run_dir
from leaguestat.sources import storage
from leaguestat.sources.tables import SCHEMAS, load_league_tables, read_table, split_required

APPENDED = ("teams", "games", "game_result")
STANDINGS, PLAYERS = "standings", "players"  # name the batch whose standings or players are current
BATCH = "batch="


def with_batches(table: DataFrame, name: str, out: str, parts: dict[str, str]) -> DataFrame:
    """A stored table with the rows of every published batch."""
    reader = table.sparkSession.read.schema(SCHEMAS[name])
    return reduce(DataFrame.unionByName, [reader.parquet(f"{out}/{name}/{part}") for part in parts if part.startswith(BATCH)], table)


def append_teams(spark: SparkSession, folder: str, teams: DataFrame, out: str, batch: str) -> DataFrame:
    """Write the requested teams and the rejected requests; return the enlarged teams."""
    new, rejects = I.register_teams(read_table(spark, folder, "team_requests"), teams, max_id(teams))
    written = storage.append_rows(new.select("id", "name"), f"{out}/teams", batch)
    storage.append_rows(rejects, f"{out}/team_rejects", batch)
    return teams.unionByName(spark.read.schema(SCHEMAS["teams"]).parquet(written))


def published_league(spark: SparkSession, folder: str, out: str) -> dict[str, DataFrame]:
    """The league tables of ``folder`` with the rows of every published batch, and the current standings if any."""
    parts = storage.published_parts(spark, out) or {}
    tables = load_league_tables(spark, folder)
    for name in APPENDED:
        tables[name] = with_batches(tables[name], name, out, parts)
    if STANDINGS in parts:
        tables[STANDINGS] = spark.read.parquet(f"{out}/{STANDINGS}/{BATCH}{parts[STANDINGS]}")
    return tables


def nightly_league_update(spark: SparkSession, folder: str, out: str | None = None, batch_id: str | None = None,
                          drop: int = 2) -> DataFrame:
    """Register requested teams, store the submitted score forms, publish the standings.

    Forms may name the teams registered in the same run.  Rejected requests and
    forms are written with their reason and change nothing.  An invalid ladder
    stops the job before it writes anything.
    """
    target, batch = (out or new_run_dir(spark, "nightly_league")).rstrip("/"), batch_id or storage.new_snapshot_id()
    parts, tables = storage.published_parts(spark, target) or {}, published_league(spark, folder, target)
    ladder = scoring.checked_ladder(tables["scores"])
    if f"{BATCH}{batch}" in parts:
        return tables[STANDINGS]
    teams = append_teams(spark, folder, tables["teams"], target, batch)
    ingest_submissions(spark, read_table(spark, folder, "result_submissions"), teams, tables["games"], target, batch)
    games, results = (tables[name].unionByName(spark.read.schema(SCHEMAS[name]).parquet(f"{target}/{name}/{BATCH}{batch}"))
                      for name in ("games", "game_result"))
    points = scoring.points_table(scoring.result_facts(results, teams, games), ladder)
    path = storage.append_rows(standings.season_standings(points, drop), f"{target}/{STANDINGS}", batch)
    storage.publish_parts(spark, target, parts | {f"{BATCH}{batch}": "stored", STANDINGS: batch})
    return spark.read.parquet(path)


def published_players(spark: SparkSession, folder: str, out: str) -> dict[str, DataFrame]:
    """The teams of ``folder`` with those of every published batch, and the players published last, or else the stored ones."""
    parts = storage.published_parts(spark, out) or {}
    stored = spark.read.parquet(f"{out}/{PLAYERS}/{BATCH}{parts[PLAYERS]}") if PLAYERS in parts else read_table(spark, folder, "players")
    teams = split_required(read_table(spark, folder, "teams"), "teams")[0]
    return {"teams": with_batches(teams, "teams", out, parts), PLAYERS: stored}


def nightly_player_update(spark: SparkSession, folder: str, out: str | None = None, batch_id: str | None = None,
                          as_of: dt.date = harvest.DEFAULT_AS_OF, api_base: str = DEFAULT_API_BASE) -> DataFrame:
    """Register requested players, refresh every history and add what harvested rosters know beyond it.

    Requests may name the teams registered in the same run.  Rejected requests
    and failed responses are written with their reason and change nothing; the
    rating ids of new players join the refresh worklist.  ``n_added`` counts the
    tournaments that rosters added to a player's history.
    """
    target, batch = (out or new_run_dir(spark, "nightly_players")).rstrip("/"), batch_id or storage.new_snapshot_id()
    parts, tables = storage.published_parts(spark, target) or {}, published_players(spark, folder, target)
    if f"{BATCH}{batch}" in parts:
        return tables[PLAYERS]
    teams, stored = append_teams(spark, folder, tables["teams"], target, batch), tables[PLAYERS].select(*SCHEMAS["players"].names)
    new, rejects = I.register_players(read_table(spark, folder, "player_requests"), teams, max_id(stored))
    written = spark.read.schema(SCHEMAS["players"]).parquet(
        storage.append_rows(new.drop("seq"), f"{target}/new_players", batch))
    storage.append_rows(rejects, f"{target}/player_rejects", batch)
    storage.append_rows(I.refresh_worklist(written, api_base), f"{target}/worklist", batch)
    players, responses = stored.unionByName(written), sync.parse_history_responses(read_table(spark, folder, "history_responses"))
    storage.append_rows(sync.history_refresh_failures(responses, players), f"{target}/history_failures", batch)
    refreshed = sync.apply_histories(players, sync.newest_good_histories(responses)).select(*SCHEMAS["players"].names)
    pages = read_table(spark, folder, "fetched_pages")
    held = harvest.held_tournaments(harvest.parse_tournament_index(pages), as_of)[0]
    rosters = harvest.harvest_tournaments(held, harvest.extract_roster_links(pages))
    path = storage.append_rows(harvest.fill_history_gaps(refreshed, rosters), f"{target}/{PLAYERS}", batch)
    storage.publish_parts(spark, target, parts | {f"{BATCH}{batch}": "stored", PLAYERS: batch})
    return spark.read.parquet(path)
