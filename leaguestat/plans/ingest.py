"""Result entry and registration jobs.

Each job validates a whole batch first, then writes its outputs as batch
folders named by ``batch_id``: a retried batch replaces its own files and
never doubles them.  Result rows are written before their games, so a
reader that joins results to games never sees half a form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguestat.functions.columns import DEFAULT_API_BASE
from leaguestat.operators import ingest as I
from leaguestat.session import new_run_dir, shared_dir
from leaguestat.sources import storage
from leaguestat.sources.storage import new_snapshot_id
from leaguestat.sources.tables import read_table, split_required


def _teams(spark, folder):
    return split_required(read_table(spark, folder, "teams"), "teams")[0]


def max_id(df: DataFrame) -> int:
    """Largest existing id (one scalar), 0 for an empty table."""
    return int(df.agg(F.max("id")).first()[0] or 0)


def normalize_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every submitted score text as an integer, null for absent, or flagged invalid."""
    return I.normalize_scores(read_table(spark, folder, "result_submissions"))


def valid_team_names(spark: SparkSession, folder: str) -> DataFrame:
    """Submitted team names flagged by the form's character rule."""
    return I.valid_team_names(read_table(spark, folder, "result_submissions"))


def submission_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Result forms that cannot be stored, with the first reason that applies."""
    subs = read_table(spark, folder, "result_submissions")
    return I.judge_submissions(subs, _teams(spark, folder))[2]


def resolve_teams(spark: SparkSession, folder: str) -> DataFrame:
    """The team id each name resolves to: largest for results, smallest for players."""
    return I.resolve_teams(_teams(spark, folder))


def ingest_submissions(spark: SparkSession, submissions: DataFrame, teams: DataFrame, games: DataFrame,
                       out: str, batch_id: str) -> DataFrame:
    """Validate a batch of forms and write games, results and rejects.

    Writes, in order: the accepted entries, the ``game_result`` rows, the
    ``games`` rows, the rejects.  Returns the accepted entries as written.
    """
    shared_dir(spark)
    # Parsed once and checkpointed: four outputs are derived from it.
    parsed = I.parse_submissions(submissions).checkpoint(eager=True)
    accepted_forms, entries, rejects = I.judge_forms(parsed, teams)
    games_rows, results = I.new_game_rows(accepted_forms, entries, max_id(games))
    accepted_path = storage.append_rows(results, f"{out}/accepted", batch_id)
    written = spark.read.parquet(accepted_path)
    storage.append_rows(written.select("game_id", "game_type", "team_id", "team_score"), f"{out}/game_result", batch_id)
    storage.append_rows(games_rows, f"{out}/games", batch_id)
    storage.append_rows(rejects, f"{out}/rejects", batch_id)
    return written


def ingest_result_submissions(spark: SparkSession, folder: str, out: str | None = None,
                              batch_id: str | None = None) -> DataFrame:
    """Validate stored score forms whole; one new game and its results per good form."""
    target = out or new_run_dir(spark, "result_entry")
    return ingest_submissions(spark, read_table(spark, folder, "result_submissions"), _teams(spark, folder),
                              split_required(read_table(spark, folder, "games"), "games")[0],
                              target, batch_id or new_snapshot_id())


def resent_forms(spark: SparkSession, folder: str) -> DataFrame:
    """Score forms that store a game already entered by an earlier form."""
    forms, entries, _ = I.judge_submissions(read_table(spark, folder, "result_submissions"), _teams(spark, folder))
    return I.resent_forms(I.new_game_rows(forms, entries, 0)[1])


def append_games(spark: SparkSession, folder: str, out: str | None = None, batch_id: str | None = None) -> DataFrame:
    """One new game per accepted form, dated the day before its submission, appended.

    Only the games rows of result entry: ids continue the stored games.
    """
    games = split_required(read_table(spark, folder, "games"), "games")[0]
    forms, entries, _ = I.judge_submissions(read_table(spark, folder, "result_submissions"), _teams(spark, folder))
    rows = I.new_game_rows(forms, entries, max_id(games))[0]
    path = storage.append_rows(rows, f"{out or new_run_dir(spark, 'append_games')}/games", batch_id or new_snapshot_id())
    return spark.read.parquet(path)


def register_teams(spark: SparkSession, folder: str, out: str | None = None, batch_id: str | None = None) -> DataFrame:
    """Append requested teams with fresh ids; write rejects with the reason."""
    teams = _teams(spark, folder)
    new, rejects = I.register_teams(read_table(spark, folder, "team_requests"), teams, max_id(teams))
    target, bid = out or new_run_dir(spark, "register_teams"), batch_id or new_snapshot_id()
    path = storage.append_rows(new, f"{target}/new_rows", bid)
    written = spark.read.parquet(path)
    storage.append_rows(written.select("id", "name"), f"{target}/teams", bid)
    storage.append_rows(rejects, f"{target}/rejects", bid)
    return written


def _player_requests(spark, folder):
    players = split_required(read_table(spark, folder, "players"), "players")[0]
    return I.register_players(read_table(spark, folder, "player_requests"), _teams(spark, folder), max_id(players))


def register_players(spark: SparkSession, folder: str, out: str | None = None, batch_id: str | None = None,
                     api_base: str = DEFAULT_API_BASE) -> DataFrame:
    """Append accepted players, write rejects, and queue their history refresh."""
    new, rejects = _player_requests(spark, folder)
    target, bid = out or new_run_dir(spark, "register_players"), batch_id or new_snapshot_id()
    path = storage.append_rows(new, f"{target}/new_rows", bid)
    written = spark.read.parquet(path)
    storage.append_rows(written.drop("seq"), f"{target}/players", bid)
    storage.append_rows(rejects, f"{target}/rejects", bid)
    storage.append_rows(I.refresh_worklist(written, api_base), f"{target}/worklist", bid)
    return written


def team_request_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Team requests that cannot be registered, with the reason."""
    teams = _teams(spark, folder)
    return I.register_teams(read_table(spark, folder, "team_requests"), teams, 0)[1]


def player_request_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Player requests that cannot be registered, with the reason."""
    return _player_requests(spark, folder)[1]


def refresh_worklist(spark: SparkSession, folder: str, api_base: str = DEFAULT_API_BASE,
                     only_new: bool = False) -> DataFrame:
    """Players whose histories must be fetched: all of them, or only new ones."""
    if only_new:
        return I.refresh_worklist(_player_requests(spark, folder)[0], api_base)
    players = split_required(read_table(spark, folder, "players"), "players")[0]
    return I.refresh_worklist(players, api_base)
