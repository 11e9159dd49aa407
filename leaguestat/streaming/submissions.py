"""Result entry as a stream of submitted forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leaguestat.plans.ingest import ingest_submissions
from leaguestat.session import new_run_dir
from leaguestat.sources.tables import read_table, split_required
from leaguestat.streaming.common import read_batches, run_to_end, table_stream

RESULT_SCHEMA = ("submission_id bigint, game_id bigint, game_date date, game_type string, team_id bigint, "
                 "team_name string, team_score bigint")


def submission_ingest_stream(spark: SparkSession, teams: DataFrame, games: DataFrame, source: str, work: str,
                             max_files: int | None = None) -> DataFrame:
    """Validate and store every arriving form once.

    Game ids come from the fixed games table and the submission id, so they
    never change once written.  A form delivered twice is stored once: repeats
    within a batch are dropped, and so are forms of earlier batches.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        done = read_batches(spark, f"{work}/games", upto=batch_id - 1)
        if done is not None:
            batch = batch.join(done.select("submission_id"), "submission_id", "left_anti")
        ingest_submissions(spark, batch.dropDuplicates(["submission_id"]), teams, games, work, str(batch_id))

    run_to_end(table_stream(spark, source, "result_submissions", max_files), handle, f"{work}/checkpoint")
    accepted = read_batches(spark, f"{work}/accepted")
    if accepted is None:
        return spark.createDataFrame([], RESULT_SCHEMA)
    return accepted.drop("batch")


def run(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """The stream over the stored result forms of a folder of tables."""
    teams = split_required(read_table(spark, folder, "teams"), "teams")[0]
    games = split_required(read_table(spark, folder, "games"), "games")[0]
    return submission_ingest_stream(spark, teams, games, folder, work or new_run_dir(spark, "submission_stream"))
