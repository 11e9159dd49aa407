"""Live standings as results arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguestat.operators import scoring, standings
from leaguestat.session import new_run_dir
from leaguestat.sources import storage
from leaguestat.sources.tables import load_league_tables
from leaguestat.streaming.common import batch_folder, read_batches, run_to_end, table_stream, write_batch

GROUP_KEY = ["games_date", "game_type"]
FACTS_SCHEMA = ("game_id bigint, team_id bigint, team_name string, team_score bigint, game_type string, "
                "batch int, games_date date")


def _same_group(left: DataFrame, right: DataFrame) -> DataFrame:
    cond = (left["games_date"] == right["_d"]) & left["game_type"].eqNullSafe(right["_t"])
    return left.join(right, cond, "left_semi")


def standings_stream(spark: SparkSession, teams: DataFrame, games: DataFrame, scores: DataFrame, source: str,
                     work: str, drop: int = 2, max_files: int | None = None) -> DataFrame:
    """Keep the standings current while results arrive.

    Each batch appends its joined rows to a log partitioned by game day,
    re-scores only the game days and types it touched, reading just those
    days' partitions (so a late result re-ranks its day), and republishes
    the standings from the compact points rows, the newest version of
    every group.
    """
    ladder = scoring.checked_ladder(scores)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # A file or so per game day; a day too large for one task is split.
        scoring.result_facts(batch, teams, games).hint("rebalance", "games_date").write.mode("overwrite") \
            .partitionBy("games_date").parquet(batch_folder(f"{work}/facts", batch_id))
        facts = spark.read.schema(FACTS_SCHEMA).parquet(f"{work}/facts")
        arrived = facts.filter(F.col("batch") == batch_id)
        # The days a batch touches are bounded by the calendar.
        days = [r["games_date"] for r in arrived.select("games_date").distinct().collect()]
        if not days:
            return
        log = facts.filter(F.col("games_date").isin(days) & (F.col("batch") <= batch_id)).drop("batch")
        touched = arrived.select(F.col("games_date").alias("_d"), F.col("game_type").alias("_t")).distinct()
        write_batch(scoring.points_table(_same_group(log, touched), ladder), f"{work}/points", batch_id)
        points = current_points(spark, work)
        storage.write_snapshot(standings.season_standings(points, drop), f"{work}/standings", str(batch_id))

    run_to_end(table_stream(spark, source, "game_result", max_files), handle, f"{work}/checkpoint")
    latest = storage.read_latest(spark, f"{work}/standings")
    if latest is None:
        return spark.createDataFrame([], "team_name string, label string, value decimal(18,2)")
    return latest


def current_points(spark: SparkSession, work: str) -> DataFrame:
    """Compact points rows: each game day and type as of the last batch that scored it."""
    points = read_batches(spark, f"{work}/points")
    last = points.groupBy(*GROUP_KEY).agg(F.max("batch").alias("_last")) \
        .select(F.col("games_date").alias("_d"), F.col("game_type").alias("_t"), "_last")
    cond = ((points["games_date"] == last["_d"]) & points["game_type"].eqNullSafe(last["_t"])
            & (points["batch"] == last["_last"]))
    return points.join(last, cond, "left_semi").drop("batch")


def run(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """The stream over the stored results of a folder of tables; league tables fixed."""
    t = load_league_tables(spark, folder)
    return standings_stream(spark, t["teams"], t["games"], t["scores"], folder,
                            work or new_run_dir(spark, "standings_stream"))
