"""Data-quality jobs over a folder of league tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguestat.operators import quality as Q
from leaguestat.operators.scoring import result_facts
from leaguestat.session import new_run_dir
from leaguestat.sources import storage
from leaguestat.sources import tables


def load_league_tables(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rows read and rows quarantined per league table.

    Rows breaking a declared NOT NULL column are written, unchanged, to a
    quarantine folder per table below ``out`` (a fresh folder by default).
    """
    target = out or new_run_dir(spark, "load_tables")
    for name in tables.LEAGUE_TABLES:
        bad = tables.split_required(tables.read_table(spark, folder, name), name)[1]
        bad.write.mode("overwrite").parquet(f"{target}/quarantine/{name}")
    return tables.load_report(spark, folder)


def replace_tables(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write each typed league table as a new snapshot that replaces its contents.

    Rows breaking a NOT NULL column are left out; the result counts the rows
    of every new snapshot, read back.
    """
    target = out or new_run_dir(spark, "replace_tables")
    counts = []
    for name, df in tables.load_league_tables(spark, folder).items():
        path = storage.write_snapshot(df, f"{target}/{name}")
        counts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows_written"))
                      .select(F.lit(name).alias("table_name"), "rows_written"))
    out_df = counts[0]
    for c in counts[1:]:
        out_df = out_df.unionByName(c)
    return out_df


def orphan_results(spark: SparkSession, folder: str) -> DataFrame:
    """Results the standings drop because their team or game is unknown."""
    t = tables.load_league_tables(spark, folder)
    return Q.orphan_results(t["game_result"], t["teams"], t["games"])


def duplicate_team_names(spark: SparkSession, folder: str) -> DataFrame:
    """Names carried by several team ids, which the standings merge."""
    return Q.duplicate_team_names(tables.load_league_tables(spark, folder)["teams"])


def empty_games(spark: SparkSession, folder: str) -> DataFrame:
    """Games without any result rows."""
    t = tables.load_league_tables(spark, folder)
    return Q.empty_games(t["games"], t["game_result"])


def team_attendance(spark: SparkSession, folder: str) -> DataFrame:
    """Per team: games scored, absences, first and last game date."""
    t = tables.load_league_tables(spark, folder)
    return Q.team_attendance(result_facts(t["game_result"], t["teams"], t["games"]))


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of raw scores per game day and type."""
    t = tables.load_league_tables(spark, folder)
    return Q.approx_score_quantiles(result_facts(t["game_result"], t["teams"], t["games"]))


def resolve_teams(spark: SparkSession, folder: str) -> DataFrame:
    """The team id each name resolves to: largest for results, smallest for players."""
    return Q.resolve_teams(tables.load_league_tables(spark, folder)["teams"])
