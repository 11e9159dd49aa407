"""Typed reads of the league tables.

Every table is read with an explicit schema, so nothing is inferred from the
files, and column pruning and filters reach the Parquet scan.  File reads do
not enforce NOT NULL, so ``split_required`` quarantines rows that break a
declared non-null column instead of letting them flow into the jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

L, S, I, D = T.LongType(), T.StringType(), T.IntegerType(), T.DateType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


SCHEMAS: dict[str, T.StructType] = {
    "teams": _schema(("id", L), ("name", S)),
    "games": _schema(("id", L), ("date", D)),
    "game_result": _schema(("game_id", L), ("game_type", S), ("team_id", L), ("team_score", L)),
    "scores": _schema(("position", I), ("score", L)),
    "players": _schema(("id", L), ("fio", S), ("player_id", S), ("team_id", L), ("tournaments", S)),
    "history_responses": _schema(("player_id", S), ("fetched_at", TS), ("status", I), ("body", S)),
    "result_submissions": _schema(("submission_id", L), ("submitted_on", D), ("payload", S)),
    "team_requests": _schema(("seq", L), ("team_name", S)),
    "player_requests": _schema(("seq", L), ("fio", S), ("player_id", S), ("team_name", S)),
    "packet_requests": _schema(("request_id", L), ("requested_at", TS), ("body", S)),
    "fetched_pages": _schema(("url", S), ("fetched_at", TS), ("html", S)),
    "seasons": _schema(("season_id", L), ("name", S), ("first_day", D), ("last_day", D)),
    "tournaments": _schema(("id", L), ("date", D), ("name", S), ("tournament_id", L), ("player_id", S)),
}

# Columns each table declares NOT NULL.
REQUIRED: dict[str, tuple[str, ...]] = {
    "teams": ("id", "name"),
    "games": ("id", "date"),
    "game_result": (),
    "scores": (),
    "players": ("id", "fio", "player_id"),
}

LEAGUE_TABLES = ("teams", "games", "game_result", "scores", "players")


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def violates_required(name: str) -> Column:
    """True for rows with a null in one of the table's NOT NULL columns."""
    cols = REQUIRED.get(name, ())
    if not cols:
        return F.lit(False)
    cond = F.col(cols[0]).isNull()
    for c in cols[1:]:
        cond = cond | F.col(c).isNull()
    return cond


def split_required(df: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """(accepted, quarantined) rows by the table's NOT NULL declaration."""
    bad = violates_required(name)
    return df.filter(~bad), df.filter(bad)


def load_league_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The five league tables, typed, with rows breaking NOT NULL removed."""
    return {name: split_required(read_table(spark, folder, name), name)[0] for name in LEAGUE_TABLES}


def load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows read and rows quarantined per league table.

    One aggregate per table; values are never changed.
    """
    parts = []
    for name in LEAGUE_TABLES:
        df = read_table(spark, folder, name)
        parts.append(df.agg(
            F.count(F.lit(1)).alias("rows_read"),
            F.count(F.when(violates_required(name), 1)).alias("rows_rejected"),
        ).select(F.lit(name).alias("table_name"), "rows_read", "rows_rejected"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
