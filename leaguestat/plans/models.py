"""Team identity groups, strength ratings and absence predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leaguestat.operators import absence, identity, rating
from leaguestat.operators.scoring import result_facts
from leaguestat.sources.tables import load_league_tables


def _facts(spark, folder):
    t = load_league_tables(spark, folder)
    return result_facts(t["game_result"], t["teams"], t["games"])


def team_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Team ids grouped when linked by an identical name or a shared rating id."""
    t = load_league_tables(spark, folder)
    return identity.team_identity_groups(t["teams"], t["players"])


def team_strength_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Team strength fitted to raw answer counts across all games."""
    return rating.team_strength_rating(_facts(spark, folder))


def absence_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted absences of registered teams on held-out game days."""
    return absence.absence_prediction(_facts(spark, folder))
