"""Which team ids are likely one team: connected components of a link graph.

Two ids are linked when their names are equal exact strings, or when one
rating id (players.player_id) is registered under both.  Links are built
as stars (every id to the smallest id sharing the name or rating id), so
no group emits all of its pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguestat.functions.graph import connected_components


def identity_links(teams: DataFrame, players: DataFrame) -> DataFrame:
    """Star links (src, dst) between team ids."""
    by_name = teams.groupBy("name").agg(F.min("id").alias("root"))
    name_links = teams.join(by_name, "name").select(F.col("id").alias("src"), F.col("root").alias("dst"))
    known = teams.select(F.col("id").alias("team_id"))
    registered = players.select("player_id", "team_id").join(known, "team_id").distinct()
    by_rating = registered.groupBy("player_id").agg(F.min("team_id").alias("root"))
    rating_links = registered.join(by_rating, "player_id").select(F.col("team_id").alias("src"),
                                                                  F.col("root").alias("dst"))
    return name_links.unionByName(rating_links)


def team_identity_groups(teams: DataFrame, players: DataFrame) -> DataFrame:
    """One row per team id: its group's smallest id and the group's size."""
    linked = connected_components(identity_links(teams, players)).select(
        F.col("node").alias("id"), F.col("component").alias("group_id"))
    groups = teams.select("id").join(linked, "id", "left").withColumn("group_id", F.coalesce("group_id", "id"))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).cast("bigint").alias("group_size"))
    return groups.join(sizes, "group_id").select("id", "group_id", "group_size")
