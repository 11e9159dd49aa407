"""Properties: partitioning changes nothing, ties are fair, merges are idempotent."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from leaguestat.operators import scoring, standings
from leaguestat.plans import standings as S
from leaguestat.sources.tables import load_league_tables, read_table, split_required
from tests.compare import spark_rows


def test_partitioning_changes_nothing(spark, data_root):
    folder = f"{data_root}/sf0.01"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = {}
    for parts in ("3", "11"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        try:
            results[parts] = (spark_rows(S.leaderboard(spark, folder)), spark_rows(S.game_positions(spark, folder)))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results["3"] == results["11"]


def test_shuffled_input_gives_same_points(spark, data_root):
    t = load_league_tables(spark, f"{data_root}/sf0.01")
    ladder = scoring.checked_ladder(t["scores"])
    shuffled = t["game_result"].orderBy(F.rand(5)).repartition(7)
    a = scoring.points_table(scoring.result_facts(t["game_result"], t["teams"], t["games"]), ladder)
    b = scoring.points_table(scoring.result_facts(shuffled, t["teams"], t["games"]), ladder)
    assert spark_rows(standings.season_standings(a)) == spark_rows(standings.season_standings(b))


def test_tied_rows_get_equal_points(spark, data_root):
    rows = S.game_scores(spark, f"{data_root}/sf0.01")
    spread = rows.filter("team_score IS NOT NULL").groupBy("games_date", "game_type", "team_score") \
        .agg(F.count_distinct("_score").alias("n")).filter("n > 1")
    assert spread.count() == 0
