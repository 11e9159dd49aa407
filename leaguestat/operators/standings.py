"""Season standings from game scores.

All totals read the compact points table of ``scoring.points_table`` (one
row per distinct team, day, type and score, with a row count), so sums are
weighted by the count instead of re-exploding rows.  Team names group as
exact strings: namesake teams merge, case and spaces separate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaguestat.functions.columns import (POINTS, SUM_LABEL, SUM_MINUS_LABEL, SUM_MINUS_TITLE, SUM_TITLE,
                                          TEAM_TITLE, as_points, date_key, date_title)
from leaguestat.functions.ordering import with_ordinal
from leaguestat.operators.scoring import Ladder

TEAM_TYPE = ["team_name", "game_type"]
CELLS_PER_TASK = 4_000_000  # cells of the wide table, empty ones included, that one task fills


def _weighted(c: str = "_score") -> Column:
    return F.col(c) * F.col("n_rows")


def season_totals(points: DataFrame) -> DataFrame:
    """Exact decimal sum of points per team name and game type."""
    return points.groupBy(*TEAM_TYPE).agg(as_points(F.sum(_weighted())).alias("_sum_"))


def team_type_totals(points: DataFrame, drop: int = 2, by: tuple[str, ...] = ()) -> DataFrame:
    """Per (team_name, game_type), within each group of ``by``: count_games, _sum_ and _sum_minus_2.

    ``_sum_minus_2`` drops the ``drop`` lowest results; it is null when the
    pair has ``drop`` results or fewer.  Rows are first reduced to one per
    distinct points value, so the window that finds the lowest ones runs
    over a team's distinct values, not its rows; the window and the final
    aggregate share one shuffle on (team_name, game_type).
    """
    keys = [*by, *TEAM_TYPE]
    by_value = points.groupBy(*keys, "_score").agg(F.sum("n_rows").alias("n_rows"))
    lower = Window.partitionBy(*keys).orderBy("_score").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("n_rows").over(lower), F.lit(0))
    by_value = by_value.withColumn("_dropped", F.least(F.col("n_rows"), F.greatest(F.lit(drop) - before, F.lit(0))))
    agg = by_value.groupBy(*keys).agg(
        F.sum("n_rows").alias("count_games"),
        F.sum(_weighted()).alias("_total"),
        F.sum(F.col("_score") * F.col("_dropped")).alias("_low"))
    return agg.select(
        *keys, F.col("count_games").cast("bigint").alias("count_games"),
        as_points("_total").alias("_sum_"),
        F.when(F.col("count_games") > drop, as_points(F.col("_total") - F.col("_low"))).alias("_sum_minus_2"))


def drop_worst_totals(points: DataFrame, drop: int = 2) -> DataFrame:
    """Season total per team name and type without its ``drop`` lowest results."""
    return team_type_totals(points, drop).select(*TEAM_TYPE, "_sum_minus_2")


def result_order(points: DataFrame) -> DataFrame:
    """Each team's rows numbered best to worst within each game type.

    The window runs over a team's distinct (points, day, score) blocks;
    identical rows take consecutive numbers when the counts are exploded.
    """
    blocks = points.groupBy(*TEAM_TYPE, "_score", "games_date", "team_score").agg(F.sum("n_rows").alias("n_rows"))
    order = [F.desc("_score"), F.asc("games_date"), F.asc_nulls_first("team_score")]
    before = Window.partitionBy(*TEAM_TYPE).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*TEAM_TYPE)
    blocks = (blocks.withColumn("_first", F.coalesce(F.sum("n_rows").over(before), F.lit(0)) + 1)
              .withColumn("count_games", F.sum("n_rows").over(whole).cast("bigint")))
    return blocks.select(*TEAM_TYPE, "games_date", "team_score", "_score", "count_games",
                         F.explode(F.sequence(F.lit(0), F.col("n_rows").cast("int") - 1)).alias("_i"), "_first") \
        .select(*TEAM_TYPE, "games_date", "team_score", "_score",
                (F.col("_first") + F.col("_i")).cast("int").alias("_row"), "count_games")


def team_totals(points: DataFrame, drop: int = 2, by: tuple[str, ...] = ()) -> DataFrame:
    """Per team name: _sum_ and _sum_minus_2 added up over game types.

    NULL drop totals are ignored; a team whose every type is null gets null.
    """
    per_type = team_type_totals(points, drop, by)
    return per_type.groupBy(*by, "team_name").agg(
        as_points(F.sum("_sum_")).alias("_sum_"),
        as_points(F.sum("_sum_minus_2")).alias("_sum_minus_2"))


def date_cells(points: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per (team_name, games_date): the points of that day's distinct rows.

    An identical row sent twice counts once in its cell (the points table
    already holds distinct rows), while the totals count it twice.
    """
    return points.groupBy(*by, "team_name", "games_date").agg(as_points(F.sum("_score")).alias("value"))


def season_standings(points: DataFrame, drop: int = 2, by: tuple[str, ...] = ()) -> DataFrame:
    """Long standings: (team_name, label, value) for each day and both totals.

    With ``by``, each group of these columns has standings of its own.
    """
    cells = date_cells(points, by).select(*by, "team_name", date_key("games_date").alias("label"), "value")
    totals = team_totals(points, drop, by).select(
        *by, "team_name", F.explode(F.array(
            F.struct(F.lit(SUM_LABEL).alias("label"), F.col("_sum_").alias("value")),
            F.struct(F.lit(SUM_MINUS_LABEL).alias("label"), F.col("_sum_minus_2").alias("value")))).alias("t")) \
        .select(*by, "team_name", "t.label", "t.value")
    return cells.unionByName(totals)


def season_standings_range(points: DataFrame, seasons: DataFrame, drop: int = 2) -> DataFrame:
    """Standings of each season on its own, totals and dropped games included.

    Seasons become one row per day, so that games find theirs by date alone.  A
    game counts in every season that holds its day.
    """
    days = seasons.filter(F.col("first_day") <= F.col("last_day")).select(
        "season_id", F.col("name").alias("season_name"),
        F.explode(F.sequence("first_day", "last_day")).alias("games_date"))
    return season_standings(points.join(days, "games_date"), drop, ("season_id", "season_name"))


def type_standings(points: DataFrame, drop: int = 2) -> DataFrame:
    """Standings of each game type on its own; no type is a type too."""
    found = season_standings(points.withColumn("_type", F.col("game_type")), drop, ("_type",))
    return found.withColumnRenamed("_type", "game_type")


def team_form(points: DataFrame, days: int = 5) -> DataFrame:
    """Points of each team over its last ``days`` game days, after each of them, beside its season total."""
    per_day = points.groupBy("team_name", "games_date").agg(F.sum(_weighted()).alias("_points"))
    # A team's days are bounded by the calendar.
    last = Window.partitionBy("team_name").orderBy("games_date").rowsBetween(1 - days, 0)
    season = Window.partitionBy("team_name")
    return per_day.select("team_name", "games_date", F.count(F.lit(1)).over(last).cast("int").alias("days_counted"),
                          as_points(F.sum("_points").over(last)).alias("form_points"),
                          as_points(F.sum("_points").over(season)).alias("season_total"))


def ladder_sensitivity(points: DataFrame, other_points: DataFrame, drop: int = 2) -> DataFrame:
    """Each team's leaderboard place under two ladders, and how far it moves up under the other one."""
    now, other = leaderboard(points, drop), leaderboard(other_points, drop)
    moved = other.select("team_name", F.col("place").alias("other_place"), F.col("_sum_minus_2").alias("other_total"))
    return now.join(moved, "team_name").select(
        "team_name", "place", F.col("_sum_minus_2").alias("total"), "other_place", "other_total",
        (F.col("place") - F.col("other_place")).alias("place_change"))


def game_day_report(points: DataFrame, day: dt.date, drop: int = 2) -> DataFrame:
    """What each team earned on ``day``, its place after it, and how many places it rose."""
    after = leaderboard(points.filter(F.col("games_date") <= F.lit(day)), drop)
    before = leaderboard(points.filter(F.col("games_date") < F.lit(day)), drop)
    earned = date_cells(points.filter(F.col("games_date") == F.lit(day))).select("team_name", F.col("value").alias("points"))
    joined = after.join(earned, "team_name", "left").join(
        before.select("team_name", F.col("place").alias("previous_place")), "team_name", "left")
    return joined.select("team_name", "points", "place", F.col("_sum_minus_2").alias("total"), "previous_place",
                         (F.col("previous_place") - F.col("place")).alias("place_change"))


def double_counted_results(points: DataFrame) -> DataFrame:
    """Team days with identical rows, which totals add each time and the date cell once."""
    more = F.col("n_rows") - 1
    return points.groupBy("team_name", "games_date").agg(
        F.sum(more).cast("bigint").alias("n_extra"), as_points(F.sum("_score")).alias("shown_points"),
        as_points(F.sum(F.col("_score") * more)).alias("extra_points")).filter(F.col("n_extra") > 0)


def standings_long(points: DataFrame, drop: int = 2) -> DataFrame:
    """Distinct union of detail rows and per-type totals, as the pivot reads it.

    Detail rows come from the points table, whose rows are distinct by
    construction, and the totals are unique per (team_name, game_type) with
    labels no date can take, so the union has no duplicates to remove.
    """
    detail = points.select("team_name", date_key("games_date").alias("label"), "team_score", "game_type", "_score")
    per_type = team_type_totals(points, drop)
    sums = per_type.select("team_name", F.lit(SUM_LABEL).alias("label"), F.lit(None).cast("bigint").alias("team_score"),
                           "game_type", F.col("_sum_").alias("_score"))
    minus = per_type.select("team_name", F.lit(SUM_MINUS_LABEL).alias("label"),
                            F.lit(None).cast("bigint").alias("team_score"), "game_type",
                            F.col("_sum_minus_2").alias("_score"))
    return detail.unionByName(sums).unionByName(minus)


def leaderboard(points: DataFrame, drop: int = 2) -> DataFrame:
    """Teams by _sum_minus_2, highest first, nulls last, then name."""
    totals = team_totals(points, drop)
    ranked = with_ordinal(totals, [F.desc_nulls_last("_sum_minus_2"), F.asc("team_name")], "place")
    return ranked.select("place", "team_name", "_sum_", "_sum_minus_2")


def standings_by_name(points: DataFrame, drop: int = 2) -> DataFrame:
    """Team totals numbered in team-name order."""
    totals = team_totals(points, drop)
    ranked = with_ordinal(totals, [F.asc("team_name")], "place")
    return ranked.select("place", "team_name", "_sum_", "_sum_minus_2")


def game_dates(facts: DataFrame) -> DataFrame:
    """Distinct dates with at least one joined result, ascending, numbered."""
    dates = facts.select("games_date").distinct()
    # At most one row per calendar day, so one task orders them.
    return dates.select("games_date", date_key("games_date").alias("date_key"),
                        F.row_number().over(Window.orderBy("games_date")).cast("int").alias("ordinal"))


def standings_columns(dates: DataFrame) -> DataFrame:
    """Ordered standings columns with display titles."""
    spark = dates.sparkSession
    fixed = spark.createDataFrame(
        [("team_name", TEAM_TITLE, 1), (SUM_LABEL, SUM_TITLE, 2), (SUM_MINUS_LABEL, SUM_MINUS_TITLE, 3)],
        "field string, title string, ordinal int")
    per_date = dates.select(F.col("date_key").alias("field"), date_title("games_date").alias("title"),
                            (F.col("ordinal") + 3).cast("int").alias("ordinal"))
    return fixed.unionByName(per_date)


def date_labels(dates: DataFrame) -> list[str]:
    """Pivot labels: one per game date, ascending (bounded by the calendar)."""
    return [r["date_key"] for r in dates.select("date_key").orderBy("date_key").collect()]


def standings_wide(standings: DataFrame, labels: list[str], n_teams: int) -> DataFrame:
    """One row per team: totals, then one column per game date.

    The pivot is given its labels, so Spark does not scan for them, and the
    values keep their DECIMAL(18,2) type.  It holds a whole row for every team
    that a task meets, so each team's cells first go to one task, and tasks are
    counted by the cells of ``n_teams`` (at least as many as have standings).
    """
    columns = [SUM_LABEL, SUM_MINUS_LABEL, *labels]
    dealt = standings.repartition(1 + n_teams * len(columns) // CELLS_PER_TASK, "team_name")
    return dealt.groupBy("team_name").pivot("label", columns).agg(F.first("value"))


def standings_records(standings: DataFrame, labels: list[str]) -> DataFrame:
    """One JSON object per team with every date key; missing cells are null.

    Each team's date cells (bounded by the number of game dates) become a
    map, completed with null entries for the dates the team lacks; the
    missing dates come from a set difference, so the work per team stays
    linear in the number of dates.  No pivot with one column per date.
    """
    is_total = F.col("label").isin(SUM_LABEL, SUM_MINUS_LABEL)
    per_team = standings.groupBy("team_name").agg(
        F.collect_list(F.when(~is_total, F.struct("label", "value"))).alias("_cells"),
        F.max(F.when(F.col("label") == SUM_LABEL, F.col("value"))).alias(SUM_LABEL),
        F.max(F.when(F.col("label") == SUM_MINUS_LABEL, F.col("value"))).alias(SUM_MINUS_LABEL))
    head = F.to_json(F.struct("team_name", SUM_LABEL, SUM_MINUS_LABEL), {"ignoreNullFields": "false"})
    if not labels:
        return per_team.select("team_name", head.alias("record"))
    dates = F.array(*[F.lit(label) for label in labels])
    missing = F.array_except(dates, F.transform("_cells", lambda c: c["label"]))
    full = F.map_concat(F.map_from_entries("_cells"),
                        F.map_from_arrays(missing, F.transform(missing, lambda _: F.lit(None).cast(POINTS))))
    record = F.concat(F.expr("substring(_head, 1, length(_head) - 1)"), F.lit(","),
                      F.expr("substring(_dates, 2)"))
    return per_team.select("team_name", head.alias("_head"), F.to_json(full).alias("_dates")) \
        .select("team_name", record.alias("record"))


def raw_score_matrix(facts: DataFrame) -> DataFrame:
    """Team by date sums of raw answer counts, with a season 'summa', long form."""
    per_day = facts.groupBy("team_name", "games_date").agg(F.sum("team_score").alias("value"))
    days = per_day.select("team_name", date_key("games_date").alias("label"), F.col("value").cast("bigint"))
    summa = per_day.groupBy("team_name").agg(F.sum("value").cast("bigint").alias("value")) \
        .select("team_name", F.lit("summa").alias("label"), "value")
    return days.unionByName(summa)


def standings_progression(points: DataFrame) -> DataFrame:
    """Running season total and game count of each team after each of its days."""
    per_day = points.groupBy("team_name", "games_date").agg(
        F.sum(_weighted()).alias("_day_total"), F.sum("n_rows").alias("_day_rows"))
    # A team's days are bounded by the calendar.
    upto = Window.partitionBy("team_name").orderBy("games_date").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select("team_name", "games_date",
                          as_points(F.sum("_day_total").over(upto)).alias("running_total"),
                          F.sum("_day_rows").over(upto).cast("bigint").alias("games_so_far"))


def game_payouts(points: DataFrame, ladder: Ladder) -> DataFrame:
    """Per game day and type: placed, absent, points paid and what the ladder pays.

    ``ladder_paid`` is what the ladder pays for as many places as rows were placed;
    paid differs from it only by rounding, at most half a hundredth per tie
    group.
    """
    # Two plain aggregation levels (per score, then per game day) count the
    # distinct scores without the row duplication of a distinct aggregate.
    per_score = points.groupBy("games_date", "game_type", "team_score").agg(
        F.sum("n_rows").alias("_rows"), F.sum(_weighted()).alias("_paid"))
    per_group = per_score.groupBy("games_date", "game_type").agg(
        F.sum(F.when(F.col("team_score").isNotNull(), F.col("_rows")).otherwise(0)).cast("bigint").alias("placed"),
        F.sum(F.when(F.col("team_score").isNull(), F.col("_rows")).otherwise(0)).cast("bigint").alias("absent"),
        as_points(F.sum("_paid")).alias("paid"),
        F.count("team_score").cast("bigint").alias("tie_groups"))
    return ladder.with_total(per_group, F.lit(0), F.col("placed"), "ladder_paid").select(
        "games_date", "game_type", "placed", "absent", "paid", "ladder_paid", "tie_groups")
