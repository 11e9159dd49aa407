"""Game scoring: raw answer counts become league points.

Within one game day and game type, teams are ordered by score, highest
first, and take places 1, 2, 3...; teams with equal scores form a tie group
on consecutive places and each gets the mean of those places' ladder points
(a place off the ladder pays 0), rounded to hundredths.  An absent team
(null score) gets 0 points and no place.

Plan shape: the rows are first reduced to a histogram keyed by
(games_date, game_type, team_score, team_name) with a row count.  That
aggregate combines map-side, so one huge game is split over many tasks.
Ranking then runs on the per-score histogram, which has one row per
distinct score of a game day, never on the raw rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaguestat.functions.columns import as_points, mean_points

GROUP = ["games_date", "game_type"]

# A block of 2 ** 31 places holds every place an INT can name.
TOP_LEVEL = 31

NAME_RANGES = 16  # parts of a tie group
SAMPLED_ROWS = 2_000


class InvalidLadder(ValueError):
    """The points ladder repeats a position, starts below 1 or pays < 0."""


def ladder_problems(scores: DataFrame) -> DataFrame:
    """One row per ladder row and problem it has; no rows means valid.

    Problems: 'null', 'repeated_position', 'position_below_1',
    'negative_points'.  The ladder is a small configuration table.
    """
    by_pos = Window.partitionBy("position")
    flagged = scores.withColumn("_dups", F.count(F.lit(1)).over(by_pos))
    problems = F.array(
        F.when(F.col("position").isNull() | F.col("score").isNull(), F.lit("null")),
        F.when(F.col("position").isNotNull() & (F.col("_dups") > 1), F.lit("repeated_position")),
        F.when(F.col("position") < 1, F.lit("position_below_1")),
        F.when(F.col("score") < 0, F.lit("negative_points")),
    )
    return (flagged.select("position", "score", F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("problem")))


@dataclass
class Ladder:
    """A checked ladder: the points of each listed place, and of blocks of places.

    ``points`` has one row per listed place; other places pay 0.  ``blocks``
    holds the total of every block of 2 ** level places that pays anything, so
    the first k places are the sum of one block per bit of k.  Both grow with
    the ladder's rows, not with its highest place.
    """
    points: DataFrame
    blocks: DataFrame

    def with_total(self, rows: DataFrame, ahead: Column, last: Column, name: str) -> DataFrame:
        """Distinct ``rows`` with the points of places ahead + 1 to last."""
        parts = rows.withColumn("_part", F.explode_outer(F.concat(_first_places(last, 1), _first_places(ahead, -1))))
        found = parts.join(self.blocks, (F.col("_part.level") == F.col("_level"))
                           & (F.col("_part.block") == F.col("_block")), "left")
        total = F.sum(F.col("_part.sign") * F.col("_total"))
        return found.groupBy(*rows.columns).agg(F.coalesce(total, F.lit(0)).cast("bigint").alias(name))


def _first_places(count: Column, sign: int) -> Column:
    """The blocks that make up the first ``count`` places, one per bit of it."""
    count = F.least(count.cast("bigint"), F.lit(1 << TOP_LEVEL))
    shifted = lambda level: F.call_function("shiftright", count, level)
    levels = F.filter(F.sequence(F.lit(0), F.lit(TOP_LEVEL)), lambda level: shifted(level) % 2 == 1)
    return F.transform(levels, lambda level: F.struct(
        level.alias("level"), (shifted(level) - 1).alias("block"), F.lit(sign).alias("sign")))


def checked_ladder(scores: DataFrame) -> Ladder:
    """Validate the ladder (one small action) and total its blocks of places.

    Raises ``InvalidLadder`` when any row has a problem, so scoring never
    runs on a ladder that would pay absent teams or double a place.
    """
    stats = scores.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("position").isNull() | F.col("score").isNull(), 1)).alias("nulls"),
        F.count_distinct("position").alias("positions"),
        F.count(F.when(F.col("position") < 1, 1)).alias("below_1"),
        F.count(F.when(F.col("score") < 0, 1)).alias("negative"),
    ).first()
    if stats["nulls"] or stats["below_1"] or stats["negative"] or stats["positions"] != stats["rows"]:
        raise InvalidLadder(
            f"invalid ladder: {stats['nulls']} null, {stats['rows'] - stats['positions']} repeated, "
            f"{stats['below_1']} below 1, {stats['negative']} negative")
    points = scores.select(F.col("position").alias("place"), F.col("score").cast("bigint").alias("points"))
    levels = points.withColumn("_level", F.explode(F.sequence(F.lit(0), F.lit(TOP_LEVEL))))
    block = F.call_function("shiftright", F.col("place").cast("bigint") - 1, F.col("_level"))
    blocks = levels.groupBy("_level", block.alias("_block")).agg(F.sum("points").alias("_total"))
    return Ladder(points, blocks)


def result_facts(game_result: DataFrame, teams: DataFrame, games: DataFrame) -> DataFrame:
    """Results joined to their team name and game date.

    Inner equi-joins: results whose team or game is unknown (or null) drop
    out, repeated rows stay repeated.  Adaptive execution broadcasts the
    dimension sides when they are small and splits a skewed game_id.
    """
    t = teams.select(F.col("id").alias("team_id"), F.col("name").alias("team_name"))
    g = games.select(F.col("id").alias("game_id"), F.col("date").alias("games_date"))
    return (game_result.join(t, "team_id").join(g, "game_id")
            .select("game_id", "team_id", "team_name", "games_date", "team_score", "game_type"))


def score_counts(facts: DataFrame) -> DataFrame:
    """Row count per (games_date, game_type, team_score): far fewer rows than results."""
    return facts.groupBy(*GROUP, "team_score").agg(F.count(F.lit(1)).alias("n_rows"))


def score_histogram(facts: DataFrame) -> DataFrame:
    """Row count per (games_date, game_type, team_score, team_name)."""
    return facts.groupBy(*GROUP, "team_score", "team_name").agg(F.count(F.lit(1)).alias("n_rows"))


def tie_groups(hist: DataFrame, ladder: Ladder) -> DataFrame:
    """One row per (game day, type, score) with its places and points.

    ``ahead`` = rows of the group with a strictly higher score, so the tie
    group holds places ahead+1 .. ahead+tie_size; ``pos2`` = ahead + 1 is
    its competition rank; ``_score`` is the rounded mean of those places'
    ladder points.
    """
    # The absent (null score) group sorts last, so it is never "ahead" of a
    # score, and it matches no row in the equality join; keeping it lets the
    # histogram be computed once and shared by both branches.
    placed = hist.groupBy(*GROUP, "team_score").agg(F.sum("n_rows").alias("tie_size"))
    # One row per distinct score of a game day: small partitions.
    higher = Window.partitionBy(*GROUP).orderBy(F.desc("team_score")) \
        .rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("ahead", F.coalesce(F.sum("tie_size").over(higher), F.lit(0)))
    placed = ladder.with_total(placed, F.col("ahead"), F.col("ahead") + F.col("tie_size"), "places_points")
    return placed.select(
        *GROUP, "team_score", "tie_size", "ahead",
        (F.col("ahead") + 1).cast("int").alias("pos2"),
        "places_points", mean_points(F.col("places_points"), F.col("tie_size")).alias("_score"))


def _join_groups(hist: DataFrame, groups: DataFrame) -> DataFrame:
    """Attach tie-group columns to histogram rows (null-safe on game_type)."""
    g = groups.select(*[F.col(c).alias(f"_g_{c}") for c in groups.columns])
    cond = ((F.col("games_date") == F.col("_g_games_date"))
            & F.col("game_type").eqNullSafe(F.col("_g_game_type"))
            & (F.col("team_score") == F.col("_g_team_score")))
    joined = hist.join(g, cond, "left")
    keep = [c for c in groups.columns if c not in GROUP + ["team_score"]]
    return joined.select(*hist.columns, *[F.col(f"_g_{c}").alias(c) for c in keep])


def points_table(facts: DataFrame, ladder: Ladder) -> DataFrame:
    """Compact game scores: one row per distinct (date, type, score, name).

    Columns: games_date, game_type, team_score, team_name, n_rows (how many
    result rows it stands for), _score (points of each of those rows),
    pos2, ahead and tie_size (null for absences).
    """
    hist = score_histogram(facts)
    out = _join_groups(hist, tie_groups(hist, ladder))
    return out.withColumn("_score", F.coalesce(F.col("_score"), as_points(F.lit(0))))


def game_scores(facts: DataFrame, ladder: Ladder) -> DataFrame:
    """League points of every stored result row, repeats included."""
    out = _join_groups(facts, tie_groups(score_counts(facts), ladder))
    return out.select("team_name", "games_date", "team_score", "game_type",
                      F.coalesce(F.col("_score"), as_points(F.lit(0))).alias("_score"))


def _places_ahead(counts: DataFrame) -> DataFrame:
    """Rows of the same game day and type with a higher score, per distinct score."""
    placed = counts.groupBy(*GROUP, "team_score").agg(F.sum("n_rows").alias("tie_size"))
    higher = Window.partitionBy(*GROUP).orderBy(F.desc("team_score")) \
        .rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(*GROUP, "team_score", F.coalesce(F.sum("tie_size").over(higher), F.lit(0)).alias("ahead"))


def game_ranks(facts: DataFrame) -> DataFrame:
    """Competition rank (1, 2, 2, 4) of every joined result; absent get -1."""
    out = _join_groups(facts, _places_ahead(score_counts(facts)))
    return out.select("games_date", "game_type", "team_name", "team_score",
                      F.coalesce(F.col("ahead") + 1, F.lit(-1)).cast("int").alias("pos2"))


def name_cuts(facts: DataFrame, ranges: int = NAME_RANGES) -> list[str]:
    """Names that split the rows into ranges of about equal size, from SAMPLED_ROWS rows picked by hash."""
    picked = facts.select("team_name", F.xxhash64("game_id", "team_id").alias("_h")).orderBy("_h").limit(SAMPLED_ROWS)
    names = sorted(row.team_name.encode() for row in picked.collect())
    return sorted({names[k * len(names) // ranges].decode() for k in range(1, ranges)} if names else [])


def game_positions(facts: DataFrame) -> DataFrame:
    """Unique place of every joined result within its game day and type.

    Places run by score descending, then team name ascending; absent teams
    get -1.  A game day is split into one part per score and range of names, so
    a huge game spreads over many tasks.  Each part gets one more row, first in
    order, that stands for all rows ahead of the part; a running sum over the
    part then gives the places.  The cuts between names are fixed, so
    both readings of the rows split them alike.
    """
    names = sum(((F.col("team_name") >= cut).cast("int") for cut in name_cuts(facts)), F.lit(0))
    placed = facts.select(*GROUP, "team_score", "team_name", names.alias("_names"))
    part = [*GROUP, "team_score", "_names"]
    # At most one row per score and range of names of a game day.
    ahead = Window.partitionBy(*GROUP).orderBy(F.desc("team_score"), "_names").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy(*part).agg(F.count(F.lit(1)).alias("_size"))
    before = sizes.select(*part, F.lit(None).cast("string").alias("team_name"),
                          F.coalesce(F.sum("_size").over(ahead), F.lit(0)).alias("_rows"), F.lit(False).alias("_result"))
    rows = placed.withColumns({"_rows": F.lit(1).cast("bigint"), "_result": F.lit(True)}).unionByName(before)
    upto = Window.partitionBy(*part).orderBy("_result", "team_name").rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumn("_place", F.sum("_rows").over(upto)).filter("_result").select(
        *GROUP, "team_name", "team_score",
        F.when(F.col("team_score").isNull(), F.lit(-1)).otherwise(F.col("_place")).cast("int").alias("pos"))


def ladder_points(facts: DataFrame, ladder: Ladder) -> DataFrame:
    """Points each placed row would earn alone at its unique place."""
    joined = game_positions(facts).join(ladder.points, F.col("pos") == F.col("place"), "left")
    return joined.select(
        "games_date", "game_type", "team_score", "pos",
        F.when(F.col("team_score").isNotNull(), F.coalesce("points", F.lit(0))).cast("bigint").alias("place_points"))
