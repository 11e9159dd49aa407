"""Predicting which registered teams will not turn up to a game.

A registered team with a null score was absent.  For every result row the
features describe only the team's past: its absence rate over earlier
game days (smoothed), how many earlier rows it has, days since its last
game, and the size of the game.  A logistic regression (Spark ML, fitted
distributedly) is trained on rows dated before ``train_until`` and
predicts the rows from that day on, which are held out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FEATURES = ["prior_rate", "log_prior_rows", "log_days_since", "log_game_size", "is_thursday"]


def absence_features(facts: DataFrame, train_until: dt.date, prior_weight: float = 2.0) -> DataFrame:
    """Per result row: the label (absent) and features from the team's past.

    Past means earlier game days: rows of the same day never see each other.
    The window runs over one team's days, which the calendar bounds.  The base
    rate that stands in for a missing past comes from rows before
    ``train_until`` only.
    """
    rows = facts.select("game_id", "team_id", "team_name", "games_date",
                        F.col("team_score").isNull().cast("double").alias("absent"))
    per_day = rows.groupBy("team_id", "games_date").agg(
        F.sum("absent").alias("_day_absent"), F.count(F.lit(1)).alias("_day_rows"))
    earlier = Window.partitionBy("team_id").orderBy("games_date").rowsBetween(Window.unboundedPreceding, -1)
    prev = Window.partitionBy("team_id").orderBy("games_date")
    per_day = per_day.select(
        "team_id", "games_date",
        F.coalesce(F.sum("_day_absent").over(earlier), F.lit(0.0)).alias("_prior_absent"),
        F.coalesce(F.sum("_day_rows").over(earlier), F.lit(0)).alias("_prior_rows"),
        F.lag("games_date").over(prev).alias("_last_date"))
    sizes = rows.groupBy("game_id").agg(F.count(F.lit(1)).alias("_game_size"))
    base_rate = rows.filter(F.col("games_date") < F.lit(train_until)).agg(F.avg("absent")).first()[0] or 0.0
    joined = rows.join(per_day, ["team_id", "games_date"]).join(sizes, "game_id")
    days_since = F.coalesce(F.datediff("games_date", "_last_date"), F.lit(365))
    return joined.select(
        "game_id", "team_id", "team_name", "games_date", "absent",
        ((F.col("_prior_absent") + F.lit(prior_weight * base_rate)) /
         (F.col("_prior_rows") + F.lit(prior_weight))).alias("prior_rate"),
        F.log1p("_prior_rows").alias("log_prior_rows"),
        F.log1p(days_since.cast("double")).alias("log_days_since"),
        F.log1p(F.col("_game_size").cast("double")).alias("log_game_size"),
        (F.dayofweek("games_date") == 5).cast("double").alias("is_thursday"))


def default_cutoff(facts: DataFrame, share: float = 0.8) -> dt.date:
    """The date below which about ``share`` of the result rows lie; any date if there are none."""
    value = facts.select(F.percentile_approx(F.unix_date("games_date"), share, 1000)).first()[0]
    return dt.date(1970, 1, 1) + dt.timedelta(days=int(value or 0))


def absence_prediction(facts: DataFrame, train_until: dt.date | None = None, threshold: float = 0.5) -> DataFrame:
    """Held-out rows with the predicted absence probability and the outcome.

    Without rows before the cut-off there is nothing to learn from, and a row's
    probability is its team's past rate.
    """
    cutoff = train_until or default_cutoff(facts)
    feats = absence_features(facts, cutoff)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    train = assembler.transform(feats.filter(F.col("games_date") < F.lit(cutoff)))
    test = assembler.transform(feats.filter(F.col("games_date") >= F.lit(cutoff)))
    if train.isEmpty():
        scored, p = test, F.col("prior_rate")
    else:
        model = LogisticRegression(labelCol="absent", featuresCol="features", maxIter=50, regParam=0.01,
                                   family="binomial").fit(train)
        scored, p = model.transform(test), vector_to_array("probability")[1]
    return scored.select("game_id", "team_id", "team_name", "games_date",
                         p.alias("p_absent"), (p >= threshold).alias("predicted_absent"),
                         (F.col("absent") == 1.0).alias("absent"))
