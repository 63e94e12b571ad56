"""How registered models did on the choices that users made after the training.

A model judges its user's choices from its training until the next one's. Both
sides are matched by user and month, so neither a user's whole log nor all of
their models meet in one place, and skewed months can be split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pickwise import constants as K
from pickwise.functions.frames import attach_row
from pickwise.operators.ranking import _std


def _month(time: str) -> Column:
    return F.trunc(F.to_date(time), "month")


def model_periods(model_registry: DataFrame, choices: DataFrame) -> DataFrame:
    """(user_id, model_id, trained_at, until, month): when each model is its user's newest, a row for each month.

    A period begins after ``trained_at`` and includes ``until``. Of models trained
    at the same time the one with the largest model_id has the period.
    """
    by_time = Window.partitionBy("user_id").orderBy("trained_at", "model_id")
    following = F.lead("trained_at").over(by_time).alias("next")
    models = model_registry.select("user_id", "model_id", "trained_at", following)
    bounded = attach_row(models, choices.agg(F.max("received_at").alias("last")))
    periods = bounded.withColumn("until", F.coalesce("next", "last")).where("trained_at < until")
    months = F.sequence(_month("trained_at"), _month("until"), F.expr("interval 1 month"))
    return periods.select("user_id", "model_id", "trained_at", "until", F.explode(months).alias("month"))


def model_backtest(deltas: DataFrame, periods: DataFrame, model_registry: DataFrame) -> DataFrame:
    """Per model how many choices it judged and how often it, or the higher score, named the winner.

    ``deltas`` are choices between different players with both ids, both scores,
    ``received_at`` and the feature differences. A choice whose newest model
    lacks the current features isn't judged.
    """
    judged = (
        deltas.withColumn("month", _month("received_at"))
        .join(periods, ["user_id", "month"])
        .where("received_at > trained_at and received_at <= until")
        .drop("month", "trained_at", "until")
    )
    models = model_registry.where(F.size("weights") == len(K.DELTA_FEATURES)).select("model_id", "intercept", "weights")
    # Player A has the smaller id; the differences are winner minus loser.
    a_won = F.col("winner_id") < F.col("loser_id")
    differences = F.array(*[F.when(a_won, F.col(d)).otherwise(-F.col(d)) for d in K.DELTA_FEATURES])
    rows = judged.join(models, "model_id").select(
        "model_id", "user_id", "intercept", "weights", a_won.alias("a_won"),
        F.map_from_arrays(F.array(*map(F.lit, K.DELTA_FEATURES)), differences).alias("x"),
        (F.col("winner_score") > F.col("loser_score")).alias("score_hit"),
    )
    logit = F.col("intercept") + F.aggregate(
        "weights",
        F.lit(0.0),
        lambda acc, w: acc + w["coef"] * (F.try_element_at("x", w["feature"]) - w["mean"]) / _std(w),
    )
    picks_a = F.coalesce(logit > 0, F.lit(False))
    counts = rows.groupBy("model_id", "user_id").agg(
        F.count(F.lit(1)).alias("judged"),
        F.count_if(picks_a == F.col("a_won")).alias("hits"),
        F.count_if("score_hit").alias("score_hits"),
    )
    return counts.withColumns(
        {"accuracy": F.col("hits") / F.col("judged"), "score_accuracy": F.col("score_hits") / F.col("judged")}
    )
