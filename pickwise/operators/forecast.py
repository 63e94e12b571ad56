"""Next season's score of every current player, from this season's stats.

A least-squares fit over all pairs of directly following seasons of a player:
the stats of the earlier one against the score of the later one.
"""

from __future__ import annotations

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pickwise import constants as K
from pickwise.functions.columns import season_end_year
from pickwise.operators.analysis import REGRESSION_FEATURES, fit_scores


def season_pairs(rows: DataFrame) -> DataFrame:
    """Each player-season's stats with ``fantasy_ppg`` of the same player's next season; a gap makes no pair."""
    earlier = rows.select("player_id", "position", season_end_year("season").alias("_year"), *REGRESSION_FEATURES)
    later = rows.select("player_id", "season", (season_end_year("season") - 1).alias("_year"), "fantasy_ppg")
    return earlier.join(later, ["player_id", "_year"]).drop("_year")


def season_forecast(rows: DataFrame, pairs: DataFrame, season: str = K.CURRENT_SEASON) -> DataFrame:
    """Forecast and rank of every player with a complete row in ``season``; without ``pairs`` there are no rows."""
    current = rows.where(F.col("season") == season)
    if pairs.isEmpty():
        found = current.where(F.lit(False)).withColumn("prediction", F.lit(0.0))
    else:
        assembler, model = fit_scores(pairs)
        found = model.transform(assembler.transform(current))
    best = Window.orderBy(F.desc("prediction"), "player_id")
    return found.select(
        "player_id", "name", F.col("fantasy_ppg").alias("score"), F.col("prediction").alias("forecast"),
        F.row_number().over(best).cast("int").alias("forecast_rank"),
    )


def forecast_error(pairs: DataFrame, season: str = K.CURRENT_SEASON) -> DataFrame:
    """One row (season, pairs, rmse): how far a fit without the pairs that end in ``season`` is off on them."""
    past, held = pairs.where(F.col("season") != season), pairs.where(F.col("season") == season)
    n, rmse = held.count(), None
    if n and not past.isEmpty():
        assembler, model = fit_scores(past)
        rmse = RegressionEvaluator(labelCol="fantasy_ppg", metricName="rmse").evaluate(model.transform(assembler.transform(held)))
    return pairs.sparkSession.createDataFrame([(season, n, rmse)], "season string, pairs long, rmse double")
