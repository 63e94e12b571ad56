"""A player's form: the score per game between one landed roster document and the next.

A season's totals of a player are the same in every league, and all leagues
list the stars. Only the first document with each number of games can matter,
so rows are cut to those by a combinable aggregate first. What is left of a
player's season is at most one row per game played.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pickwise import constants as K
from pickwise.functions.columns import fantasy_score
from pickwise.sources import feeds


def observations(roster_feed: DataFrame) -> DataFrame:
    """Scored roster rows with ``points``, the score formula on season totals; rows that lack a scored stat are left out."""
    rows = feeds.roster_entries(feeds.roster_documents(roster_feed))
    totals = {s: F.try_element_at("season_stats", F.lit(K.STAT_IDS[s])) for s in K.SCORED_STATS}
    rows = rows.withColumn("points", fantasy_score(totals)).where(F.col("points").isNotNull())
    return feeds.weighted_score(feeds.per_game_rates(rows, keep_totals=True, also=("points",)))


def player_form(observed: DataFrame) -> DataFrame:
    """One row per player, season and new number of games: the games since the last one and the score per game in them."""
    order = F.struct("fetched_at", "feed_id")
    firsts = observed.groupBy("player_id", "season", "gp").agg(
        F.min_by(F.struct("fetched_at", "feed_id", "points", F.col("score").alias("season_score")), order).alias("o")
    ).select("player_id", "season", "gp", "o.*")
    in_order = Window.partitionBy("player_id", "season").orderBy("fetched_at", "feed_id")
    most = F.max("gp").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    kept = firsts.withColumn("_most", most).where(F.col("_most").isNull() | (F.col("gp") > F.col("_most")))
    games = F.col("gp") - F.lag("gp", 1, 0).over(in_order)
    gained = F.col("points") - F.lag("points", 1, 0.0).over(in_order)
    return kept.select(
        "player_id", "season", "gp", "fetched_at", games.cast("int").alias("games"), (gained / games).alias("form"), "season_score"
    )
