"""Jobs that build personal leaderboards and their reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise import constants as K
from pickwise.operators import models as mo
from pickwise.operators import ranking as rk
from pickwise.operators import crowd, reports, scouting, store, waivers
from pickwise.operators.choices import logged_choices
from pickwise.plans.common import output_dir, sub, tables, view, write_and_read
from pickwise.sources.feeds import latest_per

# Name queries used when a job is run without its own list.
DEFAULT_NAME_QUERIES = ["tel", "Shu Rily", "vt", "quinmar", "  ", "dorgo"]


def _models_with_confidence(t, season: str) -> DataFrame:
    latest = mo.latest_model(t.model_registry)
    tier = mo.confidence_tier(t.model_registry, t.model_registry.select("user_id"))
    return latest.join(tier.select("user_id", "confidence"), "user_id").withColumn("season", F.lit(season))


def _registry_users(t, season: str) -> DataFrame:
    return t.model_registry.select("user_id").distinct().withColumn("season", F.lit(season))


def round_robin(spark: SparkSession, tables_dir: str, season: str = K.CURRENT_SEASON) -> DataFrame:
    """Expected round-robin wins of every pool player under each user's latest model."""
    t = tables(spark, tables_dir)
    v = view(t)
    pool = store.stat_rank(v.where(F.col("season") == season)).withColumnRenamed("fantasy_ppg", "score")
    pools = rk.pool_arrays(pool, v)
    models = mo.latest_model(t.model_registry).withColumn("season", F.lit(season))
    return rk.round_robin(pools, models).select("user_id", "player_id", "stat_rank", "expected_wins")


def _ranking(spark: SparkSession, tables_dir: str, season: str, queries: list[str] | None) -> DataFrame:
    t = tables(spark, tables_dir)
    v = view(t)
    rows = v.where(F.col("season") == season)
    if queries is None:
        pool = store.stat_rank(rows)
        cut = K.RANK_CUT
    else:
        kept = [q for q in queries if q.strip()]
        matched = rk.name_match(rows, kept)
        pool = store.stat_rank(matched, min_games=None)
        cut = K.NAMED_RANK_CUT
    pools = rk.pool_arrays(pool.withColumnRenamed("fantasy_ppg", "score"), v)
    return rk.blended_ranking(pools, _models_with_confidence(t, season), _registry_users(t, season), cut)


def user_rankings(
    spark: SparkSession, tables_dir: str, season: str = K.CURRENT_SEASON, out_dir: str | None = None
) -> DataFrame:
    """Per user the top 40 of a season, blending stat rank with model-driven expected wins.

    The ranking table is written one folder per season.
    """
    r = _ranking(spark, tables_dir, season, None).select(
        "user_id", "season", "final_rank", "player_id", "name", "stat_rank", "score", "expected_wins",
        "blend", "movement", "big_mover", "confidence",
    )
    path = sub(output_dir(spark, "user_rankings", out_dir), "rankings")
    return write_and_read(spark, r, path, ["season"])


def named_player_rankings(
    spark: SparkSession, tables_dir: str, queries: list[str] | None = None, season: str = K.CURRENT_SEASON
) -> DataFrame:
    """The blended ranking of only the players whose names match the queries (up to 60 per user)."""
    qs = DEFAULT_NAME_QUERIES if queries is None else queries
    kept = [q for q in qs if q.strip()]
    r = _ranking(spark, tables_dir, season, kept)
    label = "Filter: " + ", ".join(kept)
    return r.select(
        "user_id", "season", "final_rank", "player_id", "name", "stat_rank", "score", "expected_wins",
        "blend", "movement", "confidence", F.lit(label).alias("filter_label"),
    )


def _listed_players(t, season: str) -> DataFrame:
    """One row: a season and all its players with enough games, by rank."""
    v = view(t).where(F.col("season") == season)
    return rk.pool_arrays(store.stat_rank(v, pool=None).withColumnRenamed("fantasy_ppg", "score"), v)


def waiver_board(spark: SparkSession, tables_dir: str, season: str = K.CURRENT_SEASON) -> DataFrame:
    """Per user and league the best 40 players that no team has, by score and the user's taste."""
    t = tables(spark, tables_dir)
    listed = _listed_players(t, season)
    free = waivers.free_players(waivers.latest_rosters(t.roster_feed, season), listed)
    board = waivers.waiver_board(t.draft_history, free, _models_with_confidence(t, season))
    return board.join(t.players.select("player_id", "position"), "player_id").select(
        "user_id", "league_id", "final_rank", "player_id", "name", "position", "stat_rank", "score", "expected_wins", "blend", "confidence"
    )


def trade_finder(spark: SparkSession, tables_dir: str, season: str = K.CURRENT_SEASON) -> DataFrame:
    """Per user and league the one-for-one trades that lift the user's own ranking and cost the other team no score."""
    t = tables(spark, tables_dir)
    drafts = t.draft_feed.where(F.col("season_year") == int(season[:4]) + 1)
    own = latest_per(drafts.select("league_id", "fetched_at", "feed_id", "my_team_id"), ["league_id"], ["fetched_at", "feed_id"])
    pools = scouting.league_pools(waivers.latest_teams(t.roster_feed, season), _listed_players(t, season))
    users = t.draft_history.select("user_id", "league_id").distinct()
    return scouting.trade_finder(users, pools, own.select("league_id", "my_team_id"), _models_with_confidence(t, season))


def opponent_scouting(spark: SparkSession, tables_dir: str, season: str = K.CURRENT_SEASON) -> DataFrame:
    """The points each fantasy team makes in each part of the score, against the other teams of its league."""
    return scouting.opponent_scouting(tables(spark, tables_dir).roster_feed, season)


def crowd_ranking(spark: SparkSession, tables_dir: str, season: str = K.CURRENT_SEASON) -> DataFrame:
    """Players by how all users together choose between them, beside their rank by score."""
    t = tables(spark, tables_dir)
    players = view(t).where(F.col("season") == season).select("player_id", "name", F.col("fantasy_ppg").alias("score"))
    return crowd.crowd_ranking(logged_choices(t.choices), players.dropDuplicates(["player_id"]))


def rank_movement(spark: SparkSession, tables_dir: str, season: str = K.CURRENT_SEASON) -> DataFrame:
    """How far each ranked player moved between stat rank and blended rank."""
    r = _ranking(spark, tables_dir, season, None)
    return r.select("user_id", "season", "final_rank", "player_id", "diff", "movement", "big_mover")


def name_match(
    spark: SparkSession, tables_dir: str, queries: list[str] | None = None, season: str = K.CURRENT_SEASON
) -> DataFrame:
    """Players of a season whose names match any query, with the first matching query."""
    qs = DEFAULT_NAME_QUERIES if queries is None else queries
    rows = view(tables(spark, tables_dir)).where(F.col("season") == season)
    return rk.name_match(rows, qs).select("player_id", "name", "matched_query")


def ranking_report(
    spark: SparkSession,
    tables_dir: str,
    season: str = K.CURRENT_SEASON,
    report_date: str | None = None,
    queries: list[str] | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """The 29-column ranking report, labelled with season, confidence, date and filter."""
    t = tables(spark, tables_dir)
    if queries:
        ranking = named_player_rankings(spark, tables_dir, queries, season)
    else:
        ranking = _ranking(spark, tables_dir, season, None)
    rep = reports.ranking_report(ranking, view(t), report_date)
    path = sub(output_dir(spark, "ranking_report", out_dir), "ranking_report")
    return write_and_read(spark, rep, path, ["season"])
