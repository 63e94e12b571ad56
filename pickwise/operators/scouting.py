"""Where each fantasy team of a league is weak, and which trades its rivals would agree to.

Both read each league's newest roster document of a season. A league has a
bounded number of teams and players, so its pool travels as one array in the
row of each of its users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pickwise import constants as K
from pickwise.functions.columns import round_half_up
from pickwise.functions.frames import attach_row
from pickwise.operators.ranking import blended_pools
from pickwise.operators.waivers import latest_teams
from pickwise.sources import feeds

# The parts of the score that teams are compared in, with the stats that make them up.
SCORE_PARTS = {
    "pts": ["pts"], "fg3m": ["fg3m"], "fg": ["fgm", "fga"], "ft": ["ftm", "fta"], "reb": ["reb"],
    "ast": ["ast"], "stl": ["stl"], "blk": ["blk"], "tov": ["tov"],
}


def opponent_scouting(roster_feed: DataFrame, season: str = K.CURRENT_SEASON) -> DataFrame:
    """Per league, team and part of the score: the roster's points, the league's mean and the gap, weakest part first."""
    newest = latest_teams(roster_feed, season).select("feed_id")
    rows = feeds.roster_entries(feeds.roster_documents(roster_feed.join(newest, "feed_id", "left_semi")))
    rates = feeds.per_game_rates(rows.where(F.col("team_id").isNotNull()), keep_totals=True, also=("team_id",))
    sums = [
        F.sum(sum(F.col("raw_" + s) * K.SCORE_WEIGHTS[s] for s in stats)).alias(part) for part, stats in SCORE_PARTS.items()
    ]
    teams = rates.groupBy("league_id", "team_id").agg(*sums)
    parts = [F.struct(F.lit(i).alias("part"), F.lit(p).alias("stat"), F.col(p).alias("points")) for i, p in enumerate(SCORE_PARTS)]
    long = teams.select("league_id", "team_id", F.explode(F.array(*parts)).alias("p")).select("league_id", "team_id", "p.*")
    long = long.withColumn("league_points", F.avg("points").over(Window.partitionBy("league_id", "stat")))
    long = long.withColumn("gap", round_half_up(F.col("points") - F.col("league_points"), 6))
    weakest = Window.partitionBy("league_id", "team_id").orderBy("gap", "part")
    return long.select(
        "league_id", "team_id", "stat", "points", "league_points", "gap", F.row_number().over(weakest).cast("int").alias("weakness")
    )


def league_pools(teams: DataFrame, listed: DataFrame) -> DataFrame:
    """(league_id, season, pool, team_of): each league's rostered players ranked anew from 1, and the team of each.

    ``listed`` has one row: the season and ``pool``, all its players by rank. A
    player on several teams belongs to the one that lists the player first.
    """
    entries = F.flatten(
        F.transform("teams", lambda t: F.transform(t["player_ids"], lambda p: F.struct(p.alias("player_id"), t["team_id"].alias("team_id"))))
    )
    rows = attach_row(teams.select("league_id", entries.alias("team_of")), listed)
    rows = rows.withColumn("_ids", F.col("team_of.player_id"))
    own = F.filter("pool", lambda p: F.array_contains(F.col("_ids"), p["player_id"]))
    numbered = F.transform(own, lambda p, i: p.withField("stat_rank", (i + 1).cast("int")))
    return rows.select("league_id", "season", numbered.alias("pool"), "team_of")


def trade_finder(users: DataFrame, pools: DataFrame, own_teams: DataFrame, models: DataFrame) -> DataFrame:
    """One-for-one trades that lift the user's own ranking and cost the other team no score.

    ``users`` holds (user_id, league_id), ``own_teams`` each league's
    ``my_team_id``, ``models`` the users' models. Every player of the user's team
    is held against the league's pool inside the row; only trades leave it.
    """
    rows = users.join(models.drop("season"), "user_id").join(own_teams, "league_id").join(pools, "league_id")
    ranked = blended_pools(rows, ["user_id", "league_id", "my_team_id", "team_of"])
    placed = F.transform(
        "ranked",
        lambda p, i: F.struct(
            p["player_id"].alias("player_id"),
            p["stat_rank"].alias("stat_rank"),
            (i + 1).cast("int").alias("final_rank"),
            F.coalesce(p["score"], F.lit(0.0)).alias("score"),
            F.get(F.col("team_of.team_id"), (F.array_position(F.col("team_of.player_id"), p["player_id"]) - 1).cast("int")).alias("team_id"),
        ),
    )
    rows = ranked.select("user_id", "league_id", "my_team_id", placed.alias("placed"))
    gives = rows.select("*", F.explode(F.filter("placed", lambda p: p["team_id"] == F.col("my_team_id"))).alias("give"))
    better = F.filter(
        "placed",
        lambda p: (p["team_id"] != F.col("my_team_id"))
        & (p["final_rank"] < F.col("give.final_rank"))
        & (p["stat_rank"] > F.col("give.stat_rank")),
    )
    trades = gives.select("user_id", "league_id", "give", F.explode(better).alias("get"))
    return trades.select(
        "user_id", "league_id", F.col("give.player_id").alias("give_id"), F.col("get.player_id").alias("get_id"),
        F.col("get.team_id").alias("team_id"), (F.col("give.final_rank") - F.col("get.final_rank")).alias("rank_gain"),
        (F.col("get.score") - F.col("give.score")).alias("score_change"),
    )
