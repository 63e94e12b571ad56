"""Players that no team of a league has, ranked for each of its users.

All players of a season fit in one list, best score first. Each league walks
down that list and skips the players it has taken. With n taken players it needs at
most the first pool + n entries, so no table of leagues by players arises.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickwise import constants as K
from pickwise.functions.frames import attach_row
from pickwise.operators.ranking import blend
from pickwise.sources.feeds import is_json_object, latest_per

PLAYER_IDS = "struct<teams: array<struct<id: long, roster: struct<entries: array<struct<playerPoolEntry: struct<player: struct<id: long>>>>>>>>"


def listed_players(roster_feed: DataFrame, season: str) -> DataFrame:
    """(league_id, fetched_at, feed_id, teams) of the season's usable documents; ``teams`` has each team's id and player ids.

    A document is usable if it is a JSON object that lists a player id other than 0.
    """
    docs = roster_feed.where((F.col("season_year") == int(season[:4]) + 1) & is_json_object("body"))
    listed = F.transform(
        F.from_json("body", PLAYER_IDS)["teams"],
        lambda t: F.struct(
            t["id"].cast("int").alias("team_id"),
            F.filter(
                F.coalesce(t["roster"]["entries"]["playerPoolEntry"]["player"]["id"], F.array()), lambda i: i.isNotNull() & (i != 0)
            ).alias("player_ids"),
        ),
    )
    found = docs.select("league_id", "fetched_at", "feed_id", listed.alias("teams"))
    return found.where(F.exists("teams", lambda t: F.size(t["player_ids"]) > 0))


def latest_teams(roster_feed: DataFrame, season: str) -> DataFrame:
    """(league_id, feed_id, teams) of each league's newest usable document of the season."""
    return latest_per(listed_players(roster_feed, season), ["league_id"], ["fetched_at", "feed_id"]).drop("fetched_at")


def latest_rosters(roster_feed: DataFrame, season: str) -> DataFrame:
    """(league_id, taken): the player ids on all teams in each league's newest usable document of the season."""
    taken = F.array_distinct(F.flatten("teams.player_ids"))
    return latest_teams(roster_feed, season).select("league_id", taken.alias("taken"))


def free_players(rosters: DataFrame, listed: DataFrame, pool: int = K.RANK_POOL) -> DataFrame:
    """(league_id, season, pool): the best free players of each league, ranked anew from 1.

    ``listed`` has one row: the season and ``pool``, all its players by rank.
    """
    head = F.slice("pool", F.lit(1), F.size("taken") + pool)
    free = F.slice(F.filter(head, lambda p: ~F.array_contains(F.col("taken"), p["player_id"])), 1, pool)
    numbered = F.transform(free, lambda p, i: p.withField("stat_rank", (i + 1).cast("int")))
    return attach_row(rosters, listed).select("league_id", "season", numbered.alias("pool"))


def waiver_board(draft_history: DataFrame, free: DataFrame, models: DataFrame, cut: int = K.RANK_CUT) -> DataFrame:
    """The blended ranking of each league's free players for every user who has drafted there."""
    users = draft_history.select("user_id", "league_id").distinct()
    rows = users.join(models.drop("season"), "user_id", "left").join(free, "league_id")
    return blend(rows, ["user_id", "league_id", "season"], cut)
