"""The player-season store: its combined view, per-season pools and merges.

The store has three tables keyed by player and season: ``players`` (one row
per player), ``player_stats`` (per-game lines) and ``fantasy_scores``. Every
ranking, training, export and analysis job starts from their joined view.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pickwise import constants as K
from pickwise.functions.columns import season_end_year

VIEW_COLUMNS = [
    "player_id", "season", "name", "position", "injury_status", "team", "gp", "min", "pts",
    "fg3m", "fg3a", "fgm", "fga", "ftm", "fta", "reb", "ast", "stl", "blk", "tov",
    "gp_prev_season", "team_wins", "team_losses", "team_win_pct", "team_seed", "team_abbr",
    "team_conf", "fantasy_ppg", "fantasy_total",
]

STATS_COLUMNS = [
    "player_id", "season", "gp", "min", "pts", "fg3m", "fg3a", "fgm", "fga", "ftm", "fta",
    "reb", "ast", "stl", "blk", "tov", "is_rookie", "gp_prev_season", "team_wins",
    "team_losses", "team_win_pct", "team_seed", "team_abbr", "team_conf", "team_win_pct_prev",
]

# Declared defaults of columns added to the stats table after its first
# version; older snapshots lacking them are read with these values.
STATS_DEFAULTS = {
    "fg3a": ("double", 0.0),
    "is_rookie": ("int", 0),
    "gp_prev_season": ("int", 0),
    "team_wins": ("int", 0),
    "team_losses": ("int", 0),
    "team_win_pct": ("double", 0.5),
    "team_seed": ("int", 0),
    "team_abbr": ("string", ""),
    "team_conf": ("string", ""),
    "team_win_pct_prev": ("double", 0.5),
}

SCORE_COLUMNS = ["player_id", "season", "fantasy_ppg", "fantasy_total", "consistency_score"]
PLAYER_COLUMNS = ["player_id", "provider_id", "name", "team", "position", "injury_status"]


def player_season_view(players: DataFrame, player_stats: DataFrame, fantasy_scores: DataFrame) -> DataFrame:
    """Stats rows that have a player row and a score row, with both attached.

    Inner equi-joins on the keys; Catalyst prunes the columns a caller does not
    use and pushes its season and games filters into the scans.
    """
    p = players.select("player_id", "name", "position", "injury_status", "team")
    s = fantasy_scores.select("player_id", "season", "fantasy_ppg", "fantasy_total")
    stats = player_stats.drop("is_rookie", "team_win_pct_prev")
    view = stats.join(p, "player_id").join(s, ["player_id", "season"])
    return view.select(*VIEW_COLUMNS)


def ranked(df: DataFrame, group: list[str], order: list[Column], k: int | None, rank_col: str) -> DataFrame:
    """Numbers rows 1.. within each group by ``order`` and keeps ranks up to ``k``.

    A ``row_number() <= k`` filter becomes a per-partition group limit before
    the shuffle, so each task ships at most ``k`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order) if group else Window.orderBy(*order)
    out = df.withColumn(rank_col, F.row_number().over(w))
    if k is not None:
        out = out.where(F.col(rank_col) <= k)
    return out


def season_top_k(view: DataFrame, k: int = K.EXPORT_TOP) -> DataFrame:
    """Top ``k`` player-seasons by score per season; ties by smaller player id."""
    top = ranked(view, ["season"], [F.desc_nulls_last("fantasy_ppg"), F.asc("player_id")], k, "rank")
    return top.select("season", F.col("rank").cast("int"), "player_id", F.col("fantasy_ppg").alias("score"))


def stat_rank(view: DataFrame, pool: int | None = K.RANK_POOL, min_games: int = K.RANK_MIN_GAMES) -> DataFrame:
    """Per season the statistical pool: at least ``min_games`` games, by score (null as 0)."""
    eligible = view.where(F.col("gp") >= min_games) if min_games else view
    order = [F.desc(F.coalesce(F.col("fantasy_ppg"), F.lit(0.0))), F.asc("player_id")]
    return ranked(eligible, ["season"], order, pool, "stat_rank").withColumn(
        "stat_rank", F.col("stat_rank").cast("int")
    )


def eligible_rows(view: DataFrame) -> DataFrame:
    """Which player-seasons each use may see: ranking, matchups and regression."""
    gp = F.col("gp")
    complete = F.lit(True)
    for c in K.SCORED_STATS + ["fantasy_ppg"]:
        complete = complete & F.col(c).isNotNull()
    uses = F.array(
        F.when(gp >= K.RANK_MIN_GAMES, F.lit("rank")),
        F.when((F.col("season") == K.CURRENT_SEASON) & (gp >= K.MATCHUP_MIN_GAMES), F.lit("matchup")),
        F.when((gp >= K.RANK_MIN_GAMES) & complete, F.lit("regression")),
    )
    return view.select(F.explode(F.filter(uses, lambda u: u.isNotNull())).alias("use"), "player_id", "season")


def regression_rows(view: DataFrame) -> DataFrame:
    complete = F.col("gp") >= K.RANK_MIN_GAMES
    for c in K.SCORED_STATS + ["fantasy_ppg"]:
        complete = complete & F.col(c).isNotNull()
    return view.where(complete)


def prior_season_games(player_stats: DataFrame) -> DataFrame:
    """Games of the same player's season whose end year is exactly one less; 0 otherwise.

    A left equi-join on (player, end year - 1): a gap of any length gives 0,
    unlike a plain ``lag`` over the rows present.
    """
    cur = player_stats.select("player_id", "season", season_end_year("season").alias("_y"))
    prev = player_stats.select(
        F.col("player_id").alias("_pid"), (season_end_year("season") + 1).alias("_y"), F.col("gp").alias("_gp")
    )
    joined = cur.join(prev, (cur.player_id == prev._pid) & (cur._y == prev._y), "left")
    return joined.select(
        "player_id", "season", F.coalesce(F.col("_gp"), F.lit(0)).cast("int").alias("gp_prev_season")
    )


def with_prior_season_games(player_stats: DataFrame) -> DataFrame:
    prev = prior_season_games(player_stats)
    return player_stats.drop("gp_prev_season").join(prev, ["player_id", "season"]).select(*STATS_COLUMNS)


def keyed_merge(stored: DataFrame, incoming: DataFrame, keys: list[str], updated: list[str]) -> DataFrame:
    """Upsert: incoming rows replace ``updated`` columns of matching keys; nothing is deleted.

    A full outer join with a presence flag, so an incoming null still replaces
    a stored value (``coalesce`` would keep the old one). Columns not listed in
    ``updated`` keep their stored value, or null for new keys. Applying the
    same incoming rows twice gives the same table.
    """
    inc = incoming.select(*keys, *[F.col(c).alias("_in_" + c) for c in updated]).withColumn("_hit", F.lit(True))
    merged = stored.join(inc, keys, "full_outer")
    out = []
    for c in stored.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in updated:
            out.append(F.when(F.col("_hit"), F.col("_in_" + c)).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return merged.select(*out)


def conform_stats_snapshot(snapshot: DataFrame) -> DataFrame:
    """Bring one stats snapshot to the current 25 columns; missing ones get defaults."""
    cols = []
    for c in STATS_COLUMNS:
        if c in snapshot.columns:
            cols.append(F.col(c))
        else:
            dtype, value = STATS_DEFAULTS[c]
            cols.append(F.lit(value).cast(dtype).alias(c))
    return snapshot.select(*cols)


def schema_backfill(snapshots: list[DataFrame]) -> DataFrame:
    """Union of stats snapshots of any age, in the current schema."""
    conformed = [conform_stats_snapshot(s) for s in snapshots]
    out = conformed[0]
    for s in conformed[1:]:
        out = out.unionByName(s)
    return out
