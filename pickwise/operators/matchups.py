"""Which pair of players to show a user next.

The pool is the current season's top 100 (at least 15 games), a bounded
table. Its candidate pairs (a rank band, or every pair) are built once as an
array and broadcast as one row; pairs the user already compared are taken out
of the array inside the user's row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickwise import constants as K
from pickwise.functions.columns import player_features
from pickwise.functions.frames import attach_row
from pickwise.operators.ranking import _std, feature_map, offset
from pickwise.operators.store import ranked

PAIR_COLUMNS = ["user_id", "player_a_id", "player_b_id", "rank_a", "rank_b"]


def matchup_pool(view: DataFrame, size: int = K.MATCHUP_POOL) -> DataFrame:
    eligible = view.where((F.col("season") == K.CURRENT_SEASON) & (F.col("gp") >= K.MATCHUP_MIN_GAMES))
    pool = ranked(eligible, [], [F.desc_nulls_last("fantasy_ppg"), F.asc("player_id")], size, "pool_rank")
    return pool.select("player_id", F.col("pool_rank").cast("int").alias("pool_rank"))


def pool_pairs(pool: DataFrame, band: bool) -> DataFrame:
    """Ordered pool pairs: the rank band (b - a in -20..19, a != b) or all pairs with rank a < b."""
    a = pool.select(F.col("player_id").alias("player_a_id"), F.col("pool_rank").alias("rank_a"))
    b = pool.select(F.col("player_id").alias("player_b_id"), F.col("pool_rank").alias("rank_b"))
    lo, hi = K.MATCHUP_BAND
    off = F.col("rank_b") - F.col("rank_a")
    cond = (off >= lo) & (off <= hi) & (F.col("rank_a") != F.col("rank_b")) if band else F.col("rank_a") < F.col("rank_b")
    # Both sides are the bounded pool (at most 100 rows).
    return a.join(F.broadcast(b), cond)


def _pair_array(pairs: DataFrame) -> DataFrame:
    """One row with all pairs as an array, by rank."""
    return pairs.agg(F.sort_array(F.collect_list(F.struct("rank_a", "rank_b", "player_a_id", "player_b_id"))).alias("pairs"))


def _open_places(users: DataFrame, pool: DataFrame, seen: DataFrame) -> DataFrame:
    """Each row of ``users`` with the row of ``pool`` and ``left``: the places in its array of pairs that the user has not compared yet, in order.

    Only the places of a user's seen pairs in the pool's array are gathered
    (at most one for each pool pair), so no candidate rows are made or moved.
    Users are dealt to a fixed number of tasks: their few bytes may become
    thousands of rows each.
    """
    n = int(users.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    places = pool.select(F.posexplode("pairs").alias("place", "p")).select(
        "place",
        F.least("p.player_a_id", "p.player_b_id").alias("id_low"),
        F.greatest("p.player_a_id", "p.player_b_id").alias("id_high"),
    )
    known = seen.join(F.broadcast(places), ["id_low", "id_high"]).groupBy("user_id").agg(F.collect_set("place").alias("known"))
    dealt = users.join(known, "user_id", "left").repartition(n, F.xxhash64("user_id"))
    rows = attach_row(dealt, pool.withColumn("every", F.transform("pairs", lambda p, place: place)))
    left = F.array_except("every", F.coalesce("known", F.array().cast("array<int>")))
    return rows.select(*users.columns, *pool.columns, left.alias("left"))


def open_pairs(users: DataFrame, pairs: DataFrame, seen: DataFrame) -> DataFrame:
    """(user_id, open): the pool pairs that each user has not compared yet, as one array."""
    left = _open_places(users, _pair_array(pairs), seen)
    return left.select("user_id", F.transform("left", lambda place: F.get("pairs", place)).alias("open"))


def _pair_rows(open_: DataFrame) -> DataFrame:
    return open_.select("user_id", F.explode("open").alias("p")).select("user_id", "p.*").select(*PAIR_COLUMNS)


def matchup_candidates(users: DataFrame, pool: DataFrame, seen: DataFrame) -> DataFrame:
    return _pair_rows(open_pairs(users, pool_pairs(pool, band=True), seen))


def _fallback(close: DataFrame, pool: DataFrame, seen: DataFrame) -> DataFrame:
    """Every unseen pool pair of the users who have no close pair left."""
    return open_pairs(close.where(F.size("open") == 0).select("user_id"), pool_pairs(pool, band=False), seen)


def matchup_fallback(users: DataFrame, pool: DataFrame, seen: DataFrame) -> DataFrame:
    return _pair_rows(_fallback(open_pairs(users, pool_pairs(pool, band=True), seen), pool, seen))


def next_matchup(users: DataFrame, pool: DataFrame, seen: DataFrame, seed: int = 7) -> DataFrame:
    """One uniformly chosen open pair per user: a close one, or any other if no close one is left.

    The pool's array has the close pairs first and all pairs behind them, so a
    user's open places begin with the close ones. A seeded hash of the user says
    which place is taken; the same seed gives the same pair on rerun.
    """
    close = _pair_array(pool_pairs(pool, band=True)).select(F.col("pairs").alias("close"))
    both = attach_row(_pair_array(pool_pairs(pool, band=False)), close)
    both = both.select(F.concat("close", "pairs").alias("pairs"), F.size("close").alias("n_close"))
    rows = _open_places(users, both, seen)
    n = F.array_size(F.filter("left", lambda place: place < F.col("n_close")))
    drawn = F.pmod(F.xxhash64(F.lit(seed), "user_id"), F.when(n > 0, n).otherwise(F.size("left")))
    picked = rows.where(F.size("left") > 0).select("user_id", F.get("pairs", F.get("left", drawn.cast("int"))).alias("p"))
    return picked.select("user_id", "p.player_a_id", "p.player_b_id")


def predict_pairs(users: DataFrame, pool: DataFrame, seen: DataFrame, features: DataFrame, models: DataFrame) -> DataFrame:
    """The user's latest model applied to each of the user's open close pairs: P(A preferred) and the pick.

    The logit of a pair is c + u(A) - u(B), so each player's utility u is worked
    out once for each user. Models meet users before any pair exists.
    """
    pairs = _pair_array(pool_pairs(pool, band=True))
    players = pool.join(features, "player_id").select(F.struct("pool_rank", feature_map().alias("x")).alias("p"))
    by_rank = F.array_sort(F.collect_list("p"), lambda a, b: a["pool_rank"] - b["pool_rank"])
    fitted = users.join(models.select("user_id", "intercept", "weights"), "user_id")
    rows = attach_row(_open_places(fitted, pairs, seen), players.agg(by_rank.alias("players")))

    def utility(player):
        return F.aggregate("weights", F.lit(0.0), lambda acc, w: acc + w["coef"] * F.try_element_at(player["x"], w["feature"]) / _std(w))

    rated = rows.select("user_id", "left", offset(F.col("intercept"), F.col("weights")).alias("c"), F.transform("players", utility).alias("u"))
    placed = rated.select("user_id", "c", "u", F.explode("left").alias("place")).join(F.broadcast(pairs.select(F.posexplode("pairs").alias("place", "p")).select("place", "p.*")), "place")
    logit = F.col("c") + (F.get("u", F.col("rank_a") - 1) - F.get("u", F.col("rank_b") - 1))
    scored = placed.select("user_id", "player_a_id", "player_b_id", logit.alias("logit"))
    return scored.select(
        "user_id",
        "player_a_id",
        "player_b_id",
        (F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("logit")))).alias("prob_a"),
        F.when(F.col("logit") > 0, F.lit("A")).otherwise(F.lit("B")).alias("pick"),
    )


def current_features(view: DataFrame) -> DataFrame:
    return view.where(F.col("season") == K.CURRENT_SEASON).select("player_id", *player_features())
