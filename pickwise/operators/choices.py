"""The pairwise choice log: cleaning, enrichment, pairs and their features.

``choices`` is the largest table and is skewed (one user makes about a tenth
of all choices, star players appear far more often). Every step here is a
projection, a keyed de-duplication on ``choice_id`` (not skewed), a join with
the current season's player features (one row per player), or a combinable
aggregate, so a hot user never lands in one task as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickwise import constants as K
from pickwise.functions.columns import player_features

CHOICE_COLUMNS = ["choice_id", "user_id", "winner_id", "loser_id", "chosen_at", "received_at"]


def logged_choices(choices: DataFrame) -> DataFrame:
    """Choices that enter the log: both ids present, one row per choice_id (retries are copies)."""
    usable = choices.where(F.col("winner_id").isNotNull() & F.col("loser_id").isNotNull())
    return usable.select(*CHOICE_COLUMNS).dropDuplicates(["choice_id"])


def current_scores(fantasy_scores: DataFrame, season: str = K.CURRENT_SEASON) -> DataFrame:
    return fantasy_scores.where(F.col("season") == season).select("player_id", "fantasy_ppg")


def upset_enrich(logged: DataFrame, scores: DataFrame) -> DataFrame:
    """Both players' current scores (0.0 when absent) and the upset flag."""
    w = scores.select(F.col("player_id").alias("_wid"), F.col("fantasy_ppg").alias("_ws"))
    lo = scores.select(F.col("player_id").alias("_lid"), F.col("fantasy_ppg").alias("_ls"))
    j = logged.join(w, logged.winner_id == w._wid, "left").join(lo, F.col("loser_id") == lo._lid, "left")
    ws = F.coalesce(F.col("_ws"), F.lit(0.0))
    ls = F.coalesce(F.col("_ls"), F.lit(0.0))
    return j.select(
        *logged.columns,
        ws.alias("winner_score"),
        ls.alias("loser_score"),
        F.when(ws < ls, F.lit(1)).otherwise(F.lit(0)).alias("upset"),
    )


def seen_pairs(choices: DataFrame) -> DataFrame:
    """Distinct unordered pairs each user has compared (orphan ids kept)."""
    rows = choices.where((F.col("winner_id") != 0) & F.col("loser_id").isNotNull())
    return rows.select(
        "user_id",
        F.least("winner_id", "loser_id").alias("id_low"),
        F.greatest("winner_id", "loser_id").alias("id_high"),
    ).distinct()


def choice_summary(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("choices"), F.coalesce(F.sum("upset"), F.lit(0)).cast("long").alias("upsets")
    )


def approx_seen_pairs(choices: DataFrame, rsd: float = 0.02, exact_below: int = 1000) -> DataFrame:
    """Per user an estimate of distinct compared pairs (HyperLogLog++), exact for small users.

    The sketch merges map-side, so a hot user costs one sketch per task. Users
    whose estimate is near or below ``exact_below`` get an exact distinct
    count instead; only their rows are de-duplicated.
    """
    rows = choices.where((F.col("winner_id") != 0) & F.col("loser_id").isNotNull()).select(
        "user_id", F.struct(F.least("winner_id", "loser_id"), F.greatest("winner_id", "loser_id")).alias("pair")
    )
    est = rows.groupBy("user_id").agg(
        F.approx_count_distinct("pair", rsd).alias("_est"), F.count(F.lit(1)).alias("choices_used")
    )
    # Well above the cut-off, so every user truly under it is counted exactly.
    small = est.where(F.col("_est") < F.lit(int(exact_below * 1.5))).select("user_id")
    exact = (
        rows.join(small, "user_id", "left_semi")
        .distinct()
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("_exact"))
    )
    j = est.join(exact, "user_id", "left")
    return j.select(
        "user_id",
        F.coalesce(F.col("_exact"), F.col("_est")).cast("long").alias("distinct_pairs"),
        F.col("choices_used").cast("long"),
    )


def season_features(view: DataFrame, season: str = K.CURRENT_SEASON) -> DataFrame:
    """The 18 model features of every player with a view row in ``season``."""
    return view.where(F.col("season") == season).select("player_id", *player_features())


def pair_deltas(logged: DataFrame, features: DataFrame, keep: tuple[str, ...] = ("choice_id", "user_id")) -> DataFrame:
    """The columns ``keep`` and the winner-minus-loser feature differences of usable logged choices."""
    w = features.select(F.col("player_id").alias("_wid"), *[F.col(f).alias("w_" + f) for f in K.PLAYER_FEATURES])
    lo = features.select(F.col("player_id").alias("_lid"), *[F.col(f).alias("l_" + f) for f in K.PLAYER_FEATURES])
    rows = logged.where(F.col("winner_id") != 0)
    j = rows.join(w, rows.winner_id == w._wid).join(lo, F.col("loser_id") == lo._lid)
    deltas = [(F.col("w_" + f) - F.col("l_" + f)).alias(d) for f, d in zip(K.PLAYER_FEATURES, K.DELTA_FEATURES)]
    return j.select(*keep, *deltas)


def choice_pairs(deltas: DataFrame) -> DataFrame:
    """Each usable choice as two labelled rows: its deltas with label 1, negated with label 0."""
    side = F.explode(F.array(F.lit(1), F.lit(0))).alias("label")
    rows = deltas.select("user_id", "choice_id", side, *K.DELTA_FEATURES)
    return rows.select(
        "user_id",
        "choice_id",
        F.lit("choice").alias("source"),
        F.col("label").cast("int"),
        *[signed(F.col(d), F.col("label")).alias(d) for d in K.DELTA_FEATURES],
    )


def signed(delta, label):
    """The delta for label 1, its negation for label 0 (0 - x, so a zero stays +0.0)."""
    return F.when(label == 1, delta).otherwise(F.lit(0.0) - delta)
