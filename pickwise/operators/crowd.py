"""How all users together rank the players, allowing for whom each was compared with.

Every player has a strength; the chance that one is chosen over another is the
logistic function of their difference. The strengths minimise half their
squared sum plus the log loss of all choices. Choices are first counted by
pair, so the fit works on at most one row per ordered pair of players however
many choices there are. Newton steps are solved by conjugate gradients: each
pass over the pairs sends out one number per player and brings back sums of
the same length, and no pairs leave the executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pickwise.session import work_area

STEPS = 100


def counted_pairs(logged: DataFrame, players: DataFrame) -> DataFrame:
    """(winner_id, loser_id, n): choices between two different players who are both in ``players``."""
    ids = players.select("player_id")
    rows = logged.where((F.col("winner_id") != 0) & (F.col("winner_id") != F.col("loser_id")))
    for side in ("winner_id", "loser_id"):
        rows = rows.join(ids.withColumnRenamed("player_id", side), side, "left_semi")
    return rows.groupBy("winner_id", "loser_id").agg(F.count(F.lit(1)).alias("n"))


def _sums(pairs: DataFrame, ids: np.ndarray, strengths: np.ndarray, direction: np.ndarray | None = None) -> np.ndarray:
    """Sums over all pairs: loss, gradient and curvature per player, or the Hessian's product with ``direction``."""
    k = len(ids)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(k if direction is not None else 2 * k + 1)
        for b in batches:
            w, lost, n = np.searchsorted(ids, b["winner_id"]), np.searchsorted(ids, b["loser_id"]), b["n"].to_numpy(float)
            gap = strengths[lost] - strengths[w]
            miss = 0.5 * (1 + np.tanh(gap / 2))
            curve = n * miss * (1 - miss)
            if direction is not None:
                push = curve * (direction[w] - direction[lost])
                total += np.bincount(w, push, k) - np.bincount(lost, push, k)
                continue
            total[0] += n @ np.logaddexp(0, gap)
            total[1 : k + 1] += np.bincount(lost, n * miss, k) - np.bincount(w, n * miss, k)
            total[k + 1 :] += np.bincount(w, curve, k) + np.bincount(lost, curve, k)
        yield pd.DataFrame({"total": [total]})

    return np.sum([r.total for r in pairs.mapInPandas(partial, "total array<double>").collect()], axis=0)


def _newton_step(pairs: DataFrame, ids: np.ndarray, s: np.ndarray, gradient: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    """Solves (Hessian) x = -gradient by conjugate gradients, the more exactly the smaller the gradient."""
    x, r = np.zeros(len(s)), -gradient
    z = r / curvature
    p, size = z, r @ z
    goal = size * min(0.01, size)
    for _ in range(len(s)):
        hp = p + _sums(pairs, ids, s, p)
        a = size / (p @ hp)
        x, r = x + a * p, r - a * hp
        z = r / curvature
        size, last = r @ z, size
        if size <= goal:
            break
        p = z + size / last * p
    return x


def fit_strengths(pairs: DataFrame) -> DataFrame:
    """(player_id, strength) of every player in ``pairs``. The players are a bounded dimension; the pairs stay distributed."""
    spark = pairs.sparkSession
    sides = pairs.select(F.explode(F.array("winner_id", "loser_id")).alias("player_id")).distinct()
    ids = np.sort(np.array([r.player_id for r in sides.collect()], dtype=np.int64))
    k, s = len(ids), np.zeros(len(ids))
    if k:
        value, step = np.inf, np.zeros(k)
        for _ in range(STEPS):
            sums = _sums(pairs, ids, s + step)
            found = sums[0] + 0.5 * (s + step) @ (s + step)
            if found > value * (1 + 1e-12):
                step = step / 2
                continue
            s, value = s + step, found
            gradient, curvature = sums[1 : k + 1] + s, sums[k + 1 :] + 1
            if np.abs(gradient).max() <= max(1e-9, 1e-14 * curvature.max()):
                break
            step = _newton_step(pairs, ids, s, gradient, curvature)
    return spark.createDataFrame([(int(i), float(v)) for i, v in zip(ids, s)], "player_id long, strength double")


def crowd_ranking(logged: DataFrame, players: DataFrame) -> DataFrame:
    """Every compared player's wins, losses and appeal, ranked by appeal and by score.

    ``players`` holds player_id, name and score, one row per player. Appeal is the
    chance of being chosen over a player of strength 0.
    """
    work_area(logged.sparkSession)
    pairs = counted_pairs(logged, players).checkpoint()
    sides = F.explode(F.array(F.struct(F.col("winner_id").alias("id"), F.lit(1).alias("won")), F.struct(F.col("loser_id").alias("id"), F.lit(0).alias("won"))))
    tally = pairs.select("n", sides.alias("s")).groupBy(F.col("s.id").alias("player_id")).agg(
        F.sum(F.col("n") * F.col("s.won")).alias("wins"), F.sum(F.col("n") * (1 - F.col("s.won"))).alias("losses")
    )
    rows = tally.join(fit_strengths(pairs), "player_id").join(players, "player_id")
    rows = rows.withColumn("appeal", 1 / (1 + F.exp(-F.col("strength"))))
    by_appeal = Window.orderBy(F.desc("appeal"), "player_id")
    by_score = Window.orderBy(F.desc_nulls_last("score"), "player_id")
    return rows.select(
        "player_id", "name", "wins", "losses", "appeal", F.row_number().over(by_appeal).cast("int").alias("crowd_rank"),
        "score", F.row_number().over(by_score).cast("int").alias("score_rank"),
    )
