"""Personal leaderboards: statistical pool, round-robin expected wins and the blend.

The pool of a season is cut to at most 60 players before anything quadratic
happens, so it is a proven-small table: it is gathered into one array per
season and joined (broadcast, one row per season) to the users' models.
Expected wins of every pool player are then computed inside each user's row
with higher-order functions. That needs no shuffle and emits no pair rows,
whatever the number of users.

The model is linear in feature differences, so the logit of a pair splits
into per-player utilities: logit(i, j) = c + u(i) - u(j) with
u = sum(coef * x / std) and c = intercept - sum(coef * mean / std).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickwise import constants as K
from pickwise.functions.columns import movement_label, player_features, round_half_up, sigmoid

def feature_map() -> Column:
    """The 18 player features of a row as a map keyed by their delta names."""
    keys = F.array(*[F.lit(d) for d in K.DELTA_FEATURES])
    return F.map_from_arrays(keys, F.array(*[F.col(f) for f in K.PLAYER_FEATURES]))


def _std(w: Column) -> Column:
    return F.when(w["std"].isNull() | (w["std"] == 0), F.lit(1.0)).otherwise(w["std"])


def aligned_weights(weights: Column) -> Column:
    """The model's weights reordered to the fixed feature order (one lookup per feature, once per model)."""
    names = F.array(*[F.lit(d) for d in K.DELTA_FEATURES])
    return F.transform(names, lambda f: F.get(F.filter(weights, lambda w: w["feature"] == f), 0))


def utility(aligned: Column, x: Column) -> Column:
    """u = sum(coef * x / std) with ``x`` the player's features in the fixed order."""
    return F.aggregate(
        F.zip_with(x, aligned, lambda v, w: w["coef"] * v / _std(w)), F.lit(0.0), lambda acc, t: acc + t
    )


def offset(intercept: Column, weights: Column) -> Column:
    """c = intercept - sum(coef * mean / std)."""
    return intercept - F.aggregate(weights, F.lit(0.0), lambda acc, w: acc + w["coef"] * w["mean"] / _std(w))


def pool_arrays(pool: DataFrame, view: DataFrame) -> DataFrame:
    """One row per season: its pool players with rank, name, score and features, by rank."""
    feats = view.select("player_id", "season", *player_features())
    x = F.array(*[F.col(f) for f in K.PLAYER_FEATURES])
    rows = pool.select("season", "player_id", "stat_rank", "name", "score").join(feats, ["player_id", "season"]).select(
        "season",
        F.struct(
            F.col("stat_rank").alias("stat_rank"),
            "player_id",
            "name",
            F.col("score").alias("score"),
            x.alias("x"),
        ).alias("p"),
    )
    by_rank = F.array_sort(
        F.collect_list("p"), lambda a, b: (a["stat_rank"] - b["stat_rank"]).cast("int")
    )
    return rows.groupBy("season").agg(by_rank.alias("pool"))


def with_expected_wins(df: DataFrame, out: str = "t") -> DataFrame:
    """Adds ``out``: per pool player the expected round-robin wins, aligned with ``pool``; null without a model.

    Aligned weights, utilities and the offset are columns that are read more than
    once, so Spark computes them once for each model, not for each player or pair.
    """
    staged = df.withColumn("_c", offset(F.col("intercept"), F.col("weights"))).withColumn(
        "_wa", F.when(F.col("weights").isNotNull(), aligned_weights(F.col("weights")))
    )
    players = F.transform("pool", lambda p: F.struct(p["stat_rank"].alias("r"), utility(F.col("_wa"), p["x"]).alias("u")))
    staged = staged.withColumn("_ur", F.when(F.col("_wa").isNotNull(), players))
    c = F.col("_c")

    def wins(p):
        return F.aggregate(
            F.col("_ur"),
            F.lit(0.0),
            lambda acc, q: acc
            + F.when(q["r"] > p["r"], sigmoid(c + p["u"] - q["u"]))
            .when(q["r"] < p["r"], F.lit(1.0) - sigmoid(c + q["u"] - p["u"]))
            .otherwise(F.lit(0.0)),
        )

    return staged.withColumn(out, F.transform(F.col("_ur"), wins)).drop("_c", "_wa", "_ur")


def round_robin(pools: DataFrame, models: DataFrame) -> DataFrame:
    """Per user and pool player: expected wins when every pool pair is scored once."""
    j = with_expected_wins(models.join(F.broadcast(pools), "season"))
    rows = j.select("user_id", "season", F.posexplode("pool").alias("_i", "p"), "t")
    return rows.select(
        "user_id",
        "season",
        F.col("p.player_id").alias("player_id"),
        F.col("p.stat_rank").cast("int").alias("stat_rank"),
        F.get(F.col("t"), F.col("_i")).alias("expected_wins"),
    )


def blended_ranking(pools: DataFrame, models: DataFrame, users: DataFrame, cut: int) -> DataFrame:
    """Per user the pool re-ranked by 0.65 stat rank score + 0.35 normalised expected wins.

    ``models`` holds users with a compatible model (with ``confidence``);
    ``users`` lists every user to rank. Users without a model keep stat order
    with confidence 'NO MODEL'. Returns ranks up to ``cut``.
    """
    j = users.select("user_id", "season").join(models, ["user_id", "season"], "left").join(
        F.broadcast(pools), "season"
    )
    return blend(j, ["user_id", "season"], cut)


def blended_pools(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``keys``, ``confidence`` and ``ranked``: each row's own ``pool`` in blended order, with the model (if any) in the same row."""
    j = with_expected_wins(rows)
    j = j.select(
        *keys, "pool", F.when(F.col("weights").isNotNull(), F.col("t")).alias("t"),
        F.coalesce(F.col("confidence"), F.lit("NO MODEL")).alias("confidence"),
    )
    n = F.size("pool").cast("double")
    t_max = F.array_max("t")
    j = j.withColumn("_most", F.when((t_max.isNull()) | (t_max == 0), F.lit(1.0)).otherwise(t_max))

    def blended(p: Column, i: Column) -> Column:
        by_rank, by_wins = F.lit(1.0) - (p["stat_rank"] - 1) / n, F.get(F.col("t"), i) / F.col("_most")
        return round_half_up(F.lit(K.BLEND_STAT_WEIGHT) * by_rank + F.lit(K.BLEND_WINS_WEIGHT) * by_wins, 9)

    scored = F.transform(
        F.col("pool"),
        lambda p, i: F.struct(
            (-blended(p, i)).alias("_order"),
            p["stat_rank"].alias("stat_rank"),
            p["player_id"].alias("player_id"),
            p["name"].alias("name"),
            p["score"].alias("score"),
            F.get(F.col("t"), i).alias("expected_wins"),
            blended(p, i).alias("blend"),
        ),
    )
    final = F.when(F.col("t").isNotNull(), F.array_sort(scored)).otherwise(scored)
    return j.select(*keys, "confidence", final.alias("ranked"))


def blend(rows: DataFrame, keys: list[str], cut: int) -> DataFrame:
    """The blended ranking of each row's own ``pool`` up to rank ``cut``, one row per player."""
    rows = blended_pools(rows, keys).select(*keys, "confidence", F.posexplode(F.slice("ranked", 1, cut)).alias("_i", "r"))
    out = rows.select(
        *keys,
        (F.col("_i") + 1).cast("int").alias("final_rank"),
        F.col("r.player_id").alias("player_id"),
        F.col("r.name").alias("name"),
        F.col("r.stat_rank").cast("int").alias("stat_rank"),
        F.col("r.score").alias("score"),
        F.col("r.expected_wins").alias("expected_wins"),
        F.when(F.col("confidence") != "NO MODEL", F.col("r.blend")).alias("blend"),
        "confidence",
    )
    return with_movement(out)


def with_movement(ranking: DataFrame) -> DataFrame:
    """Adds diff = stat_rank - final_rank, its signed label and the big-mover flag."""
    sr = F.col("stat_rank")
    diff = F.when(sr.isNull() | (sr == 0), F.lit(0)).otherwise(sr - F.col("final_rank")).cast("int")
    return (
        ranking.withColumn("diff", diff)
        .withColumn("movement", movement_label(F.col("diff")))
        .withColumn("big_mover", F.abs(F.col("diff")) >= K.BIG_MOVE)
    )


def name_match(candidates: DataFrame, queries: list[str]) -> DataFrame:
    """Rows whose name matches any query by containment, initials or de-hyphenated name.

    ``matched_query`` is the first matching query in list order. The query list
    is a small parameter, so it travels as a literal array inside each row.
    """
    qs = F.array(
        *[
            F.struct(F.lit(q).alias("raw"), F.lower(F.lit(q.strip())).alias("q"))
            for q in queries
        ]
    ) if queries else F.array().cast("array<struct<raw:string,q:string>>")
    n = F.lower(F.coalesce(F.col("name"), F.lit("")))
    words = F.filter(F.split(F.regexp_replace(n, "-", " "), r"\s+"), lambda w: w != "")
    initials = F.array_join(F.transform(words, lambda w: F.substring(w, 1, 1)), "")
    compact = F.regexp_replace(n, "-", "")
    hits = F.filter(
        qs,
        lambda x: x["q"].contains(n)
        | n.contains(x["q"])
        | (x["q"] == initials)
        | ((F.length(x["q"]) >= 4) & compact.contains(x["q"])),
    )
    return candidates.withColumn("matched_query", F.get(hits, 0)["raw"]).where(F.col("matched_query").isNotNull())
