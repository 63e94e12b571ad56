"""The model registry: choosing each user's model, trusting it and describing it.

A registry row holds one trained preference model: its intercept and, per
feature, the mean and deviation used for scaling and the coefficient on the
scaled value. Per-user choices are aggregates (``max_by``), and per-model
work uses higher-order functions on the bounded ``weights`` array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickwise import constants as K

REGISTRY_ORDER = ["trained_at", "model_id"]


def newest_model(model_registry: DataFrame) -> DataFrame:
    """Each user's newest registry row: latest trained_at, ties by larger model_id."""
    cols = [c for c in model_registry.columns if c != "user_id"]
    best = model_registry.groupBy("user_id").agg(
        F.max_by(F.struct(*cols), F.struct(*REGISTRY_ORDER)).alias("_m")
    )
    return best.select("user_id", *[F.col("_m." + c).alias(c) for c in cols])


def latest_model(model_registry: DataFrame, n_features: int = len(K.DELTA_FEATURES)) -> DataFrame:
    """The newest model per user if it has the current feature count; no fallback to older ones."""
    newest = newest_model(model_registry)
    ok = newest.where(F.size("weights") == n_features)
    return ok.select(
        "user_id", "model_id", "trained_at", "swipe_count", "intercept",
        F.transform(
            "weights",
            lambda w: F.struct(
                w["feature"].alias("feature"), w["mean"].alias("mean"), w["std"].alias("std"), w["coef"].alias("coef")
            ),
        ).alias("weights"),
    )


def confidence_label(count: Column) -> Column:
    return (
        F.when(count < K.CONFIDENCE_MEDIUM_AT, F.lit("LOW"))
        .when(count < K.CONFIDENCE_HIGH_AT, F.lit("MEDIUM"))
        .otherwise(F.lit("HIGH"))
    )


def confidence_tier(model_registry: DataFrame, users: DataFrame) -> DataFrame:
    """Trust in each user's model from the usable-choice count at its last training."""
    newest = newest_model(model_registry).select("user_id", "swipe_count")
    all_users = users.select("user_id").unionByName(model_registry.select("user_id")).distinct()
    j = all_users.join(newest, "user_id", "left")
    count = F.coalesce(F.col("swipe_count"), F.lit(0)).cast("int")
    return j.select("user_id", count.alias("swipe_count"), confidence_label(count).alias("confidence"))


def ranked_weights(weights: Column) -> Column:
    """Weights ordered by |coef| descending, ties by their order in the array."""
    indexed = F.transform(
        weights,
        lambda w, i: F.struct(
            (-F.abs(w["coef"])).alias("_k"), i.alias("_i"), w["feature"].alias("feature"), w["coef"].alias("coef")
        ),
    )
    return F.array_sort(indexed)


def top_features(model_registry: DataFrame, k: int = 5) -> DataFrame:
    """Each model's ``k`` largest coefficients by magnitude, sign kept."""
    top = F.slice(ranked_weights(F.col("weights")), 1, k)
    rows = model_registry.select("model_id", F.posexplode(top).alias("_p", "_w"))
    return rows.select(
        "model_id", (F.col("_p") + 1).cast("int").alias("rank"), F.col("_w.feature").alias("feature"),
        F.col("_w.coef").alias("coef"),
    )


def top_feature_array(weights: Column, k: int = 5) -> Column:
    return F.transform(
        F.slice(ranked_weights(weights), 1, k),
        lambda w: F.struct(w["feature"].alias("feature"), w["coef"].alias("coef")),
    )


def feature_label(feature: Column) -> Column:
    """'delta_fg3m' -> 'FG3M', 'delta_team_win_pct' -> 'TEAM WIN PCT'."""
    return F.upper(F.translate(F.regexp_replace(feature, "^delta_", ""), "_", " "))


def preference_profile(latest: DataFrame, guard_share: DataFrame) -> DataFrame:
    """Strongest signals, overweighting, the strongest negative signal and guard lean per user."""
    ordered = ranked_weights(F.col("weights"))
    under = F.get(F.filter(ordered, lambda w: w["coef"] < K.UNDERWEIGHT_COEF), 0)
    base = latest.select(
        "user_id",
        "model_id",
        *[
            x
            for i in range(3)
            for x in (
                feature_label(F.get(ordered, i)["feature"]).alias(f"signal_{i + 1}"),
                F.get(ordered, i)["coef"].alias(f"coef_{i + 1}"),
            )
        ],
        feature_label(under["feature"]).alias("underweighted"),
        under["coef"].alias("under_coef"),
    )
    base = base.withColumn("overweighted", F.col("coef_1") > K.OVERWEIGHT_COEF)
    j = base.join(guard_share.select("user_id", F.col("guard_lean").alias("_gl")), "user_id", "left")
    j = j.withColumn("guard_lean", F.coalesce(F.col("_gl"), F.lit(False)))
    lead = F.when(
        F.col("overweighted"),
        F.format_string("You overweight %s (%+.2f) and %s (%+.2f)", "signal_1", "coef_1", "signal_2", "coef_2"),
    ).otherwise(F.format_string("Your top signals are %s (%+.2f) and %s (%+.2f)", "signal_1", "coef_1", "signal_2", "coef_2"))
    third = F.when(F.col("signal_3").isNotNull(), F.format_string("; then %s (%+.2f)", "signal_3", "coef_3")).otherwise(F.lit(""))
    neg = F.when(
        F.col("underweighted").isNotNull(),
        F.format_string("; you underweight %s (%+.2f)", "underweighted", "under_coef"),
    ).otherwise(F.lit(""))
    guard = F.when(F.col("guard_lean"), F.lit("; you lean to guards in early rounds")).otherwise(F.lit(""))
    summary = F.concat(lead, third, neg, guard, F.lit("."))
    return j.select(
        "user_id", "model_id", "signal_1", "coef_1", "signal_2", "coef_2", "signal_3", "coef_3",
        "overweighted", "underweighted", "under_coef", "guard_lean", summary.alias("summary"),
    )


def model_coefficients(models: DataFrame) -> DataFrame:
    """One row per (model, feature): position, mean, std, coef and the model's intercept."""
    rows = models.select("model_id", "intercept", F.posexplode("weights").alias("_p", "_w"))
    return rows.select(
        "model_id",
        F.col("_w.feature").alias("feature"),
        (F.col("_p") + 1).cast("int").alias("position"),
        F.col("_w.mean").alias("mean"),
        F.col("_w.std").alias("std"),
        F.col("_w.coef").alias("coef"),
        "intercept",
    )
