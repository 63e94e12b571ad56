"""How the taste that a user's drafts show changes from season to season."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pickwise.operators import learning as L
from pickwise.operators.fits import WHOLE, fit_models


def preference_drift(draft_pair_rows: DataFrame, seed: int) -> DataFrame:
    """One row per user, season and feature: its coefficient and the change since the user's season before.

    ``draft_pair_rows`` has each draft pair with its season. Differences are
    divided by their deviation over all of the user's seasons. Each season's model
    learns from all of its pairs, whatever the league. The season before is the
    latest earlier one with a model; the first has a null change.
    """
    pairs = draft_pair_rows.select(
        "user_id", "season", F.lit("draft").alias("source"), F.col("pick_a").alias("pair_ref"), F.col("pick_b").cast("long"),
        F.col("reps").cast("double").alias("weight"), *L.FEATURES,
    )
    squares = [F.sum(F.col("weight") * F.col(f) * F.col(f)) for f in L.FEATURES]
    stds = pairs.groupBy("user_id").agg(*[F.sqrt(q / F.sum("weight")).alias(f"_std_{f}") for q, f in zip(squares, L.FEATURES)])
    scaled = {f: F.col(f) / F.when(F.col(f"_std_{f}") == 0, 1.0).otherwise(F.col(f"_std_{f}")) for f in L.FEATURES}
    pairs = L.with_user_values(pairs, stds).withColumns(scaled).drop(*[f"_std_{f}" for f in L.FEATURES])
    fits = fit_models(pairs, ["user_id", "season"], [WHOLE], seed, standardize=False)
    before = F.lag("coefs").over(Window.partitionBy("user_id").orderBy("season"))  # a row per season
    rows = fits.withColumn("before", before).select("user_id", "season", "before", F.posexplode("coefs").alias("place", "coef"))
    return rows.select(
        "user_id",
        "season",
        F.get(F.array(*[F.lit(f) for f in L.FEATURES]), F.col("place")).alias("feature"),
        (F.col("place") + 1).cast("int").alias("position"),
        "coef",
        (F.col("coef") - F.get(F.col("before"), F.col("place"))).alias("change"),
    )
