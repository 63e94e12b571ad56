"""Jobs that learn, assess, register and describe users' preference models."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.functions.columns import round_half_up
from pickwise.operators import backtest
from pickwise.operators import choices as ch
from pickwise.operators import drafts, drift
from pickwise.operators import learning as L
from pickwise.operators import models as mo
from pickwise.operators.fits import CURVE_MODELS, FOLD_MODELS, FULL_SIZE, MAIN, fit_models, fit_prefixes
from pickwise.plans.common import output_dir, sub, tables, view, write_table

SPLIT_SEED = 42


# --- building the training rows ----------------------------------------------


def _draft_inputs(t, v):
    matches = drafts.name_lookup(t.draft_history, t.players)
    fallback = drafts.season_fallback(matches, t.draft_history, v)
    return matches, fallback


def _training(spark: SparkSession, tables_dir: str):
    t = tables(spark, tables_dir)
    v = view(t)
    deltas = ch.pair_deltas(ch.logged_choices(t.choices), ch.season_features(v))
    _, fallback = _draft_inputs(t, v)
    picks = drafts.pick_features(fallback, t.draft_history, v)
    ts = L.training_set(ch.choice_pairs(deltas), drafts.draft_pairs(picks))
    return t, deltas, ts


def name_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draft picks matched to player ids by case-insensitive exact name."""
    t = tables(spark, tables_dir)
    return drafts.name_lookup(t.draft_history, t.players)


def season_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stats season used for each matched draft pick."""
    t = tables(spark, tables_dir)
    _, fallback = _draft_inputs(t, view(t))
    return fallback


def draft_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earlier-over-later pick pairs of each draft with their repeat weights and deltas."""
    t = tables(spark, tables_dir)
    v = view(t)
    _, fallback = _draft_inputs(t, v)
    return drafts.draft_pairs(drafts.pick_features(fallback, t.draft_history, v))


def draft_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which draft picks paid off: each pick's score against all picks of the same round."""
    t = tables(spark, tables_dir)
    return drafts.draft_review(t.draft_history, drafts.name_lookup(t.draft_history, t.players), t.fantasy_scores)


def early_guard_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user the share of early-round picks that are guards."""
    return drafts.early_guard_share(tables(spark, tables_dir).draft_history)


def training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user the weighted labelled rows of choices and drafts, flagged trainable."""
    _, _, ts = _training(spark, tables_dir)
    return ts


# --- preparing and fitting -----------------------------------------------------


def preference_pairs(t, history=None, keep: tuple[str, ...] = ()) -> DataFrame:
    """All pairs that users' models learn from, each once: usable choices and draft picks.

    ``history`` are logged choices to use in place of the landed ones. ``keep``
    names columns of theirs to carry along; draft pairs have 0 there.
    """
    v = view(t)
    logged = ch.logged_choices(t.choices) if history is None else history
    deltas = ch.pair_deltas(logged, ch.season_features(v), ("choice_id", "user_id", *keep))
    _, fallback = _draft_inputs(t, v)
    picks = drafts.draft_pairs(drafts.pick_features(fallback, t.draft_history, v))
    return L.preference_pairs(deltas, picks.withColumns({c: F.lit(0).cast("long") for c in keep}), keep)


def standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trainable user the weighted mean and population deviation of each feature."""
    _, _, ts = _training(spark, tables_dir)
    rows = ts.where(F.col("trainable"))
    return L.moments_long(L.feature_moments(rows))


def stratified_split(spark: SparkSession, tables_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Seeded 80/20 split of each trainable user's pairs; both rows of a pair share a side."""
    _, _, ts = _training(spark, tables_dir)
    rows = ts.where(F.col("trainable"))
    split = L.with_split(rows, L.pair_order(rows, seed))
    return split.select(*L.PAIR_KEY, "label", "side")


def preference_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trainable user the fitted coefficients, intercept and train/test accuracy."""
    fits = fit_models(preference_pairs(tables(spark, tables_dir)), ["user_id"], [MAIN], SPLIT_SEED)
    coefs = fits.select("*", F.posexplode("coefs").alias("place", "coef"))
    return coefs.select(
        "user_id",
        F.get(F.array(*[F.lit(f) for f in L.FEATURES]), F.col("place")).alias("feature"),
        (F.col("place") + 1).cast("int").alias("position"),
        "coef",
        F.lit(0.0).alias("intercept"),
        round_half_up(F.col("train_accuracy"), 4).alias("train_accuracy"),
        round_half_up(F.col("held_accuracy"), 4).alias("test_accuracy"),
    )


def cross_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trainable user the mean accuracy over five folds of pairs.

    A user with fewer than five pairs has folds without held-out rows; the mean
    runs over the folds that have them. With a single pair no fold can be both
    trained and tested, so the accuracy is null.
    """
    fits = fit_models(preference_pairs(tables(spark, tables_dir)), ["user_id"], FOLD_MODELS, SPLIT_SEED, described=[])
    return fits.groupBy("user_id").agg(F.lit(len(FOLD_MODELS)).alias("folds"), F.avg("held_accuracy").alias("cv_accuracy"))


def _learning_curve(fits: DataFrame) -> DataFrame:
    """One row per user and size. Accuracies that no fold can give, as with a single pair, are null."""
    return fits.where(F.col("fold") >= 0).groupBy("user_id", "size").agg(
        (F.col("size") / F.lit(float(FULL_SIZE))).alias("fraction"),
        F.avg("train_rows").alias("train_size"),
        F.avg("train_accuracy").alias("train_mean"),
        F.stddev_pop("train_accuracy").alias("train_std"),
        F.avg("held_accuracy").alias("valid_mean"),
        F.stddev_pop("held_accuracy").alias("valid_std"),
    ).drop("size")


def learning_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trainable user train and validation accuracy at ten training sizes over five folds."""
    return _learning_curve(fit_models(preference_pairs(tables(spark, tables_dir)), ["user_id"], CURVE_MODELS, SPLIT_SEED, described=[]))


def preference_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each user valued in each draft season, and how that differs from the season before.

    All of a user's differences are scaled alike, so the coefficients of two
    seasons compare. Seasons with too few picks are skipped.
    """
    t = tables(spark, tables_dir)
    v = view(t)
    _, fallback = _draft_inputs(t, v)
    picks = drafts.draft_pairs(drafts.pick_features(fallback, t.draft_history, v), ("draft_season",))
    return drift.preference_drift(picks.withColumnRenamed("draft_season", "season"), SPLIT_SEED)


def model_weights(fits: DataFrame) -> DataFrame:
    """Adds the registry's form of each fit: intercept and array<struct<feature, mean, std, coef>>."""
    names = F.array(*[F.lit(f) for f in L.FEATURES])
    scaled = F.zip_with(names, "stds", lambda f, s: F.struct(f.alias("feature"), F.lit(0.0).alias("mean"), s.alias("std")))
    weights = F.zip_with(scaled, "coefs", lambda w, c: F.struct(w["feature"].alias("feature"), w["mean"].alias("mean"), w["std"].alias("std"), c.alias("coef")))
    return fits.withColumns({"intercept": F.lit(0.0), "weights": weights})


def register_models(spark: SparkSession, fits: DataFrame, out_dir: str, batch: int | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Writes coefficient rows, then one registry row per model with its top five features.

    Coefficients are written first: a registry row never points to a model
    whose coefficients are missing. The models of a stream's ``batch`` have a
    folder of their own, so a batch that runs again replaces them. Returns the
    coefficient rows.
    """
    folder = "" if batch is None else f"batch={batch}"
    mode = "append" if batch is None else "overwrite"
    coefs = mo.model_coefficients(fits)
    write_table(coefs, os.path.join(out_dir, "model_coefficients", folder), mode=mode)
    registry = fits.select(
        "model_id",
        "user_id",
        "trained_at",
        "swipe_count",
        round_half_up(F.col("train_accuracy"), 4).alias("train_accuracy"),
        round_half_up(F.col("test_accuracy"), 4).alias("test_accuracy"),
        "intercept",
        "weights",
        mo.top_feature_array(F.col("weights")).alias("top_features"),
        "model_path",
        *keep,
    )
    write_table(registry, os.path.join(out_dir, "model_registry", folder), mode=mode)
    return spark.read.schema(coefs.schema).parquet(os.path.join(out_dir, "model_coefficients", folder)).join(
        fits.select("model_id"), "model_id", "left_semi"
    )


def _registrable(fits: DataFrame, model_id: Column, trained_at: Column, out_dir: str) -> DataFrame:
    columns = {
        "model_id": F.abs(model_id),
        "trained_at": trained_at.cast("timestamp"),
        "swipe_count": F.col("choices").cast("int"),
        "test_accuracy": F.col("held_accuracy"),
        "model_path": F.lit(sub(out_dir, "model_coefficients")),
    }
    return model_weights(fits.where((F.col("fold") == MAIN[0]) & F.col("coefs").isNotNull())).withColumns(columns)


def train_preference_model(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, trained_at: dt.datetime | None = None
) -> DataFrame:
    """Per trainable user: fit, assess, register (coefficients, registry row) and write the learning curve."""
    out = output_dir(spark, "train_preference_model", out_dir)
    when = trained_at or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    fits = fit_models(preference_pairs(tables(spark, tables_dir)), ["user_id"], [MAIN, *CURVE_MODELS], SPLIT_SEED, described=[MAIN]).checkpoint()
    main = _registrable(fits, F.xxhash64("user_id", F.lit(when.isoformat())), F.lit(when), out)
    register_models(spark, main, out)
    write_table(_learning_curve(fits), sub(out, "learning_curve"))
    return spark.read.parquet(sub(out, "model_registry")).join(main.select("model_id"), "model_id", "left_semi").select(
        "user_id", "trained_at", "swipe_count", "train_accuracy", "test_accuracy", "top_features"
    )


def train_as_of(spark: SparkSession, tables_dir: str, history: DataFrame, wanted: DataFrame, out_dir: str, batch: int, assess: bool) -> None:
    """Trains users' models on their first ``upto`` logged choices and their drafts, and registers them.

    ``wanted`` has user_id and upto, ``history`` the logged choices with their
    number ``nth``. With ``assess`` the registry also gets the accuracy over five folds.
    """
    wanted = wanted.select("user_id", F.col("upto").cast("long")).checkpoint()
    if wanted.isEmpty():
        return
    users = wanted.select("user_id").distinct()
    pairs = preference_pairs(tables(spark, tables_dir), history.join(users, "user_id", "left_semi"), ("nth",))
    fits = fit_prefixes(pairs, wanted, [MAIN, *(FOLD_MODELS if assess else [])], SPLIT_SEED).checkpoint()
    main = _registrable(fits, F.xxhash64("user_id", "upto"), F.current_timestamp(), out_dir)
    folds = fits.where(F.col("fold") >= 0).groupBy("user_id", "upto").agg(round_half_up(F.avg("held_accuracy"), 4).alias("cv_accuracy"))
    main = main.join(folds, ["user_id", "upto"], "left").withColumn("milestone", F.col("upto").cast("int")).checkpoint()
    register_models(spark, main, out_dir, batch, ("milestone", "cv_accuracy"))


# --- reading the registry ------------------------------------------------------


def latest_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's newest model when it has the current 18 features."""
    return mo.latest_model(tables(spark, tables_dir).model_registry)


def confidence_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user the trust tier of the preference model."""
    t = tables(spark, tables_dir)
    return mo.confidence_tier(t.model_registry, t.choices.select("user_id"))


def model_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each registered model tested on its user's later choices, beside picking the higher score."""
    t = tables(spark, tables_dir)
    different = ch.logged_choices(t.choices).where("winner_id != loser_id")
    scored = ch.upset_enrich(different, ch.current_scores(t.fantasy_scores))
    keep = ("user_id", "winner_id", "loser_id", "received_at", "winner_score", "loser_score")
    deltas = ch.pair_deltas(scored, ch.season_features(view(t)), keep)
    return backtest.model_backtest(deltas, backtest.model_periods(t.model_registry, t.choices), t.model_registry)


def top_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each model's five largest coefficients by magnitude."""
    return mo.top_features(tables(spark, tables_dir).model_registry)


def preference_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A description of each user's latest model and draft lean."""
    t = tables(spark, tables_dir)
    return mo.preference_profile(mo.latest_model(t.model_registry), drafts.early_guard_share(t.draft_history))
