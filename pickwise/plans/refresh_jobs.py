"""The whole chain in one run: landed documents, models and rankings, each step on what the one before wrote."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from pickwise.plans import feed_jobs, model_jobs, ranking_jobs
from pickwise.plans.common import output_dir, sub, tables

log = logging.getLogger(__name__)


def refresh_rankings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Loads landed documents, trains models on the refreshed store and ranks every user with it.

    Writes players, player_stats, fantasy_scores, the new models and the
    rankings. Users without enough rows to train keep their latest model, as do
    all if training fails.
    """
    out = output_dir(spark, "refresh_rankings", out_dir)
    given = tables(spark, tables_dir)
    store = given.replacing(
        player_stats=feed_jobs.ingest_seasons(spark, given, out),
        fantasy_scores=spark.read.schema(given.fantasy_scores.schema).parquet(sub(out, "fantasy_scores")),
        players=spark.read.schema(given.players.schema).parquet(sub(out, "players")),
    )
    registry = given.model_registry
    try:
        model_jobs.train_preference_model(spark, store, out)
        trained = spark.read.parquet(sub(out, "model_registry"))
        others = registry.join(trained.select("user_id"), "user_id", "left_anti")
        registry = others.unionByName(trained, allowMissingColumns=True)
    except Exception:
        log.exception("training failed; users are ranked with the models they had")
    return ranking_jobs.user_rankings(spark, store.replacing(model_registry=registry), out_dir=out)
