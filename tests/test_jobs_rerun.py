"""Reruns change nothing, and size-checked joins pick their strategy from the counted size."""

import os
import tempfile

from pickwise.functions.frames import join_small
from pickwise.plans import feed_jobs


def test_ingest_rerun_gives_the_same_store(spark, sf0001):
    first = tempfile.mkdtemp(prefix="ingest-")
    second = tempfile.mkdtemp(prefix="ingest-")
    a = feed_jobs.ingest_seasons(spark, sf0001, out_dir=first)
    b = feed_jobs.ingest_seasons(spark, sf0001, out_dir=second)
    assert sorted(a.collect()) == sorted(b.collect())
    for table in ("fantasy_scores", "players", "report"):
        x = spark.read.parquet(os.path.join(first, table))
        y = spark.read.parquet(os.path.join(second, table)).select(*x.columns)
        assert sorted(x.collect()) == sorted(y.collect())


def test_ingest_keeps_untouched_rows(spark, sf0001):
    from pickwise.sources.tables import read_table

    out = feed_jobs.ingest_seasons(spark, sf0001, out_dir=tempfile.mkdtemp(prefix="ingest-"))
    stored = read_table(spark, sf0001, "player_stats").select("player_id", "season")
    assert stored.join(out, ["player_id", "season"], "left_anti").count() == 0


def test_join_small_strategies(spark):
    big = spark.range(0, 20000).withColumnRenamed("id", "k")
    small = spark.range(0, 50).withColumnRenamed("id", "k")
    broadcast_plan = join_small(big, small, "k")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in broadcast_plan
    merge_plan = join_small(big, small, "k", max_bytes=10)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in merge_plan and "BroadcastHashJoin" not in merge_plan
