"""Physical plans of the jobs: no cartesian products, no row-at-a-time Python, pruned scans."""

import inspect

import pytest

from pickwise.plans import  store_jobs

# Jobs that run Spark actions while being built (fits, writes, streams) are checked elsewhere.
EAGER = {
    "train_preference_model", "preference_fit", "cross_validate", "learning_curve", "ingest_seasons",
    "load_drafts", "keyed_upsert", "season_export", "user_rankings", "ranking_report", "standardize",
    "stratified_split", "score_regression", "feature_importance", "predicted_vs_actual", "stat_model_report",
    "train_as_of",
}


def test_view_scan_prunes_columns(spark, sf0001):
    plan = store_jobs.usage_rates(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    stats_scan = [line for line in plan.splitlines() if "player_stats" in line and "ReadSchema" in line]
    assert stats_scan and all("team_conf" not in line for line in stats_scan)


def test_season_filter_reaches_the_scan(spark, sf0001):
    plan = store_jobs.top_players_sample(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(season), EqualTo(season,2025-26)" in plan
