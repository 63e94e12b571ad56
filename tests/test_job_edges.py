"""Jobs at their edges: absent seasons, appended drafts, other storage paths, retraining at milestones."""

from pyspark.sql import functions as F

from pickwise.plans import feed_jobs, ranking_jobs, store_jobs
from pickwise.sources.tables import read_table

ABSENT = "2030-31"


def test_absent_season_gives_no_rows(spark, sf0001):
    assert ranking_jobs.user_rankings(spark, sf0001, season=ABSENT).count() == 0
    assert ranking_jobs.ranking_report(spark, sf0001, season=ABSENT).count() == 0
    assert store_jobs.season_export(spark, sf0001, seasons=[ABSENT]).count() == 0


def test_appended_drafts_keep_the_stored_history(spark, sf0001):
    stored = read_table(spark, sf0001, "draft_history")
    new = feed_jobs.load_drafts(spark, sf0001)
    both = feed_jobs.load_drafts(spark, sf0001, mode="append")
    assert set(stored.columns) | set(new.columns) == set(both.columns)
    assert both.count() == stored.count() + new.count() == both.select("pick_id").distinct().count()
    kept = both.join(stored.select("pick_id"), "pick_id", "left_semi").select(*stored.columns)
    assert kept.exceptAll(stored).count() == 0 == stored.exceptAll(kept).count()
    assert both.where(F.col("player_id").isNotNull() & F.col("user_id").isNotNull()).count() == 0
