"""Ingest, training and ranking run in sequence, each on what the one before wrote; the statistics report."""

from pyspark.sql import functions as F

from pickwise.operators.models import confidence_label
from pickwise.plans import refresh_jobs, store_jobs
from pickwise.sources.tables import read_table


def test_rankings_follow_the_refreshed_store_and_models(spark, sf0001, tmp_path):
    out = str(tmp_path / "run")
    ranking = refresh_jobs.refresh_rankings(spark, sf0001, out).cache()
    scores = spark.read.parquet(f"{out}/fantasy_scores").where("season = '2025-26'")
    stored = read_table(spark, sf0001, "fantasy_scores").where("season = '2025-26'")
    assert scores.select("player_id", "fantasy_ppg").exceptAll(stored.select("player_id", "fantasy_ppg")).count() > 0
    ranked = ranking.select("player_id", "score").distinct()
    assert ranked.join(scores, "player_id").where("score = fantasy_ppg").count() == ranked.count() > 0

    trained = spark.read.parquet(f"{out}/model_registry")
    users = read_table(spark, sf0001, "model_registry").select("user_id").union(trained.select("user_id")).distinct()
    assert ranking.select("user_id").distinct().count() == users.count()
    assert ranking.groupBy("user_id").count().select("count").distinct().count() == 1
    tiers = trained.select("user_id", confidence_label(F.col("swipe_count")).alias("tier"))
    assert ranking.join(tiers, "user_id").where("confidence != tier").count() == 0 < trained.count()
    assert ranking.where("confidence = 'NO MODEL' and final_rank != stat_rank").count() == 0
    ranking.unpersist()


def test_statistics_report_holds_numbers_of_every_section(spark, sf0001):
    report = store_jobs.stat_model_report(spark, sf0001)
    rows = {(r["section"], r["item"], r["other"], r["measure"]): r["value"] for r in report.where("measure != 'outlier'").collect()}
    fit = store_jobs.score_regression(spark, sf0001).first()
    assert rows["regression", "", "", "train_rows"] == fit["train_rows"]
    for c in fit["coefficients"]:
        assert abs(rows["regression", c["feature"], "", "coef"] - c["coef"]) < 1e-9
    for box in store_jobs.position_box_stats(spark, sf0001).collect():
        for measure in ("q1", "median", "q3", "whisker_low", "whisker_high"):
            assert rows["position_box", box["position"], "", measure] == box[measure]
        outliers = report.where((F.col("measure") == "outlier") & (F.col("item") == box["position"]))
        assert sorted(r["value"] for r in outliers.collect()) == box["outliers"]
    assert rows["plot_range", "", "", "lo"] < rows["plot_range", "", "", "hi"]
