"""Small made-up inputs whose results are worked out by hand."""

import pytest
from pyspark.sql import functions as F

from pickwise import constants as K
from pickwise.operators.models import preference_profile
from pickwise.operators.reports import ranking_report
from pickwise.plans import model_jobs


def test_folds_of_a_user_with_one_clear_taste(spark, monkeypatch):
    """The winner always has more points, so every fold is predicted right; the second user has a single pair of weight 5."""
    rows = [(1, "choice", k, 0, 1.0, 1.0 + k % 3) for k in range(10)] + [(2, "draft", 1, 2, 5.0, 1.0), (3, "choice", 99, 0, 1.0, 1.0)]
    pairs = spark.createDataFrame(rows, "user_id long, source string, pair_ref long, pick_b long, weight double, delta_pts double")
    pairs = pairs.withColumns({f: F.lit(0.0) for f in K.DELTA_FEATURES if f != "delta_pts"})
    monkeypatch.setattr(model_jobs, "preference_pairs", lambda *_: pairs)
    assert {tuple(r) for r in model_jobs.cross_validate(spark, "").collect()} == {(1, 5, 1.0), (2, 5, None)}
    curve = model_jobs.learning_curve(spark, "").collect()
    assert {(r.user_id, r.fraction): r.train_size for r in curve if r.fraction in (0.5, 1.0)} == {(1, 0.5): 8.0, (1, 1.0): 16.0, (2, 0.5): 1.6, (2, 1.0): 1.6}


def test_profile_names_the_strongest_signals(spark):
    coefs = {"delta_stl": 0.9, "delta_team_win_pct": -0.7, "delta_pts": 0.2, "delta_tov": -0.9}
    weights = [(f, 0.0, 1.0, coefs.get(f, 0.0)) for f in K.DELTA_FEATURES]
    latest = spark.createDataFrame([(1, 5, weights)], "user_id long, model_id long, weights array<struct<feature: string, mean: double, std: double, coef: double>>")
    r = preference_profile(latest, spark.createDataFrame([(1, True)], "user_id long, guard_lean boolean")).first()
    assert (r.signal_1, r.coef_1, r.signal_2, r.signal_3) == ("STL", 0.9, "TOV", "TEAM WIN PCT")
    assert (r.underweighted, r.under_coef, r.guard_lean) == ("TOV", -0.9, True)


def test_report_of_one_player(spark):
    ranking = spark.createDataFrame([(1, "2025-26", 2, 7, "Made Up", 5, "+3", "HIGH")], "user_id long, season string, final_rank int, player_id long, name string, stat_rank int, movement string, confidence string")
    texts = {"season": "2025-26", "position": "", "injury_status": "out", "team_abbr": "ABC", "team_conf": "East"}
    wholes = {"team_wins": 50, "team_losses": 32, "team_seed": 3, "gp": 60, "gp_prev_season": 0}
    stats = {"min": 30.0, "pts": 20.25, "reb": 5.04, "ast": 4.0, "stl": 1.0, "blk": 0.5, "tov": 2.0, "fg3m": 2.0, "fg3a": 6.0, "fgm": 7.0, "fga": 16.0, "ftm": 4.0, "fta": 5.0, "fantasy_ppg": 31.26}
    view = spark.range(7, 8).withColumnRenamed("id", "player_id").withColumns({k: F.lit(v) for k, v in (texts | wholes | stats).items()})
    r = ranking_report(ranking, view.withColumn("fg3a", F.lit(None).cast("double")), "2026-02-03", "all").first()
    assert (r.position, r.team, r.record, r.seed_label, r.injury) == ("?", "ABC", "50-32", "#3 E", "OUT")
    assert (r.score, r.pts, r.reb, r.fg3_rate, r.fg_rate, r.ft_rate) == (31.3, 20.3, 5.0, 0.0, 0.438, 0.8)
    assert r.usage_per36 == pytest.approx((16 + 0.44 * 5 + 2) * 36 / 30, abs=0.06)
    assert (r.gp_prev_season, r.stat_rank, r.movement, str(r.report_date), r.filter_label) == (None, 5, "+3", "2026-02-03", "all")
