"""Round-robin expected wins, the blend, name matching and matchup candidates."""

import pytest
from pyspark.sql import functions as F

from pickwise import constants as K
from pickwise.operators import matchups as mu
from pickwise.operators import ranking as rk
from pickwise.operators import store

VIEW_SCHEMA = (
    "player_id long, season string, name string, position string, gp int, min double, pts double, fg3m double, "
    "fg3a double, fgm double, fga double, ftm double, fta double, reb double, ast double, stl double, blk double, "
    "tov double, gp_prev_season int, team_win_pct double, fantasy_ppg double"
)


def view_rows(spark, players):
    """Made-up view rows: (player_id, name, pts, score, gp)."""
    rows = [(pid, K.CURRENT_SEASON, name, "SF", gp, 30.0, pts) + (0.0,) * 11 + (0, 0.5, score)
            for pid, name, pts, score, gp in players]
    return spark.createDataFrame(rows, VIEW_SCHEMA)


def one_feature_model(spark, users):
    """A model whose utility is the player's points: coef 1 on delta_pts, everything else 0."""
    weights = [(f, 0.0, 1.0, 1.0 if f == "delta_pts" else 0.0) for f in K.DELTA_FEATURES]
    rows = [(u, K.CURRENT_SEASON, 0.0, weights, "HIGH") for u in users]
    return spark.createDataFrame(
        rows,
        "user_id long, season string, intercept double, "
        "weights array<struct<feature:string,mean:double,std:double,coef:double>>, confidence string",
    )


def ranking(spark, players, users, with_model=True):
    view = view_rows(spark, players)
    pool = store.stat_rank(view).withColumnRenamed("fantasy_ppg", "score")
    pools = rk.pool_arrays(pool, view)
    models = one_feature_model(spark, users if with_model else [])
    who = spark.createDataFrame([(u, K.CURRENT_SEASON) for u in users], "user_id long, season string")
    return rk.blended_ranking(pools, models, who, K.RANK_CUT)


def test_three_player_example(spark):
    players = [(1, "A", 0.0, 30.0, 20), (2, "B", 4.0, 20.0, 20), (3, "C", 2.0, 10.0, 20)]
    got = {r.player_id: r for r in ranking(spark, players, [7]).collect()}
    assert [round(got[i].expected_wins, 6) for i in (1, 2, 3)] == [0.137189, 1.862811, 1.0]
    assert [round(got[i].blend, 6) for i in (1, 2, 3)] == [0.675776, 0.783333, 0.404555]
    assert [got[i].movement for i in (1, 2, 3)] == ["-1", "+1", ""]
    assert [got[i].final_rank for i in (1, 2, 3)] == [2, 1, 3]


def test_expected_wins_sum_to_pairs(spark):
    players = [(i, f"P{i}", float(i % 7), 50.0 - i, 12) for i in range(1, 71)]
    view = view_rows(spark, players)
    pools = rk.pool_arrays(store.stat_rank(view).withColumnRenamed("fantasy_ppg", "score"), view)
    wins = rk.round_robin(pools, one_feature_model(spark, [1, 2]))
    sums = {r.user_id: r.s for r in wins.groupBy("user_id").agg(F.sum("expected_wins").alias("s")).collect()}
    assert sums[1] == pytest.approx(60 * 59 / 2) and sums[2] == pytest.approx(60 * 59 / 2)
    assert wins.count() == 120


def test_pool_of_one_and_no_model(spark):
    got = ranking(spark, [(1, "A", 3.0, 30.0, 20)], [7]).first()
    assert (got.final_rank, got.blend, got.expected_wins) == (1, 0.65, 0.0)
    none = ranking(spark, [(1, "A", 0.0, 30.0, 20), (2, "B", 4.0, 20.0, 20)], [8], with_model=False).collect()
    assert [(r.final_rank, r.stat_rank, r.confidence, r.blend) for r in none] == [(1, 1, "NO MODEL", None), (2, 2, "NO MODEL", None)]


def test_name_match_rules(spark):
    df = spark.createDataFrame([(1, "Ann Lee-Park"), (2, None), (3, "Bob Stone")], "player_id long, name string")
    got = {r.player_id: r.matched_query for r in rk.name_match(df, ["eep", "alp", "leepark"]).collect()}
    assert got == {1: "alp", 2: "eep"}
    assert {r.player_id for r in rk.name_match(df, ["  BOB "]).collect()} == {2, 3}


def test_band_candidates_with_empty_log(spark):
    pool = spark.createDataFrame([(i + 1, i + 1) for i in range(100)], "player_id long, pool_rank int")
    users = spark.createDataFrame([(1,)], "user_id long")
    seen = spark.createDataFrame([], "user_id long, id_low long, id_high long")
    cands = mu.matchup_candidates(users, pool, seen)
    assert cands.count() == 3500
    assert cands.select(F.least("player_a_id", "player_b_id"), F.greatest("player_a_id", "player_b_id")).distinct().count() == 1790
    assert mu.matchup_fallback(users, pool, seen).count() == 0


def test_fallback_after_band_is_exhausted(spark):
    pool = spark.createDataFrame([(i + 1, i + 1) for i in range(100)], "player_id long, pool_rank int")
    users = spark.createDataFrame([(1,), (2,)], "user_id long")
    band = mu.pool_pairs(pool, band=True).select(
        F.lit(1).cast("long").alias("user_id"),
        F.least("player_a_id", "player_b_id").alias("id_low"),
        F.greatest("player_a_id", "player_b_id").alias("id_high"),
    ).distinct()
    assert mu.matchup_candidates(users, pool, band).where("user_id = 1").count() == 0
    fb = mu.matchup_fallback(users, pool, band)
    assert fb.where("user_id = 1").count() == 4950 - 1790 and fb.where("user_id = 2").count() == 0
    pick = mu.next_matchup(users, pool, band).collect()
    assert {r.user_id for r in pick} == {1, 2}
