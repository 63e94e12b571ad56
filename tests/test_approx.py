"""Approximate answers stay within their stated error against exact ones."""

import bisect

from pyspark.sql import functions as F

from pickwise.operators import analysis, choices, store
from pickwise.plans.common import tables, view


def test_approx_seen_pairs_error(spark, sf001):
    t = tables(spark, sf001)
    approx = {r.user_id: r for r in choices.approx_seen_pairs(t.choices).collect()}
    exact = {r.user_id: r.n for r in choices.seen_pairs(t.choices).groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert set(approx) == set(exact)
    for u, n in exact.items():
        if n < 1000:
            assert approx[u].distinct_pairs == n
        else:
            assert abs(approx[u].distinct_pairs - n) <= 0.1 * n
    used = t.choices.where("winner_id != 0 AND loser_id IS NOT NULL").count()
    assert sum(r.choices_used for r in approx.values()) == used


def test_approx_seen_pairs_on_a_large_made_up_user(spark):
    rows = spark.range(0, 60000).select(
        F.lit(1).cast("long").alias("user_id"), (F.col("id") % 7919 + 1).alias("winner_id"),
        (F.col("id") % 4999 + 8000).alias("loser_id"))
    exact = rows.select(F.least("winner_id", "loser_id"), F.greatest("winner_id", "loser_id")).distinct().count()
    got = choices.approx_seen_pairs(rows).first()
    assert abs(got.distinct_pairs - exact) <= 0.06 * exact and got.choices_used == 60000


def test_approx_quartiles_rank_error(spark, sf001):
    v = view(tables(spark, sf001))
    approx = analysis.approx_position_quartiles(v).collect()
    rows = v.where((F.col("gp") >= 10) & F.col("position").isin("PG", "SG", "SF", "PF", "C"))
    groups = {}
    for r in rows.select("season", "position", "fantasy_ppg").collect():
        groups.setdefault((r.season, r.position), []).append(r.fantasy_ppg)
    assert len(approx) == len(groups)
    for a in approx:
        vals = sorted(groups[(a.season, a.position)])
        n = len(vals)
        assert a.n == n
        for q, got in ((0.25, a.q1), (0.5, a.median), (0.75, a.q3)):
            assert got in vals
            lo, hi = bisect.bisect_left(vals, got) + 1, bisect.bisect_right(vals, got)
            target = q * n
            assert min(abs(lo - target), abs(hi - target)) <= max(0.01 * n, 1) or lo <= target <= hi


def test_box_stats_whiskers_inside_fences(spark, sf001):
    v = view(tables(spark, sf001))
    for r in analysis.position_box_stats(v).collect():
        iqr = r.q3 - r.q1
        assert r.q1 - 1.5 * iqr <= r.whisker_low <= r.q1 and r.q3 <= r.whisker_high <= r.q3 + 1.5 * iqr
        assert all(x < r.whisker_low or x > r.whisker_high for x in r.outliers)


def test_regression_fits_the_formula(spark, sf001):
    rows = store.regression_rows(view(tables(spark, sf001)))
    summary, _ = analysis.score_regression(spark, rows)
    s = summary.first()
    assert s.train_r2 > 0.99 and s.test_rmse < 0.5 and len(s.coefficients) == 11
    imp = {r.feature: r.coef for r in analysis.feature_importance(spark, rows).collect()}
    assert abs(imp["stl"] - 4) < 0.5 and abs(imp["tov"] + 2) < 0.5
