"""Free players of a small made-up league, and the drift of taste between made-up draft seasons."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from pickwise import constants as K
from pickwise.operators import drift, waivers
from pickwise.plans import model_jobs, ranking_jobs
from pickwise.sources.tables import Tables
from tests.test_learning import numpy_fit

WEIGHTS = "array<struct<feature: string, mean: double, std: double, coef: double>>"


def body(*teams):
    entries = [{"roster": {"entries": [{"playerPoolEntry": {"player": {"id": i, "fullName": ""}}} for i in t]}} for t in teams]
    return json.dumps({"seasonId": 2026, "teams": entries})


def league_tables(spark, n_players=8):
    """Players 1 to 8 score 80, 70, ... and differ in points only; player 8 has played too little."""
    ids = range(1, n_players + 1)
    players = spark.createDataFrame([(i, f"p{i}", "", "C", "ACTIVE") for i in ids], "player_id long, name string, team string, position string, injury_status string")
    stats = spark.createDataFrame([(i, "2025-26", 5 if i == 8 else 50, float(i)) for i in ids], "player_id long, season string, gp int, pts double")
    others = [c for c in ("min", "fg3m", "fg3a", "fgm", "fga", "ftm", "fta", "reb", "ast", "stl", "blk", "tov", "team_win_pct") if c != "pts"]
    stats = stats.withColumns({c: F.lit(0.0) for c in others})
    stats = stats.withColumns({c: F.lit(0) for c in ("gp_prev_season", "team_wins", "team_losses", "team_seed", "is_rookie")})
    stats = stats.withColumns({"team_abbr": F.lit(""), "team_conf": F.lit(""), "team_win_pct_prev": F.lit(0.5)})
    scores = spark.createDataFrame([(i, "2025-26", 90.0 - 10 * i, 0.0) for i in ids], "player_id long, season string, fantasy_ppg double, fantasy_total double")
    day = lambda d: f"2026-01-0{d} 00:00:00"
    feed = [(1, 10, 2026, day(1), body([3])), (2, 10, 2026, day(3), body([1, 0, None], [4, 99])), (3, 10, 2026, day(4), body([0])), (4, 10, 2026, day(5), "[1]")]
    feed += [(5, 10, 2025, day(6), body([2])), (6, 20, 2026, day(1), "{}"), (7, 30, 2026, day(1), body([7])), (8, 30, 2026, day(1), body([2]))]
    feed = spark.createDataFrame(feed, "feed_id long, league_id long, season_year int, at string, body string").withColumn("fetched_at", F.to_timestamp("at"))
    drafts = spark.createDataFrame([(1, 10), (1, 10), (1, 20), (2, 10), (2, 30)], "user_id long, league_id long")
    weights = [(f, 0.0, 1.0, 5.0 if f == "delta_pts" else 0.0) for f in K.DELTA_FEATURES]
    models = spark.createDataFrame([(7, 1, day(1), 60, 0.0, weights)], f"model_id long, user_id long, at string, swipe_count int, intercept double, weights {WEIGHTS}")
    models = models.withColumn("trained_at", F.to_timestamp("at"))
    return Tables(spark, "", dict(players=players, player_stats=stats, fantasy_scores=scores, roster_feed=feed, draft_history=drafts, model_registry=models))


def test_waiver_board_of_a_small_league(spark):
    rows = ranking_jobs.waiver_board(spark, league_tables(spark)).orderBy("user_id", "league_id", "final_rank").collect()
    boards = {}
    for r in rows:
        boards.setdefault((r.user_id, r.league_id), []).append(r)
    # League 10: players 1, 4 (and an unknown one) are taken. League 20 has no usable roster. League 30: the larger feed_id counts.
    assert {k: [r.player_id for r in v] for k, v in boards.items() if k[0] == 2} == {(2, 10): [2, 3, 5, 6, 7], (2, 30): [1, 3, 4, 5, 6, 7]}
    assert all(r.confidence == "NO MODEL" and r.blend is None and r.final_rank == r.stat_rank for r in rows if r.user_id == 2)
    own = boards.pop((1, 10))
    assert (1, 20) not in boards and {r.player_id: r.stat_rank for r in own} == {2: 1, 3: 2, 5: 3, 6: 4, 7: 5}
    u = {r.player_id: 5.0 * r.player_id for r in own}
    wins = {i: sum(1 / (1 + np.exp(u[j] - u[i])) for j in u if j != i) for i in u}
    for r in own:
        assert r.expected_wins == pytest.approx(wins[r.player_id])
        assert r.blend == pytest.approx(0.65 * (1 - (r.stat_rank - 1) / 5) + 0.35 * wins[r.player_id] / max(wins.values()), abs=1e-8)
    assert [r.blend for r in own] == sorted((r.blend for r in own), reverse=True) and own[0].confidence == "HIGH"


def test_free_players_walk_past_the_taken_ones(spark):
    """More players are taken than the pool has places."""
    entry = "array<struct<stat_rank: int, player_id: long>>"
    listed = spark.createDataFrame([("2025-26", [(i, i) for i in range(1, 31)])], f"season string, pool {entry}")
    rosters = spark.createDataFrame([(1, list(range(1, 26))), (2, list(range(1, 31, 2)))], "league_id long, taken array<long>")
    found = {r.league_id: [tuple(p) for p in r.pool] for r in waivers.free_players(rosters, listed, pool=4).collect()}
    assert found == {1: [(1, 26), (2, 27), (3, 28), (4, 29)], 2: [(1, 2), (2, 4), (3, 6), (4, 8)]}


def test_drift_matches_numpy(spark):
    rng = np.random.default_rng(8)
    rows, data = [], {}
    for user, season, n in ((1, "2019-20", 30), (1, "2020-21", 2), (1, "2022-23", 50), (2, "2022-23", 12)):
        x = rng.normal(size=(n, len(K.DELTA_FEATURES))) * np.arange(1, 19)
        x[:, 5] = 0.0
        w = rng.integers(1, 4, size=n) if n > 2 else np.ones(n, int)
        data[user, season] = x, w
        rows += [(user, season, i, i + 100, int(w[i]), *map(float, x[i])) for i in range(n)]
    schema = "user_id long, season string, pick_a long, pick_b long, reps int, " + ", ".join(f"{f} double" for f in K.DELTA_FEATURES)
    found = drift.preference_drift(spark.createDataFrame(rows, schema).repartition(3), 1).toPandas()
    assert sorted(found[["user_id", "season"]].drop_duplicates().itertuples(index=False, name=None)) == [(1, "2019-20"), (1, "2022-23"), (2, "2022-23")]
    coefs = {}
    for user, season in ((1, "2019-20"), (1, "2022-23"), (2, "2022-23")):
        every, weight = (np.concatenate([v[k] for (u, _), v in data.items() if u == user]) for k in (0, 1))
        std = np.sqrt(weight @ every**2 / weight.sum())
        x, w = data[user, season][0] / np.where(std == 0, 1, std), data[user, season][1].astype(float)
        coefs[user, season] = numpy_fit(np.vstack([x, -x]), np.repeat([1.0, 0.0], len(x)), np.tile(w, 2))[1:]
        own = found[(found["user_id"] == user) & (found["season"] == season)].sort_values("position")
        assert own["feature"].tolist() == K.DELTA_FEATURES and np.allclose(own["coef"], coefs[user, season], rtol=1e-6, atol=1e-8)
        assert own["coef"].iloc[5] == 0
        if (user, season) == (1, "2022-23"):
            assert np.allclose(own["change"], coefs[1, "2022-23"] - coefs[1, "2019-20"], atol=1e-7)
        else:
            assert own["change"].isna().all()


def test_jobs_run_on_odd_tables(spark, odd_dir):
    board = ranking_jobs.waiver_board(spark, odd_dir)
    assert board.count() == board.select("user_id", "league_id", "final_rank").distinct().count()
    drifted = model_jobs.preference_drift(spark, odd_dir)
    assert drifted.count() == 18 * drifted.select("user_id", "season").distinct().count()
