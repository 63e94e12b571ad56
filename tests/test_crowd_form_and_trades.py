"""The crowd's ranking, forecasts, form and trades, on small made-up tables."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from pickwise.operators import crowd, forecast, form
from pickwise.operators.analysis import REGRESSION_FEATURES
from pickwise.plans import ranking_jobs
from tests.test_waivers_and_drift import league_tables

CHOICE = "choice_id long, winner_id long, loser_id long"
PLAYER = "player_id long, name string, score double"


def numpy_strengths(pairs, k):
    s = np.zeros(k)
    for _ in range(50):
        gradient, hessian = s.copy(), np.eye(k)
        for w, lost in pairs:
            miss = 1 / (1 + np.exp(s[w] - s[lost]))
            gradient[lost] += miss
            gradient[w] -= miss
            d = np.zeros(k)
            d[w], d[lost] = 1, -1
            hessian += miss * (1 - miss) * np.outer(d, d)
        s -= np.linalg.solve(hessian, gradient)
    return s


def test_crowd_ranking_matches_numpy(spark):
    rng = np.random.default_rng(3)
    k = 9
    pairs = [(w, lost) for w, lost in rng.integers(0, k - 1, (200, 2)) if w != lost]
    pairs += [(k - 1, 0)]  # the last player has won their only choice
    pairs = [(int(w), int(lost)) for w, lost in pairs]
    rows = [(i, 10 * w + 5, 10 * lost + 5) for i, (w, lost) in enumerate(pairs)] + [(900, 5, 5), (901, 5, 777), (902, 0, 5)]
    players = spark.createDataFrame([(10 * i + 5, f"p{i}", float(i % 4)) for i in range(k + 1)], PLAYER)
    found = crowd.crowd_ranking(spark.createDataFrame(rows, CHOICE), players).orderBy("player_id").collect()
    assert [r.player_id for r in found] == [10 * i + 5 for i in range(k)]
    appeal = 1 / (1 + np.exp(-numpy_strengths(pairs, k)))
    assert np.allclose([r.appeal for r in found], appeal, rtol=0, atol=1e-9) and found[-1].appeal > 0.5
    assert [(r.wins, r.losses) for r in found] == [(sum(w == i for w, _ in pairs), sum(x == i for _, x in pairs)) for i in range(k)]
    assert [r.player_id for r in sorted(found, key=lambda r: r.crowd_rank)] == [10 * int(i) + 5 for i in np.argsort(-appeal)]
    assert [r.player_id for r in sorted(found, key=lambda r: r.score_rank)] == [r.player_id for r in sorted(found, key=lambda r: (-r.score, r.player_id))]
    turned = crowd.crowd_ranking(spark.createDataFrame([(i, b, a) for i, a, b in rows], CHOICE), players).orderBy("player_id").collect()
    assert np.allclose([1 - r.appeal for r in turned], appeal, rtol=0, atol=1e-9)


def test_crowd_ranking_without_choices(spark):
    assert crowd.crowd_ranking(spark.createDataFrame([], CHOICE), spark.createDataFrame([(1, "a", 1.0)], PLAYER)).count() == 0


def test_forecast_matches_numpy(spark):
    rng = np.random.default_rng(5)
    rows = []
    for player in range(40):
        for season in ("2022-23", "2023-24", "2025-26"):
            rows.append((player, f"p{player}", "C", season, *map(float, rng.normal(10, 3, 11)), float(rng.normal(30, 5))))
    schema = "player_id long, name string, position string, season string, " + ", ".join(f"{f} double" for f in REGRESSION_FEATURES)
    table = spark.createDataFrame(rows, schema + ", fantasy_ppg double")
    pairs = forecast.season_pairs(table)
    assert pairs.count() == 40  # the gap before 2025-26 makes no pair
    by_key = {(r[0], r[3]): r for r in rows}
    design = lambda season: np.array([[1.0, *by_key[p, season][4:15]] for p in range(40)])
    coefs = np.linalg.lstsq(design("2022-23"), np.array([by_key[p, "2023-24"][15] for p in range(40)]), rcond=None)[0]
    found = forecast.season_forecast(table, pairs).orderBy("player_id").collect()
    assert np.allclose([r.forecast for r in found], design("2025-26") @ coefs, rtol=1e-8)
    assert [r.forecast for r in sorted(found, key=lambda r: r.forecast_rank)] == sorted((r.forecast for r in found), reverse=True)
    assert forecast.season_forecast(table, pairs.where("false")).count() == 0
    assert forecast.forecast_error(pairs).first().pairs == 0 and forecast.forecast_error(pairs, "2023-24").first().rmse is None


def test_form_follows_games(spark):
    """Points are 10 a game at first, then 30; later documents with no new games add nothing."""
    landed = [(1, 10, 1, 4, 40.0), (2, 20, 2, 4, 40.0), (3, 10, 3, 6, 100.0), (4, 10, 4, 5, 70.0), (5, 20, 5, 9, 190.0)]
    stats = {i: 0.0 for i in ("1", "2", "3", "6", "9", "13", "14", "15", "16", "17")}
    rows = []
    for feed, league, day, games, points in landed:
        season = {"statSplitTypeId": 0, "statSourceId": 0, "scoringPeriodId": 0, "stats": stats | {"0": points, "42": float(games)}}
        lacking = season | {"stats": {"0": points, "42": float(games)}}
        people = [{"id": 7, "fullName": "A", "stats": [season]}, {"id": 8, "fullName": "B", "stats": [lacking]}]
        body = {"teams": [{"id": 1, "roster": {"entries": [{"playerPoolEntry": {"player": p}} for p in people]}}]}
        rows.append((feed, league, 2026, f"2026-01-0{day} 00:00:00", json.dumps(body)))
    feed = spark.createDataFrame(rows + rows[:2], "feed_id long, league_id long, season_year int, at string, body string")
    found = form.player_form(form.observations(feed.withColumn("fetched_at", F.to_timestamp("at")))).orderBy("gp").collect()
    assert [(r.player_id, r.gp, r.games, r.form) for r in found] == [(7, 4, 4, 10.0), (7, 6, 2, 30.0), (7, 9, 3, 30.0)]
    assert found[-1].season_score == pytest.approx(21.11)


def test_trades_of_a_small_league(spark):
    """User 1 likes points, which grow with the id while scores fall. Their team 1 has players 2 and 3, team 2 has 4, 6 and 3."""
    teams = [(1, [2, 3]), (2, [4, 6, 3, 8]), (None, [5])]
    entries = lambda ids: {"entries": [{"playerPoolEntry": {"player": {"id": i}}} for i in ids]}
    body = json.dumps({"teams": [{"id": t, "roster": entries(ids)} for t, ids in teams]})
    day = F.to_timestamp(F.lit("2026-01-01 00:00:00"))
    rosters = spark.createDataFrame([(1, 10, 2026, body), (2, 20, 2026, body)], "feed_id long, league_id long, season_year int, body string")
    drafts = spark.createDataFrame([(1, 10, 2026, 2), (2, 10, 2026, 1), (3, 20, 2026, None)], "feed_id long, league_id long, season_year int, my_team_id int")
    tables = league_tables(spark).replacing(roster_feed=rosters.withColumn("fetched_at", day), draft_feed=drafts.withColumn("fetched_at", day))
    pool = [2, 3, 4, 5, 6]  # player 8 has played too little
    wins = {i: sum(1 / (1 + np.exp(5.0 * (j - i))) for j in pool if j != i) for i in pool}
    blend = {i: 0.65 * (1 - r / 5) + 0.35 * wins[i] / max(wins.values()) for r, i in enumerate(pool)}
    final = {i: r for r, i in enumerate(sorted(pool, key=lambda i: -blend[i]))}
    expected = {(g, t, final[g] - final[t], 10.0 * (g - t)) for g in (2, 3) for t in (4, 6) if final[t] < final[g] and t > g}
    found = ranking_jobs.trade_finder(spark, tables).collect()
    assert {(r.user_id, r.league_id, r.team_id) for r in found} <= {(1, 10, 2)}
    assert {(r.give_id, r.get_id, r.rank_gain, r.score_change) for r in found} == expected
