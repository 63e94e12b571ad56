"""The fantasy score formula and its rounding."""

import json
import random

import pytest
from pyspark.sql import functions as F

from pickwise import constants as K
from pickwise.functions.columns import fantasy_score, round_half_up
from pickwise.sources import feeds

def test_score_is_the_weighted_sum_of_the_line(spark):
    """Each stat alone, and made-up lines with fractions, against a sum worked out apart."""
    rng = random.Random(11)
    names = K.SCORED_STATS
    lines = [[7.0 if n == only else 0.0 for n in names] for only in names]
    lines += [[rng.randrange(0, 200) / 4 for _ in names] for _ in range(50)]
    worth = {"steals and blocks": 4, "assists and field goals": 2, "turnovers": -2, "attempts": -1, "others": 1}
    kind = {"stl": "steals and blocks", "blk": "steals and blocks", "ast": "assists and field goals", "fgm": "assists and field goals"}
    kind |= {"tov": "turnovers", "fga": "attempts", "fta": "attempts"}
    expected = [sum(v * worth[kind.get(n, "others")] for n, v in zip(names, line)) for line in lines]
    df = spark.createDataFrame([(*line, e) for line, e in zip(lines, expected)], [*names, "expected"])
    out = df.select(fantasy_score({n: F.col(n) for n in names}).alias("score"), "expected").collect()
    assert len(out) == 61 and all(r.score == r.expected for r in out) and min(expected) < 0 < max(expected)


def test_weights_are_the_published_ones():
    assert K.SCORE_WEIGHTS == {
        "pts": 1, "fg3m": 1, "fgm": 2, "fga": -1, "ftm": 1, "fta": -1, "reb": 1, "ast": 2, "stl": 4, "blk": 4, "tov": -2,
    }


# The double nearest 1.005 lies just below the half, so it rounds down.
@pytest.mark.parametrize("value,digits,expected", [(1.005, 2, 1.0), (2.675, 2, 2.68), (-2.5, 0, -2.0), (0.125, 2, 0.13)])
def test_round_half_up(spark, value, digits, expected):
    got = spark.range(1).select(round_half_up(F.lit(value), digits).alias("r")).first().r
    assert got == pytest.approx(expected)


def roster_doc(players):
    """A made-up roster document holding the given player entries in one team."""
    return json.dumps({"seasonId": 2026, "teams": [{"id": 1, "roster": {"entries": [
        {"playerPoolEntry": {"player": p}} for p in players]}}]})


def feed_frame(spark, bodies):
    rows = [(i + 1, 7, 2026, f"2026-01-0{i + 1} 00:00:00", b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "feed_id long, league_id long, season_year int, ts string, body string")
    return df.select("feed_id", "league_id", "season_year", F.to_timestamp("ts").alias("fetched_at"), "body")


def full_season(stats):
    return [{"statSplitTypeId": 0, "statSourceId": 1, "scoringPeriodId": 0, "stats": {"0": 999.0, "42": 1}},
            {"statSplitTypeId": 0, "statSourceId": 0, "scoringPeriodId": 0, "stats": stats},
            {"statSplitTypeId": 0, "statSourceId": 0, "scoringPeriodId": 0, "stats": {"0": 5000.0, "42": 3}}]


def test_score_uses_unrounded_rates(spark):
    body = roster_doc([{"id": 11, "fullName": "Made Up", "stats": full_season({"2": 1.0, "42": 3.0})}])
    rows = feeds.roster_entries(feeds.roster_documents(feed_frame(spark, [body])))
    r = feeds.weighted_score(feeds.per_game_rates(rows, keep_totals=True)).first()
    assert (r.gp, r.stl, r.score, r.total) == (3, 0.33, 1.33, 4.0)


def test_a_line_that_cannot_be_is_scored_all_the_same(spark):
    """More threes than field goals, and more made than attempted: 41 + 9 + 6 - 2 + 7 - 1 + 5 + 8 + 12 - 12."""
    stats = {"0": 41.0, "17": 9.0, "13": 3.0, "14": 2.0, "15": 7.0, "16": 1.0, "6": 5.0, "3": 4.0, "1": 3.0, "9": 6.0, "42": 1.0}
    body = roster_doc([{"id": 12, "fullName": "Made Up", "stats": full_season(stats)}])
    rows = feeds.roster_entries(feeds.roster_documents(feed_frame(spark, [body])))
    assert feeds.weighted_score(feeds.per_game_rates(rows, keep_totals=True)).first().score == 73.0
