"""Flattening landed documents: copies, blanks, cut-off bodies and standings values."""

import json

from pyspark.sql import functions as F

from pickwise.sources import feeds
from tests.test_scoring import feed_frame, full_season, roster_doc


def test_first_copy_wins_even_when_blank(spark):
    body = roster_doc([
        {"id": 5, "fullName": "   ", "stats": full_season({"42": 10.0})},
        {"id": 6, "fullName": " Ann Lee ", "injuryStatus": "", "stats": full_season({"42": 10.0})},
        {"id": 5, "fullName": "Good Name", "stats": full_season({"42": 10.0})},
        {"id": 0, "fullName": "No Id"},
        {"fullName": "Absent Id"},
    ])
    docs = feeds.roster_documents(feed_frame(spark, [body]))
    seen = {r.player_id: r for r in feeds.first_seen(docs).collect()}
    assert seen[5].first_order == 1 and seen[5].occurrences == 2 and seen[5].first_name_blank
    assert seen[6].first_order == 2 and not seen[6].first_name_blank
    kept = feeds.roster_entries(docs).collect()
    assert [(r.player_id, r.name, r.injury_status, r.doc_order, r.pro_team_id, r.position) for r in kept] == [
        (6, "Ann Lee", "ACTIVE", 1, 0, "?")
    ]


def test_non_object_and_cut_off_bodies_are_skipped(spark):
    good = roster_doc([{"id": 9, "fullName": "Made Up", "stats": full_season({"42": 2.0})}])
    bodies = [good, good[:40], "[1, 2]", "null", "", '"text"']
    feed = feed_frame(spark, bodies)
    assert feeds.count_non_objects(feed).first().non_object_bodies == 5
    assert [r.player_id for r in feeds.roster_flatten(feed).collect()] == [9]


def test_repeated_documents_count_once(spark):
    body = roster_doc([{"id": 9, "fullName": "Made Up", "stats": full_season({"42": 2.0})}])
    feed = feed_frame(spark, [body]).unionByName(feed_frame(spark, [body]))
    assert feeds.roster_flatten(feed).count() == 1


def standings_doc(entries, conf="Eastern Conference"):
    """A made-up standings document with one conference."""
    return json.dumps({"children": [{"name": conf, "standings": {"entries": entries}}]})


def test_standings_values(spark):
    body = standings_doc([
        {"team": {"id": "3"}, "stats": [{"name": "wins", "value": None, "displayValue": "10-2"},
                                          {"name": "losses", "value": 4.0},
                                          {"name": "playoffSeed", "value": 2.7},
                                          {"name": "losses", "value": None, "displayValue": "31"}]},
        {"team": {"id": "0", "abbreviation": "ZZZ"}, "stats": []},
        {"team": {"id": "x"}, "stats": []},
        {"team": {"id": "4", "abbreviation": "OLD"}, "stats": [{"name": "winPercent", "value": 0.66666}]},
        {"team": {"id": "4", "abbreviation": "NEW"}, "stats": [{"name": "winPercent", "value": 0.1235}]},
    ])
    df = spark.createDataFrame([(1, 2026, body)], "feed_id long, season_year int, body string").withColumn(
        "fetched_at", F.current_timestamp())
    rows = {r.team_id: r for r in feeds.standings_flatten(df).collect()}
    assert set(rows) == {3, 4}
    t3 = rows[3]
    assert (t3.abbr, t3.conf, t3.wins, t3.losses, t3.win_pct, t3.seed) == ("?", "East", 0, 31, 0.5, 2)
    assert (rows[4].abbr, rows[4].win_pct) == ("NEW", 0.124)


def test_draft_keeps_own_team_and_repeats(spark):
    picks = [{"playerId": 1, "teamId": 2, "roundId": 1, "roundPickNumber": 2},
             {"playerId": 3, "teamId": 1, "roundId": 1, "roundPickNumber": 1},
             {"playerId": 1, "teamId": 2, "roundId": 1, "roundPickNumber": 2}]
    body = json.dumps({"seasonId": 2026, "draftDetail": {"picks": picks}})
    df = spark.createDataFrame([(1, 5, 2026, 2, body), (2, 5, 2026, None, body)],
                               "feed_id long, league_id long, season_year int, my_team_id int, body string")
    df = df.withColumn("fetched_at", F.current_timestamp())
    rows = feeds.draft_flatten(df).collect()
    assert [(r.feed_id, r.pick_order, r.player_id) for r in rows] == [(1, 1, 1), (1, 3, 1)]
