"""Store merges, prior-season games, schema backfill and draft preferences."""

import pytest
from pyspark.sql import functions as F

from pickwise.operators import drafts, store


def test_prior_season_games_ignores_gaps(spark):
    stats = spark.createDataFrame(
        [(1, "2021-22", 50), (1, "2023-24", 60), (1, "2024-25", None), (2, "2024-25", 70), (2, "2025-26", 10)],
        "player_id long, season string, gp int",
    )
    got = {(r.player_id, r.season): r.gp_prev_season for r in store.prior_season_games(stats).collect()}
    assert got == {(1, "2021-22"): 0, (1, "2023-24"): 0, (1, "2024-25"): 60, (2, "2024-25"): 0, (2, "2025-26"): 70}


def test_keyed_merge_replaces_listed_columns_and_is_idempotent(spark):
    stored = spark.createDataFrame(
        [(1, "2025-26", 10.0, 100.0, 0.5), (2, "2025-26", 20.0, 200.0, 0.7)],
        "player_id long, season string, fantasy_ppg double, fantasy_total double, consistency_score double",
    )
    incoming = spark.createDataFrame(
        [(2, "2025-26", None, 210.0), (3, "2025-26", 30.0, 300.0)],
        "player_id long, season string, fantasy_ppg double, fantasy_total double",
    )
    keys, cols = ["player_id", "season"], ["fantasy_ppg", "fantasy_total"]
    once = store.keyed_merge(stored, incoming, keys, cols)
    twice = store.keyed_merge(once, incoming, keys, cols)
    expect = {(1, 10.0, 100.0, 0.5), (2, None, 210.0, 0.7), (3, 30.0, 300.0, None)}
    for df in (once, twice):
        assert {(r.player_id, r.fantasy_ppg, r.fantasy_total, r.consistency_score) for r in df.collect()} == expect


def test_schema_backfill_fills_declared_defaults(spark):
    base = [c for c in store.STATS_COLUMNS if c not in store.STATS_DEFAULTS]
    doubles = ", ".join(f"{c} double" for c in base[3:])
    old = spark.createDataFrame([(1, "2019-20", 5) + (None,) * (len(base) - 3)],
                                f"player_id long, season string, gp int, {doubles}")
    new = old.withColumn("player_id", F.lit(2).cast("long")).withColumn("fg3a", F.lit(1.5)).withColumn(
        "is_rookie", F.lit(1))
    out = store.schema_backfill([old, new])
    assert out.columns == store.STATS_COLUMNS
    r = out.where("player_id = 1").first()
    assert (r.fg3a, r.is_rookie, r.team_win_pct, r.team_win_pct_prev, r.team_abbr, r.team_conf, r.pts) == (
        0.0, 0, 0.5, 0.5, "", "", None)
    again = store.schema_backfill([out])
    assert sorted(again.collect()) == sorted(out.collect())


# Repeats of a draft pair by earlier round (rows) and gap 1, 2, 3, 4+ (columns); 0 = dropped.
REPEATS = {1: [2, 5, 5, 5], 2: [2, 4, 5, 5], 3: [1, 3, 5, 5], 4: [1, 3, 4, 5], 5: [1, 2, 4, 5],
           6: [1, 2, 3, 4], 7: [1, 1, 2, 3], 8: [1, 1, 2, 3], 9: [1, 1, 1, 2], 10: [1, 1, 1, 2],
           11: [0, 1, 1, 1], 12: [0, 1, 1, 1], 13: [0, 1, 1, 1], 15: [0, 1, 1, 1]}


def test_draft_weight_table(spark):
    rows = [(r, g) for r in REPEATS for g in (1, 2, 3, 4, 6)]
    df = spark.createDataFrame(rows, "r int, g int")
    w, reps = drafts.draft_weight_reps(F.col("r"), F.col("g").cast("double"))
    got = {(x.r, x.g): (x.reps if x.w >= 0.05 else 0) for x in df.select("r", "g", w.alias("w"), reps.alias("reps")).collect()}
    for r, expected in REPEATS.items():
        assert [got[(r, g)] for g in (1, 2, 3, 4)] == expected
        assert got[(r, 6)] == expected[3]


def test_season_fallback_takes_earliest_configured(spark):
    matches = spark.createDataFrame([(1, 9, 100), (2, 9, 101)], "pick_id long, user_id long, player_id long")
    history = spark.createDataFrame([(1, "2023-24"), (2, "2022-23")], "pick_id long, season string")
    view = spark.createDataFrame(
        [(100, "2019-20"), (100, "2022-23"), (100, "2020-21"), (101, "2022-23"), (101, "2021-22")],
        "player_id long, season string",
    )
    got = {r.pick_id: r.stats_season for r in drafts.season_fallback(matches, history, view).collect()}
    assert got == {1: "2020-21", 2: "2022-23"}


def test_latest_season_run(spark):
    body = '{"teams": []}'
    rows = [(y, body) for y in (2019, 2021, 2022, 2024, 2025)] + [(2023, "[]"), (2026, "{}")]
    df = spark.createDataFrame(rows, "season_year int, body string")
    assert [r.season for r in drafts.latest_season_run(df).orderBy("season_year").collect()] == ["2023-24", "2024-25"]
