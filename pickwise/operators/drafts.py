"""Draft picks: loading them from landed documents and turning them into preferences.

A user's draft says "I took this player before that one". Within one draft
(user, league, season) every earlier-round pick is preferred over every
later-round pick, weighted by the earlier round and the gap. A team drafts a
bounded number of players, so the pair self-join is bounded per draft.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pickwise import constants as K
from pickwise.functions.columns import player_features, season_label
from pickwise.sources import feeds


def draft_resolve(picks: DataFrame, directory: DataFrame) -> DataFrame:
    """Every pick gets the directory name and position, or 'id=<n>' and '?' when unknown."""
    d = directory.select(F.col("athlete_id").alias("_aid"), F.col("name").alias("_n"), F.col("position").alias("_p"))
    j = picks.join(d, picks.player_id == d._aid, "left")
    hit = F.col("_aid").isNotNull()
    return j.select(
        *picks.columns,
        F.when(hit, F.col("_n")).otherwise(F.concat(F.lit("id="), F.col("player_id").cast("string"))).alias("player_name"),
        F.when(hit, F.col("_p")).otherwise(F.lit("?")).alias("position"),
    )


def draft_rows(draft_feed: DataFrame, athlete_directory: DataFrame) -> DataFrame:
    """Draft-history rows from the latest document of each league and season."""
    latest = feeds.latest_per(
        draft_feed.select("league_id", "season_year", "fetched_at", "feed_id"),
        ["league_id", "season_year"],
        ["fetched_at", "feed_id"],
    ).select("feed_id")
    docs = draft_feed.join(latest, "feed_id", "left_semi")
    picks = feeds.draft_flatten(docs)
    named = draft_resolve(picks, feeds.player_directory(athlete_directory))
    return named.select(
        "league_id",
        season_label("season_year").alias("season"),
        "round",
        F.col("round_pick").alias("pick_number"),
        "player_id",
        "player_name",
        "position",
        F.lit(0.0).alias("fantasy_ppg_that_season"),
    )


def name_lookup(draft_history: DataFrame, players: DataFrame) -> DataFrame:
    """Picks matched to player ids by lower-cased exact name; the largest id wins a shared name."""
    names = (
        players.where(F.col("name").isNotNull())
        .groupBy(F.lower("name").alias("_key"))
        .agg(F.max("player_id").alias("player_id"))
    )
    picks = draft_history.select("pick_id", "user_id", F.lower("player_name").alias("_key"))
    return picks.join(names, "_key").select("pick_id", "user_id", "player_id")


def season_fallback(matches: DataFrame, draft_history: DataFrame, view: DataFrame) -> DataFrame:
    """Stats season per matched pick: its own season if configured and present, else the earliest configured one."""
    seasons = view.where(F.col("season").isin(*K.CONFIGURED_SEASONS)).select(
        F.col("player_id").alias("_pid"), F.col("season").alias("_season")
    )
    picks = matches.join(draft_history.select("pick_id", F.col("season").alias("_own")), "pick_id")
    j = picks.join(seasons, picks.player_id == seasons._pid)
    choice = F.struct((F.col("_season") != F.col("_own")).alias("_other"), F.col("_season").alias("s"))
    best = j.groupBy("pick_id", "player_id").agg(F.min(choice).alias("_c"))
    return best.select("pick_id", "player_id", F.col("_c.s").alias("stats_season"))


def draft_weight_reps(round_a, gap):
    """(weight, repeats) of a draft pair from the earlier round and the round gap."""
    bases = F.array(*[F.lit(b) for b in K.DRAFT_ROUND_BASE])
    base = F.when(
        (round_a >= 1) & (round_a <= len(K.DRAFT_ROUND_BASE)), F.element_at(bases, round_a.cast("int"))
    ).otherwise(F.lit(K.DRAFT_BASE_AFTER))
    w = base * F.least(gap / F.lit(float(K.DRAFT_FULL_GAP)), F.lit(1.0))
    reps = F.least(F.greatest(F.floor(w * 10), F.lit(1)), F.lit(K.DRAFT_MAX_REPS)).cast("int")
    return w, reps


def pick_features(fallback: DataFrame, draft_history: DataFrame, view: DataFrame) -> DataFrame:
    """Each matched pick with its draft key, round and the 18 features of its stats season."""
    picks = fallback.join(
        draft_history.select("pick_id", "user_id", "league_id", F.col("season").alias("draft_season"), "round"),
        "pick_id",
    )
    feats = view.select(
        F.col("player_id").alias("_pid"), F.col("season").alias("_season"), *player_features()
    )
    j = picks.join(feats, (picks.player_id == feats._pid) & (picks.stats_season == feats._season))
    return j.select("pick_id", "user_id", "league_id", "draft_season", "round", *K.PLAYER_FEATURES)


def draft_pairs(picks: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Earlier-round pick over later-round pick within each draft, with repeats by weight.

    ``keep`` names columns of the earlier pick that the pair shall have too, such as the draft's season.
    """
    a = picks.select(*[F.col(c).alias("a_" + c) for c in picks.columns])
    b = picks.select(*[F.col(c).alias("b_" + c) for c in picks.columns])
    cond = (
        (F.col("a_user_id") == F.col("b_user_id"))
        & (F.col("a_league_id") == F.col("b_league_id"))
        & (F.col("a_draft_season") == F.col("b_draft_season"))
        & (F.col("a_round") < F.col("b_round"))
    )
    j = a.join(b, cond)
    w, reps = draft_weight_reps(F.col("a_round"), (F.col("b_round") - F.col("a_round")).cast("double"))
    j = j.withColumn("_w", w).where(F.col("_w") >= K.DRAFT_MIN_WEIGHT)
    deltas = [
        (F.col("a_" + f) - F.col("b_" + f)).alias(d) for f, d in zip(K.PLAYER_FEATURES, K.DELTA_FEATURES)
    ]
    return j.select(
        F.col("a_user_id").alias("user_id"),
        F.col("a_pick_id").alias("pick_a"),
        F.col("b_pick_id").alias("pick_b"),
        reps.alias("reps"),
        *[F.col("a_" + c).alias(c) for c in keep],
        *deltas,
    )


def early_guard_share(draft_history: DataFrame) -> DataFrame:
    """Per user, share of round 1-3 picks at PG, SG or G; leaning to guards above 0.4."""
    early = F.col("round") <= K.EARLY_ROUNDS
    agg = draft_history.groupBy("user_id").agg(
        F.count_if(early).alias("early"),
        F.count_if(early & F.col("position").isin(*K.GUARD_POSITIONS)).alias("guards"),
    )
    share = F.coalesce(F.try_divide(F.col("guards").cast("double"), F.col("early").cast("double")), F.lit(0.0))
    return agg.select(
        "user_id",
        F.col("early").cast("long"),
        F.col("guards").cast("long"),
        share.alias("share"),
        (share > K.GUARD_LEAN_SHARE).alias("guard_lean"),
    )


def latest_season_run(roster_feed: DataFrame) -> DataFrame:
    """The latest unbroken run of season years with a usable roster document, within 2020-2027."""
    lo, hi = K.SEASON_RUN_YEARS
    usable = roster_feed.where(feeds.is_json_object("body")).where(
        F.from_json("body", feeds.ROSTER_SCHEMA)["teams"].isNotNull()
    )
    years = (
        usable.select(F.col("season_year").cast("int").alias("season_year"))
        .where(F.col("season_year").between(lo, hi))
        .distinct()
    )
    # At most eight years remain, so a single ordered window is cheap here.
    w = Window.orderBy("season_year")
    islands = years.withColumn("_island", F.col("season_year") - F.row_number().over(w))
    last = islands.withColumn("_last", F.max("_island").over(Window.partitionBy(F.lit(1))))
    run = last.where(F.col("_island") == F.col("_last"))
    return run.select("season_year", season_label("season_year").alias("season"))


def draft_review(draft_history: DataFrame, matches: DataFrame, fantasy_scores: DataFrame) -> DataFrame:
    """Each pick's score in its own season against the mean of all picks of that season's round.

    Picks without a known player or a score of that season stay, with nulls,
    and don't count for the mean.
    """
    scores = fantasy_scores.select("player_id", "season", F.col("fantasy_ppg").alias("season_score"))
    picks = (
        draft_history.select("pick_id", "user_id", "league_id", "season", "round")
        .join(matches.select("pick_id", "player_id"), "pick_id", "left")
        .join(scores, ["player_id", "season"], "left")
    )
    means = picks.groupBy("season", "round").agg(F.avg("season_score").alias("round_average"))
    valued = picks.join(means.withColumnsRenamed({"season": "_season", "round": "_round"}), F.col("season").eqNullSafe(F.col("_season")) & F.col("round").eqNullSafe(F.col("_round")))
    return valued.select(
        "pick_id", "user_id", "league_id", "season", "round", "player_id", "season_score", "round_average",
        F.round(F.col("season_score") - F.col("round_average"), 6).alias("value"),
    )
