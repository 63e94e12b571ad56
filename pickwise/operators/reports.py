"""Report tables and per-row derivations over the store.

Reports are ordinary DataFrames written one folder per season; formatting
(rounding, labels, blanks) is done with column expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickwise import constants as K
from pickwise.functions import columns as C
from pickwise.functions.frames import attach_row
from pickwise.operators.store import ranked

NULL_AS_ZERO_IN_EXPORT = ["fgm", "fga", "ftm", "fta", "fg3m"]


def usage_rates(view: DataFrame) -> DataFrame:
    u = C.usage(F.col("fga"), F.col("fta"), F.col("tov"))
    return view.select("player_id", "season", u.alias("usage"), C.usage_per36(u, F.col("min")).alias("usage_per36"))


def shooting_splits(view: DataFrame) -> DataFrame:
    def rate(m, a):
        return C.safe_ratio(C.zero_if_null(m), C.zero_if_null(a))

    fg, ft, fg3 = rate("fgm", "fga"), rate("ftm", "fta"), rate("fg3m", "fg3a")
    return view.select(
        "player_id",
        "season",
        C.round_half_up(fg, 3).alias("fg_rate"),
        C.round_half_up(ft, 3).alias("ft_rate"),
        C.round_half_up(fg3, 3).alias("fg3_rate"),
        C.round_half_up(fg * 100, 1).alias("fg_pct"),
        C.round_half_up(ft * 100, 1).alias("ft_pct"),
        C.round_half_up(fg3 * 100, 1).alias("fg3_pct"),
    )


def injury_classes(players: DataFrame) -> DataFrame:
    status = C.injury_status(F.col("injury_status"))
    return players.select("player_id", status.alias("status")).select(
        "player_id", "status", C.injury_class(F.col("status")).alias("class"), C.injury_tag(F.col("status")).alias("tag")
    )


def team_labels(view: DataFrame) -> DataFrame:
    return view.select(
        "player_id",
        "season",
        F.coalesce(F.col("team_abbr"), F.lit("")).alias("team"),
        C.team_record(F.col("team_wins"), F.col("team_losses"), F.col("team_abbr")).alias("record"),
        C.seed_label(F.col("team_seed"), F.col("team_conf")).alias("seed_label"),
    )


def position_codes(athlete_directory: DataFrame, players: DataFrame) -> DataFrame:
    ids = athlete_directory.select("default_position_id").distinct().select(
        F.lit("id").alias("kind"),
        F.col("default_position_id").cast("string").alias("code"),
        C.position_label(F.col("default_position_id")).alias("label"),
    )
    labels = players.where(F.col("position").isNotNull()).select("position").distinct().select(
        F.lit("label").alias("kind"), F.col("position").alias("code"), F.col("position").alias("label")
    )
    both = ids.unionByName(labels)
    return both.withColumn("ordinal", C.position_ordinal(F.col("label")))


def top_players_sample(view: DataFrame, k: int = K.SAMPLE_TOP, season: str = K.CURRENT_SEASON) -> DataFrame:
    rows = view.where(F.col("season") == season)
    top = ranked(rows, [], [F.desc_nulls_last("fantasy_ppg"), F.asc("player_id")], k, "rank")
    return top.select(
        F.col("rank").cast("int"), "player_id", "name", "position", "injury_status", "gp", "pts", "reb", "ast",
        "stl", "blk", "tov", "fg3m", "gp_prev_season", C.round_half_up(F.col("fantasy_ppg"), 1).alias("score"),
    )


def season_export(view: DataFrame, seasons: list[str] | None = None, k: int = K.EXPORT_TOP) -> DataFrame:
    """Each season's top ``k`` by score as a twenty-column report."""
    rows = view if seasons is None else view.where(F.col("season").isin(*seasons))
    top = ranked(rows, ["season"], [F.desc_nulls_last("fantasy_ppg"), F.asc("player_id")], k, "rank")

    def r1(c):
        v = C.zero_if_null(c) if c in NULL_AS_ZERO_IN_EXPORT else F.col(c)
        return C.round_half_up(v, 1).alias(c)

    fg = C.round_half_up(C.safe_ratio(C.zero_if_null("fgm"), F.col("fga")), 3)
    ft = C.round_half_up(C.safe_ratio(C.zero_if_null("ftm"), F.col("fta")), 3)
    prev = F.col("gp_prev_season")
    return top.select(
        "season",
        F.col("rank").cast("int"),
        "name",
        C.blank_to(F.col("position"), "?").alias("position"),
        C.injury_status(F.col("injury_status")).alias("injury"),
        "gp",
        C.round_half_up(F.col("fantasy_ppg"), 1).alias("score"),
        r1("pts"), r1("reb"), r1("ast"), r1("stl"), r1("blk"), r1("tov"), r1("fgm"), r1("fga"),
        fg.alias("fg_rate"),
        r1("ftm"), r1("fta"),
        ft.alias("ft_rate"),
        r1("fg3m"),
        F.when(prev == 0, F.lit(None)).otherwise(prev).cast("int").alias("gp_prev_season"),
    )


def ranking_report(ranking: DataFrame, view: DataFrame, report_date: str | None, filter_label: str = "") -> DataFrame:
    """The blended ranking with team record, seed, injury, shooting and usage columns.

    ``report_date`` is an ISO date; without one the report carries today's date.
    """
    v = view.select(
        "player_id", "season", "position", "injury_status", "team_abbr", "team_wins", "team_losses", "team_seed",
        "team_conf", "gp", "gp_prev_season", "min", "pts", "reb", "ast", "stl", "blk", "tov", "fg3m", "fg3a",
        "fgm", "fga", "ftm", "fta", "fantasy_ppg",
    )
    j = ranking.select(
        "user_id", "season", "final_rank", "player_id", "name", "stat_rank", "movement", "confidence",
        *(["filter_label"] if "filter_label" in ranking.columns else []),
    ).join(v, ["player_id", "season"])

    def r1(c):
        return C.round_half_up(C.zero_if_null(c), 1).alias(c)

    def rate(m, a):
        return C.round_half_up(C.safe_ratio(C.zero_if_null(m), C.zero_if_null(a)), 3)

    u = C.usage(F.col("fga"), F.col("fta"), F.col("tov"))
    status = C.injury_status(F.col("injury_status"))
    label = F.col("filter_label") if "filter_label" in ranking.columns else F.lit(filter_label)
    prev = F.col("gp_prev_season")
    return j.select(
        "user_id",
        "season",
        "final_rank",
        "name",
        C.blank_to(F.col("position"), "?").alias("position"),
        F.coalesce(F.col("team_abbr"), F.lit("")).alias("team"),
        C.team_record(F.col("team_wins"), F.col("team_losses"), F.col("team_abbr")).alias("record"),
        C.seed_label(F.col("team_seed"), F.col("team_conf")).alias("seed_label"),
        status.alias("injury"),
        C.round_half_up(C.zero_if_null("fantasy_ppg"), 1).alias("score"),
        r1("pts"), r1("reb"), r1("ast"), r1("stl"), r1("blk"), r1("tov"), r1("fg3m"), r1("fg3a"),
        rate("fg3m", "fg3a").alias("fg3_rate"),
        r1("fgm"), r1("fga"),
        rate("fgm", "fga").alias("fg_rate"),
        r1("ftm"), r1("fta"),
        rate("ftm", "fta").alias("ft_rate"),
        C.usage_per36(u, F.col("min")).alias("usage_per36"),
        r1("min"),
        "gp",
        F.when(prev == 0, F.lit(None)).otherwise(prev).cast("int").alias("gp_prev_season"),
        "stat_rank",
        "movement",
        "confidence",
        (F.to_date(F.lit(report_date)) if report_date else F.current_date()).alias("report_date"),
        label.alias("filter_label"),
    )


def status_summary(players: DataFrame, player_stats: DataFrame, logged: DataFrame, model_registry: DataFrame) -> DataFrame:
    """One row: players, injured players, logged choices, sorted seasons and the latest model."""
    injured = F.col("injury_status").isNotNull() & ~F.col("injury_status").isin(*K.HEALTHY_STATUSES)
    p = players.agg(F.count(F.lit(1)).alias("players"), F.count_if(injured).alias("injured"))
    c = logged.agg(F.count(F.lit(1)).alias("choices"))
    s = player_stats.agg(F.array_sort(F.collect_set("season")).alias("seasons"))
    m = model_registry.agg(
        F.max_by(
            F.struct("model_id", "trained_at", "swipe_count", "test_accuracy"), F.struct("trained_at", "model_id")
        ).alias("_m")
    ).select("_m.model_id", "_m.trained_at", "_m.swipe_count", "_m.test_accuracy")
    out = attach_row(attach_row(attach_row(p, c), s), m)
    return out.select(
        F.col("players").cast("long"), F.col("injured").cast("long"), F.col("choices").cast("long"), "seasons",
        "model_id", "trained_at", "swipe_count", "test_accuracy",
    )
