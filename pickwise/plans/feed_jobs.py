"""Jobs over landed provider documents: flattening, scoring, loading into the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.operators import drafts, form, ingest, store
from pickwise.plans.common import output_dir, sub, tables, write_and_read, write_table
from pickwise.sources import feeds
from pickwise.sources.snapshots import read_snapshot, write_snapshot
from pickwise.sources.tables import table_path


def roster_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per athlete per roster document; the first copy of an id wins, then blank names drop."""
    return feeds.roster_flatten(tables(spark, tables_dir).roster_feed)


def first_seen_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per roster document and athlete id: where it first appears and how often."""
    return feeds.first_seen(feeds.roster_documents(tables(spark, tables_dir).roster_feed))


def stat_split_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full-season actual stats of each kept roster row, one row per stat id."""
    rows = feeds.roster_entries(feeds.roster_documents(tables(spark, tables_dir).roster_feed))
    return feeds.stat_split_select(rows)


def per_game_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-game rates of every kept roster row with games."""
    rows = feeds.roster_entries(feeds.roster_documents(tables(spark, tables_dir).roster_feed))
    return feeds.per_game_rates(rows).select(
        "feed_id", "player_id", "season", "gp", "min", "pts", "reb", "ast", "stl", "blk", "tov",
        "fgm", "fga", "ftm", "fta", "fg3m", "fg3a",
    )


def weighted_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fantasy score per game (from unrounded rates) and for the season, per roster row."""
    scored = ingest.scored_rows(tables(spark, tables_dir).roster_feed)
    return scored.select("feed_id", "player_id", "season", "gp", "score", "total")


def player_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player and season the score per game between one landed roster document and the next."""
    return form.player_form(form.observations(tables(spark, tables_dir).roster_feed))


def standings_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One team record per standings document and team."""
    return feeds.standings_flatten(tables(spark, tables_dir).standings_feed).drop("fetched_at")


def standings_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster rows with their team's record from that season's latest standings."""
    t = tables(spark, tables_dir)
    rows = ingest.standings_enrich(ingest.scored_rows(t.roster_feed), t.standings_feed)
    return rows.select(
        "feed_id", "player_id", "team_abbr", "team_conf", "team_wins", "team_losses", "team_win_pct",
        "team_seed", "matched",
    )


def draft_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per pick of each league's own team."""
    return feeds.draft_flatten(tables(spark, tables_dir).draft_feed).drop("fetched_at")


def player_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Athlete id to display name and position, the latest listing winning."""
    return feeds.player_directory(tables(spark, tables_dir).athlete_directory)


def draft_resolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every own-team pick with a directory name and position, or a placeholder."""
    t = tables(spark, tables_dir)
    picks = feeds.draft_flatten(t.draft_feed)
    named = drafts.draft_resolve(picks, feeds.player_directory(t.athlete_directory))
    return named.select("feed_id", "pick_order", "player_id", "player_name", "position")


def latest_season_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest unbroken run of seasons with usable roster documents."""
    return drafts.latest_season_run(tables(spark, tables_dir).roster_feed)


def keyed_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None, stored: str | None = None) -> DataFrame:
    """Fantasy scores after merging the latest landed score of each player-season.

    The seasons with landed scores are read, merged and written as a new
    snapshot in a fresh folder, which points to ``stored`` for all others.
    ``stored`` is the path of the score table or of an earlier snapshot of it.
    """
    t = tables(spark, tables_dir)
    stored = stored or table_path(t.folder, "fantasy_scores")
    incoming = ingest.incoming_scores(ingest.scored_rows(t.roster_feed)).cache()
    seasons = [r.season for r in incoming.select("season").distinct().collect()]
    merged = ingest.merge_scores(read_snapshot(spark, stored, seasons), incoming)
    path = sub(output_dir(spark, "keyed_upsert", out_dir), "fantasy_scores")
    write_snapshot(spark, merged, seasons, stored, path)
    incoming.unpersist()
    return read_snapshot(spark, path).select(*store.SCORE_COLUMNS)


def player_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players refreshed from landed rosters and standings."""
    t = tables(spark, tables_dir)
    return ingest.player_dimension(ingest.scored_rows(t.roster_feed), t.standings_feed, t.players)


def ingest_seasons(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load landed rosters and standings into a new store snapshot; returns the new player_stats.

    Writes player_stats, fantasy_scores and players as a new snapshot, plus a
    one-row report of skipped bodies and rows without a team record. Output
    paths are fresh, so a rerun or restart rewrites the same result.
    """
    t = tables(spark, tables_dir)
    out = output_dir(spark, "ingest_seasons", out_dir)
    scored = ingest.scored_rows(t.roster_feed).cache()
    candidates = ingest.ingest_candidates(scored, t.standings_feed).cache()
    write_table(_ingest_report(t.roster_feed, candidates), sub(out, "report"))
    scores = ingest.merge_scores(
        t.fantasy_scores,
        ingest.latest_candidate(candidates.select("player_id", "season", "fetched_at", "feed_id", "score", "total")).select(
            "player_id", "season", F.col("score").alias("fantasy_ppg"), F.col("total").alias("fantasy_total")
        ),
    )
    write_table(scores, sub(out, "fantasy_scores"), ["season"])
    write_table(ingest.player_dimension(scored, t.standings_feed, t.players), sub(out, "players"))
    stats = ingest.merge_stats(t.player_stats, candidates)
    result = write_and_read(spark, stats, sub(out, "player_stats"), ["season"])
    scored.unpersist()
    candidates.unpersist()
    return result


def _ingest_report(roster_feed: DataFrame, candidates: DataFrame) -> DataFrame:
    from pickwise.functions.frames import attach_row

    unmatched = candidates.agg(F.count_if(~F.col("matched")).alias("rows_without_team"))
    return attach_row(feeds.count_non_objects(roster_feed), unmatched)


def load_drafts(
    spark: SparkSession, tables_dir: str, mode: str = "replace", existing: DataFrame | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Draft-history rows for each league's own team from the latest draft documents.

    ``replace`` writes only the new rows. ``append`` adds them to ``existing``,
    by default the stored draft history, which keeps all its rows and columns;
    the new rows get unused pick_ids and no user. With no draft found the table
    is left alone (nothing is written and ``existing`` is returned).
    """
    t = tables(spark, tables_dir)
    rows = drafts.draft_rows(t.draft_feed, t.athlete_directory)
    if mode == "append" and existing is None:
        existing = t.draft_history
    if rows.isEmpty():
        return existing if existing is not None else rows
    if mode == "append":
        if "pick_id" in existing.columns:
            last = existing.agg(F.max("pick_id")).first()[0] or 0
            rows = rows.withColumn("pick_id", F.monotonically_increasing_id() + last + 1)
        rows = existing.unionByName(rows, allowMissingColumns=True)
    path = sub(output_dir(spark, "load_drafts", out_dir), "draft_history")
    return write_and_read(spark, rows, path)
