"""Jobs over the player-season store: views, pools, derived columns, reports and statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise import constants as K
from pickwise.functions.frames import union_all
from pickwise.operators import analysis, forecast, reports, store
from pickwise.operators.choices import logged_choices
from pickwise.operators.ingest import season_years_of_feeds
from pickwise.plans.common import output_dir, sub, tables, view, write_and_read, write_table
from pickwise.session import work_area


def player_season_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stats joined with player attributes and scores: the base of ranking, training and reports."""
    return view(tables(spark, tables_dir))


def season_top_k(spark: SparkSession, tables_dir: str, k: int = K.EXPORT_TOP) -> DataFrame:
    """Top ``k`` players by score in every season."""
    return store.season_top_k(view(tables(spark, tables_dir)), k)


def stat_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per season the statistical pool: at least 10 games, ranked by score, cut to 60."""
    pool = store.stat_rank(view(tables(spark, tables_dir)))
    return pool.select("season", "stat_rank", "player_id", F.col("fantasy_ppg").alias("score"))


def eligible_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which player-seasons ranking, matchups and the regression may use."""
    return store.eligible_rows(view(tables(spark, tables_dir)))


def prior_season_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games of the immediately preceding season per player-season, 0 after a gap."""
    return store.prior_season_games(tables(spark, tables_dir).player_stats)


def top_players_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best players of the current season, a quick look at the store."""
    return reports.top_players_sample(view(tables(spark, tables_dir)))


def season_export(
    spark: SparkSession, tables_dir: str, seasons: list[str] | None = None, out_dir: str | None = None
) -> DataFrame:
    """Each season's top 100 as a twenty-column report, written one folder per season."""
    df = reports.season_export(view(tables(spark, tables_dir)), seasons)
    path = sub(output_dir(spark, "season_export", out_dir), "season_export")
    return write_and_read(spark, df, path, ["season"])


def usage_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Possessions used per game and per 36 minutes for every player-season."""
    return reports.usage_rates(view(tables(spark, tables_dir)))


def shooting_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field-goal, free-throw and three-point rates for every player-season."""
    return reports.shooting_splits(view(tables(spark, tables_dir)))


def injury_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised injury status, its class and short tag for every player."""
    return reports.injury_classes(tables(spark, tables_dir).players)


def team_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team record and seed labels for every player-season."""
    return reports.team_labels(view(tables(spark, tables_dir)))


def position_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider position ids and stored labels with their model ordinals."""
    t = tables(spark, tables_dir)
    return reports.position_codes(t.athlete_directory, t.players)


def season_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every season year the feeds or the store mention, with its label."""
    t = tables(spark, tables_dir)
    from pickwise.functions.columns import season_end_year

    stored = t.player_stats.select(season_end_year("season").alias("season_year")).where(
        F.col("season_year").isNotNull()
    )
    return season_years_of_feeds(t.roster_feed, t.standings_feed, t.draft_feed, stored)


def status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row describing the store: players, injuries, logged choices, seasons, latest model."""
    t = tables(spark, tables_dir)
    return reports.status_summary(t.players, t.player_stats, logged_choices(t.choices), t.model_registry)


def approx_position_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate score quartiles per season and position from mergeable sketches."""
    return analysis.approx_position_quartiles(view(tables(spark, tables_dir)))


def position_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot statistics of current-season scores per position."""
    return analysis.position_box_stats(view(tables(spark, tables_dir)))


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlations of the eleven scored stats and the score over complete rows."""
    return analysis.correlation_matrix(store.regression_rows(view(tables(spark, tables_dir))))


def score_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least squares of score on the stats: trained on two past seasons, tested on the current one."""
    rows = store.regression_rows(view(tables(spark, tables_dir)))
    summary, _ = analysis.score_regression(spark, rows)
    return summary


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The score regression over all seasons with coefficients ranked by magnitude."""
    return analysis.feature_importance(spark, store.regression_rows(view(tables(spark, tables_dir))))


def predicted_vs_actual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current-season predictions against actual scores, with the padded plot range."""
    rows = store.regression_rows(view(tables(spark, tables_dir)))
    _, fitted = analysis.score_regression(spark, rows)
    return analysis.predicted_vs_actual(rows, fitted)


def season_forecast(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every current player's forecast score for the coming season.

    Also writes the table ``forecast_error``: how far such a forecast, made a
    year earlier, would have been off on the current season.
    """
    work_area(spark)
    rows = store.regression_rows(view(tables(spark, tables_dir)))
    pairs = forecast.season_pairs(rows).checkpoint()
    write_table(forecast.forecast_error(pairs), sub(output_dir(spark, "season_forecast", out_dir), "forecast_error"))
    return forecast.season_forecast(rows, pairs)


def _measures(df: DataFrame, section: str, item: Column, other: Column, names: list[str]) -> DataFrame:
    """One row for each named number column: (section, item, other, measure, value)."""
    entries = [F.struct(F.lit(n).alias("measure"), F.col(n).cast("double").alias("value")) for n in names]
    rows = df.select(F.lit(section).alias("section"), item.alias("item"), other.alias("other"), F.explode(F.array(*entries)).alias("e"))
    return rows.select("section", "item", "other", "e.*")


def stat_model_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All statistics sections in one long table of numbers: (section, item, other, measure, value).

    Sections: regression (its fit and coefficients), importance,
    predicted_vs_actual with its plot_range, correlation and position_box, which
    has a row for each outlier.
    """
    work_area(spark)
    v = view(tables(spark, tables_dir))
    rows = store.regression_rows(v).checkpoint()
    none = F.lit("")
    summary, fitted = analysis.score_regression(spark, rows)
    coefficients = summary.select(F.explode("coefficients").alias("c")).select("c.*")
    compared = analysis.predicted_vs_actual(rows, fitted)
    plot_range = compared.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    box = analysis.position_box_stats(v).checkpoint()
    outliers = box.select("position", F.explode("outliers").alias("outlier"))
    position = F.coalesce(F.col("position"), none)
    return union_all(
        [
            _measures(summary, "regression", none, none, ["train_rows", "test_rows", "train_r2", "test_rmse"]),
            _measures(coefficients, "regression", F.col("feature"), none, ["coef"]),
            _measures(analysis.feature_importance(spark, rows), "importance", F.col("feature"), none, ["coef", "rank"]),
            _measures(compared, "predicted_vs_actual", F.col("player_id").cast("string"), position, ["predicted", "actual"]),
            _measures(plot_range, "plot_range", none, none, ["lo", "hi"]),
            _measures(analysis.correlation_matrix(rows), "correlation", F.col("x"), F.col("y"), ["r"]),
            _measures(box, "position_box", position, none, ["n", "q1", "median", "q3", "whisker_low", "whisker_high"]),
            _measures(outliers, "position_box", position, none, ["outlier"]),
        ]
    )
