"""Landed provider documents -> flat rows.

Bodies are JSON text. They are parsed with explicit schemas (never inferred)
and walked with higher-order array functions inside each row, so a document
is flattened without any shuffle; only repeated copies of one document need
a keyed de-duplication. A body counts only when it is a JSON object:
``json_object_keys`` is null for invalid, cut-off or non-object text, which
``from_json`` alone would partly accept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pickwise import constants as K
from pickwise.functions.columns import position_label, season_label

_STAT_ENTRY = T.StructType(
    [
        T.StructField("statSplitTypeId", T.LongType()),
        T.StructField("statSourceId", T.LongType()),
        T.StructField("scoringPeriodId", T.LongType()),
        T.StructField("stats", T.MapType(T.StringType(), T.DoubleType())),
    ]
)
_PLAYER = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("fullName", T.StringType()),
        T.StructField("defaultPositionId", T.LongType()),
        T.StructField("injuryStatus", T.StringType()),
        T.StructField("proTeamId", T.LongType()),
        T.StructField("stats", T.ArrayType(_STAT_ENTRY)),
    ]
)
ROSTER_SCHEMA = T.StructType(
    [
        T.StructField("seasonId", T.LongType()),
        T.StructField(
            "teams",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("id", T.LongType()),
                        T.StructField(
                            "roster",
                            T.StructType(
                                [
                                    T.StructField(
                                        "entries",
                                        T.ArrayType(
                                            T.StructType(
                                                [
                                                    T.StructField(
                                                        "playerPoolEntry",
                                                        T.StructType([T.StructField("player", _PLAYER)]),
                                                    )
                                                ]
                                            )
                                        ),
                                    )
                                ]
                            ),
                        ),
                    ]
                )
            ),
        ),
    ]
)

# Numbers are read as text and converted with try_cast, so a stray string
# value costs one stat instead of the whole document.
STANDINGS_SCHEMA = T.StructType(
    [
        T.StructField(
            "children",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("name", T.StringType()),
                        T.StructField(
                            "standings",
                            T.StructType(
                                [
                                    T.StructField(
                                        "entries",
                                        T.ArrayType(
                                            T.StructType(
                                                [
                                                    T.StructField(
                                                        "team",
                                                        T.StructType(
                                                            [
                                                                T.StructField("id", T.StringType()),
                                                                T.StructField("abbreviation", T.StringType()),
                                                            ]
                                                        ),
                                                    ),
                                                    T.StructField(
                                                        "stats",
                                                        T.ArrayType(
                                                            T.StructType(
                                                                [
                                                                    T.StructField("name", T.StringType()),
                                                                    T.StructField("value", T.StringType()),
                                                                    T.StructField("displayValue", T.StringType()),
                                                                ]
                                                            )
                                                        ),
                                                    ),
                                                ]
                                            )
                                        ),
                                    )
                                ]
                            ),
                        ),
                    ]
                )
            ),
        )
    ]
)

DRAFT_SCHEMA = T.StructType(
    [
        T.StructField("seasonId", T.LongType()),
        T.StructField(
            "draftDetail",
            T.StructType(
                [
                    T.StructField("drafted", T.BooleanType()),
                    T.StructField(
                        "picks",
                        T.ArrayType(
                            T.StructType(
                                [
                                    T.StructField("playerId", T.LongType()),
                                    T.StructField("teamId", T.LongType()),
                                    T.StructField("roundId", T.LongType()),
                                    T.StructField("roundPickNumber", T.LongType()),
                                ]
                            )
                        ),
                    ),
                ]
            ),
        ),
    ]
)


def is_json_object(body) -> Column:
    """True when the text is a complete JSON object."""
    b = F.col(body) if isinstance(body, str) else body
    return F.json_object_keys(b).isNotNull()


def count_non_objects(feed: DataFrame) -> DataFrame:
    """One row: how many distinct documents have a body that is not a JSON object."""
    docs = feed.select("feed_id", "body").dropDuplicates(["feed_id"])
    return docs.agg(F.count_if(~is_json_object("body")).alias("non_object_bodies"))


def _blank(c: Column) -> Column:
    """True when text is null or only white space."""
    return c.isNull() | (F.regexp_replace(c, r"^\s+|\s+$", "") == "")


def strip_ws(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _full_season_stats(stats: Column) -> Column:
    """The stats map of the first entry whose split, source and period ids are all 0."""
    chosen = F.filter(
        stats,
        lambda s: (s["statSplitTypeId"] == 0) & (s["statSourceId"] == 0) & (s["scoringPeriodId"] == 0),
    )
    return F.get(chosen, 0)["stats"]


def roster_documents(roster_feed: DataFrame) -> DataFrame:
    """One row per distinct roster document, its listed entries in document order.

    Listed entries are those with a present, non-zero player id, across teams
    then entries. Each entry carries ``listed_order`` (1-based), whether it is
    the first entry of its id in the document, and how often the id occurs.
    """
    docs = roster_feed.where(is_json_object("body")).select(
        "feed_id",
        "league_id",
        "season_year",
        "fetched_at",
        F.from_json("body", ROSTER_SCHEMA).alias("doc"),
    )
    all_entries = F.flatten(
        F.transform(
            F.coalesce(F.col("doc.teams"), F.array()),
            lambda t: F.transform(
                F.coalesce(t["roster"]["entries"], F.array()),
                lambda e: F.struct(t["id"].alias("team_id"), e["playerPoolEntry"]["player"].alias("player")),
            ),
        )
    )
    listed = F.filter(all_entries, lambda e: e["player"]["id"].isNotNull() & (e["player"]["id"] != 0))
    docs = docs.select("feed_id", "league_id", "season_year", "fetched_at", listed.alias("listed"))
    ids = F.transform(F.col("listed"), lambda p: p["player"]["id"])
    entries = F.transform(
        F.col("listed"),
        lambda p, i: F.struct(
            p["team_id"].alias("team_id"),
            (i + 1).cast("int").alias("listed_order"),
            p["player"]["id"].alias("player_id"),
            p["player"]["fullName"].alias("full_name"),
            p["player"]["defaultPositionId"].alias("position_id"),
            p["player"]["injuryStatus"].alias("injury_raw"),
            p["player"]["proTeamId"].alias("pro_team_raw"),
            _full_season_stats(p["player"]["stats"]).alias("season_stats"),
            (F.array_position(ids, p["player"]["id"]) == i + 1).alias("is_first"),
            F.size(F.filter(ids, lambda x: x == p["player"]["id"])).cast("int").alias("occurrences"),
        ),
    )
    docs = docs.select("feed_id", "league_id", "season_year", "fetched_at", entries.alias("entries"))
    # Copies of one document (same feed_id) are identical; keep one.
    return docs.dropDuplicates(["feed_id"])


def first_seen(roster_docs: DataFrame) -> DataFrame:
    """Per document and athlete id, the first listed entry and the number of copies."""
    e = roster_docs.select("feed_id", F.explode("entries").alias("e")).where("e.is_first")
    return e.select(
        "feed_id",
        F.col("e.player_id").alias("player_id"),
        F.col("e.listed_order").alias("first_order"),
        F.col("e.occurrences").alias("occurrences"),
        _blank(F.col("e.full_name")).alias("first_name_blank"),
    )


def roster_entries(roster_docs: DataFrame) -> DataFrame:
    """Kept roster rows: the first entry of each id, then only those with a name.

    ``doc_order`` numbers the kept entries of a document from 1. The selected
    full-season stats map rides along as ``season_stats`` for later steps.
    """
    kept = F.filter(
        "entries", lambda e: e["is_first"] & ~_blank(e["full_name"])
    )
    rows = roster_docs.select(
        "feed_id", "league_id", "season_year", "fetched_at", F.posexplode(kept).alias("pos", "e")
    )
    injury = F.col("e.injury_raw")
    return rows.select(
        "feed_id",
        "league_id",
        "season_year",
        "fetched_at",
        F.col("e.player_id").alias("player_id"),
        strip_ws(F.col("e.full_name")).alias("name"),
        position_label(F.col("e.position_id")).alias("position"),
        F.when(injury.isNull() | (injury == ""), F.lit("ACTIVE")).otherwise(injury).alias("injury_status"),
        F.coalesce(F.col("e.pro_team_raw"), F.lit(0)).cast("int").alias("pro_team_id"),
        (F.col("pos") + 1).cast("int").alias("doc_order"),
        F.col("e.team_id").cast("int").alias("team_id"),
        F.col("e.season_stats").alias("season_stats"),
    )


def roster_flatten(roster_feed: DataFrame) -> DataFrame:
    rows = roster_entries(roster_documents(roster_feed))
    return rows.select(
        "feed_id", "season_year", "fetched_at", "player_id", "name", "position",
        "injury_status", "pro_team_id", "doc_order",
    )


def stat_split_select(roster_rows: DataFrame) -> DataFrame:
    """One row per stat of each kept athlete's full-season entry."""
    return roster_rows.select(
        "feed_id", "player_id", F.explode("season_stats").alias("stat_id", "value")
    )


def per_game_rates(roster_rows: DataFrame, keep_totals: bool = False, also: tuple[str, ...] = ()) -> DataFrame:
    """Season totals -> per-game rates (2 dp), minutes (1 dp); drops rows without games.

    With ``keep_totals`` the unrounded per-game values are kept as ``raw_<stat>``
    for scoring, which must not use the rounded rates. ``also`` names further
    columns of the rows to keep.
    """
    from pickwise.functions.columns import round_half_up

    stats = F.coalesce(F.col("season_stats"), F.create_map().cast("map<string,double>"))

    def total(stat_id: str) -> Column:
        return F.coalesce(F.try_element_at(stats, F.lit(stat_id)), F.lit(0.0))

    gp = total(K.GAMES_STAT_ID).cast("int")
    base = roster_rows.withColumn("gp", gp).where(F.col("gp") != 0)
    cols = [
        "feed_id", "league_id", "season_year", "fetched_at", "player_id", "name", "position",
        "injury_status", "pro_team_id", "doc_order", *also,
        season_label(F.col("season_year")).alias("season"),
        "gp",
        round_half_up(total(K.MINUTES_STAT_ID), 1).alias("min"),
    ]
    raw = {s: total(i) / F.col("gp") for s, i in K.STAT_IDS.items()}
    cols += [round_half_up(raw[s], 2).alias(s) for s in K.STAT_IDS]
    if keep_totals:
        cols += [raw[s].alias("raw_" + s) for s in K.STAT_IDS]
    return base.select(*cols)


def weighted_score(rates: DataFrame) -> DataFrame:
    """Adds ``score`` (2 dp, from unrounded rates) and ``total`` (rounded score x games, 1 dp)."""
    from pickwise.functions.columns import fantasy_score, round_half_up

    raw = {s: F.col("raw_" + s) for s in K.SCORED_STATS}
    scored = rates.withColumn("score", round_half_up(fantasy_score(raw), 2))
    return scored.withColumn("total", round_half_up(F.col("score") * F.col("gp"), 1))


def _stat_number(stats: Column, name: str) -> Column:
    """Last usable number of a named stat: value, else a numeric displayValue."""
    usable = F.filter(
        F.transform(
            stats,
            lambda s: F.struct(
                s["name"].alias("name"),
                F.coalesce(s["value"].try_cast("double"), s["displayValue"].try_cast("double")).alias("v"),
            ),
        ),
        lambda s: (s["name"] == name) & s["v"].isNotNull(),
    )
    return F.try_element_at(usable, F.lit(-1))["v"]


def standings_flatten(standings_feed: DataFrame) -> DataFrame:
    """One team record per standings document and team; the team's last entry wins."""
    from pickwise.functions.columns import round_half_up

    docs = standings_feed.where(is_json_object("body")).select(
        "feed_id", "season_year", "fetched_at", F.from_json("body", STANDINGS_SCHEMA).alias("doc")
    )
    entries = F.flatten(
        F.transform(
            F.coalesce(F.col("doc.children"), F.array()),
            lambda c: F.transform(
                F.coalesce(c["standings"]["entries"], F.array()),
                lambda e: F.struct(
                    F.when(F.coalesce(c["name"], F.lit("")).contains("East"), F.lit("East"))
                    .otherwise(F.lit("West"))
                    .alias("conf"),
                    e.alias("e"),
                ),
            ),
        )
    )
    rows = docs.select("feed_id", "season_year", "fetched_at", F.posexplode(entries).alias("pos", "x"))
    stats = F.col("x.e.stats")
    rows = rows.select(
        "feed_id",
        "season_year",
        "fetched_at",
        "pos",
        F.col("x.e.team.id").try_cast("int").alias("team_id"),
        F.coalesce(F.col("x.e.team.abbreviation"), F.lit("?")).alias("abbr"),
        F.col("x.conf").alias("conf"),
        F.coalesce(_stat_number(stats, "wins"), F.lit(0.0)).cast("int").alias("wins"),
        F.coalesce(_stat_number(stats, "losses"), F.lit(0.0)).cast("int").alias("losses"),
        F.coalesce(round_half_up(_stat_number(stats, "winPercent"), 3), F.lit(0.5)).alias("win_pct"),
        F.coalesce(_stat_number(stats, "playoffSeed"), F.lit(0.0)).cast("int").alias("seed"),
    ).where(F.col("team_id").isNotNull() & (F.col("team_id") != 0))
    last = rows.groupBy("feed_id", "team_id").agg(
        F.max_by(
            F.struct("season_year", "fetched_at", "abbr", "conf", "wins", "losses", "win_pct", "seed"),
            F.col("pos"),
        ).alias("r")
    )
    return last.select(
        "feed_id",
        F.col("r.season_year").alias("season_year"),
        "team_id",
        F.col("r.abbr").alias("abbr"),
        F.col("r.conf").alias("conf"),
        F.col("r.wins").alias("wins"),
        F.col("r.losses").alias("losses"),
        F.col("r.win_pct").alias("win_pct"),
        F.col("r.seed").alias("seed"),
        F.col("r.fetched_at").alias("fetched_at"),
    )


def latest_per(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The row with the largest ``order`` tuple per ``keys`` (an aggregate, so skew-safe)."""
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*others), F.struct(*order)).alias("_r"))
    return picked.select(*keys, *[F.col("_r." + c).alias(c) for c in others])


def latest_standings(standings_feed: DataFrame) -> DataFrame:
    """Team records of the latest standings document of each season year. Only these documents are parsed."""
    docs = standings_feed.select("feed_id", "season_year", "fetched_at")
    latest = latest_per(docs, ["season_year"], ["fetched_at", "feed_id"]).select("feed_id")
    return standings_flatten(standings_feed.join(latest, "feed_id", "left_semi")).drop("fetched_at")


def draft_flatten(draft_feed: DataFrame) -> DataFrame:
    """One row per pick of the league's own team, in document order."""
    docs = draft_feed.where(is_json_object("body")).select(
        "feed_id", "league_id", "season_year", "my_team_id", "fetched_at",
        F.from_json("body", DRAFT_SCHEMA).alias("doc"),
    )
    rows = docs.select(
        "feed_id", "league_id", "season_year", "my_team_id", "fetched_at",
        F.posexplode(F.col("doc.draftDetail.picks")).alias("pos", "p"),
    ).where(F.col("p.teamId") == F.col("my_team_id"))
    return rows.select(
        "feed_id",
        "league_id",
        "season_year",
        (F.col("pos") + 1).cast("int").alias("pick_order"),
        F.col("p.playerId").alias("player_id"),
        F.col("p.teamId").cast("int").alias("team_id"),
        F.col("p.roundId").cast("int").alias("round"),
        F.col("p.roundPickNumber").cast("int").alias("round_pick"),
        "fetched_at",
    )


def player_directory(athlete_directory: DataFrame) -> DataFrame:
    """Athlete id -> display name and position, from the athlete's latest listing."""
    last = athlete_directory.groupBy("athlete_id").agg(
        F.max_by(F.struct("first_name", "last_name", "default_position_id"), F.col("entry_seq")).alias("r")
    )
    name = strip_ws(
        F.concat(F.coalesce(F.col("r.first_name"), F.lit("")), F.lit(" "), F.coalesce(F.col("r.last_name"), F.lit("")))
    )
    return last.select(
        "athlete_id", name.alias("name"), position_label(F.col("r.default_position_id")).alias("position")
    )
