"""Column expressions shared by the jobs.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so
that it stays inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from pickwise import constants as K


def col_or_name(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c, digits: int) -> Column:
    """Round to ``digits`` decimals, halves upward: floor(x * 10^d + 0.5) / 10^d.

    Spark's ``round`` and DuckDB's ``round`` disagree on binary halves such as
    1.005; this form gives the same double in both engines.
    """
    scale = float(10 ** digits)
    return F.floor(col_or_name(c) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def season_label(year) -> Column:
    """Provider season year -> label: 2026 -> '2025-26', 2000 -> '1999-00'."""
    y = col_or_name(year)
    return F.format_string("%d-%02d", y - 1, F.pmod(y, F.lit(100)))


def season_end_year(label) -> Column:
    """Season label -> provider year: '2025-26' -> 2026."""
    return (F.substring(col_or_name(label), 1, 4).try_cast("int") + 1).cast("int")


def position_label(position_id) -> Column:
    """Provider position id -> label; ids outside 1..9 (or null) give '?'."""
    pid = col_or_name(position_id).cast("long")
    mapping = F.create_map(*[x for k, v in K.POSITION_BY_ID.items() for x in (F.lit(k).cast("long"), F.lit(v))])
    return F.coalesce(F.try_element_at(mapping, pid), F.lit("?"))


def position_ordinal(label) -> Column:
    """Stored position label -> model ordinal (exact, case-sensitive; others 3)."""
    lab = col_or_name(label)
    mapping = F.create_map(*[x for k, v in K.POSITION_ORDINAL.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(mapping, lab), F.lit(K.DEFAULT_POSITION_ORDINAL))


def fantasy_score(values: dict[str, Column]) -> Column:
    """Weighted sum of the eleven scored stats (unrounded)."""
    terms = [values[s] * F.lit(w) for s, w in K.SCORE_WEIGHTS.items()]
    return reduce(lambda a, b: a + b, terms)


def zero_if_null(c) -> Column:
    return F.coalesce(col_or_name(c).cast("double"), F.lit(0.0))


def safe_ratio(num, den) -> Column:
    """num / den, or 0.0 when the divisor is 0 or null."""
    return F.coalesce(F.try_divide(col_or_name(num), col_or_name(den)), F.lit(0.0))


def usage(fga, fta, tov) -> Column:
    """Possessions used per game: fga + 0.44 fta + tov, nulls as 0."""
    return zero_if_null(fga) + F.lit(0.44) * zero_if_null(fta) + zero_if_null(tov)


def usage_per36(usage_col, minutes) -> Column:
    """Usage scaled to 36 minutes, 1 dp; 0 without minutes."""
    m = zero_if_null(minutes)
    return F.when(m == 0, F.lit(0.0)).otherwise(round_half_up(col_or_name(usage_col) / m * F.lit(36.0), 1))


def injury_status(raw) -> Column:
    """Upper-cased status; 'ACTIVE' when null or empty (no trimming)."""
    r = col_or_name(raw)
    return F.when(r.isNull() | (r == ""), F.lit("ACTIVE")).otherwise(F.upper(r))


def injury_class(status) -> Column:
    s = col_or_name(status)
    return (
        F.when(s.isin(*K.OUT_STATUSES), F.lit("OUT"))
        .when(s.isin(*K.UNCERTAIN_STATUSES), F.lit("UNCERTAIN"))
        .otherwise(F.lit("OK"))
    )


def injury_tag(status) -> Column:
    s = col_or_name(status)
    return (
        F.when(s.contains("OUT"), F.lit("OUT"))
        .when(s.contains("QUEST") | s.contains("DAY") | s.contains("DOUBT"), F.lit("Q"))
        .otherwise(F.lit(""))
    )


def team_record(wins, losses, abbr) -> Column:
    a = F.coalesce(col_or_name(abbr), F.lit(""))
    rec = F.format_string(
        "%d-%d", F.coalesce(col_or_name(wins), F.lit(0)), F.coalesce(col_or_name(losses), F.lit(0))
    )
    return F.when(a != "", rec).otherwise(F.lit(""))


def seed_label(seed, conf) -> Column:
    s = F.coalesce(col_or_name(seed), F.lit(0))
    c = F.coalesce(col_or_name(conf), F.lit(""))
    return F.when(s != 0, F.format_string("#%d %s", s, F.substring(c, 1, 1))).otherwise(F.lit(""))


def sigmoid(x) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-col_or_name(x)))


def movement_label(diff) -> Column:
    d = col_or_name(diff)
    return (
        F.when(d > 0, F.format_string("+%d", d))
        .when(d < 0, F.format_string("-%d", F.abs(d)))
        .otherwise(F.lit(""))
    )


def blank_to(c, default: str) -> Column:
    x = col_or_name(c)
    return F.when(x.isNull() | (x == ""), F.lit(default)).otherwise(x)


def player_features(prefix: str = "") -> list[Column]:
    """The 18 model features of a view row, nulls as 0, named by ``PLAYER_FEATURES``.

    ``prefix`` selects columns of a joined side such as ``"a_"``.
    """
    p = prefix

    def v(name):
        return zero_if_null(F.col(p + name))

    values = {
        "pts": v("pts"),
        "reb": v("reb"),
        "ast": v("ast"),
        "stl": v("stl"),
        "blk": v("blk"),
        "tov": v("tov"),
        "fg3m": v("fg3m"),
        "fg3a": v("fg3a"),
        "fgm": v("fgm"),
        "fga": v("fga"),
        "ftm": v("ftm"),
        "fta": v("fta"),
        "usage": usage(F.col(p + "fga"), F.col(p + "fta"), F.col(p + "tov")),
        "min": v("min"),
        "gp": v("gp"),
        "pos": position_ordinal(F.col(p + "position")),
        "gp_prev_season": v("gp_prev_season"),
        "team_win_pct": v("team_win_pct"),
    }
    return [values[f].alias(f) for f in K.PLAYER_FEATURES]
