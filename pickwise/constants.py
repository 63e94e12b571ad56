"""Fixed domain values shared by every job.

These values define the results: changing one changes scores, ranks and
model features, so they are kept together and named plainly.
"""

# The season the store treats as "now"; its label and provider year.
CURRENT_SEASON = "2025-26"
CURRENT_SEASON_YEAR = 2026

# Seasons a draft pick may fall back to for its statistics, oldest first.
CONFIGURED_SEASONS = ["2020-21", "2021-22", "2022-23", "2023-24", "2024-25", "2025-26"]

# Fantasy score weights per box-score stat (points, threes made, field goals
# made and attempted, free throws made and attempted, rebounds, assists,
# steals, blocks, turnovers).
SCORE_WEIGHTS = {
    "pts": 1.0,
    "fg3m": 1.0,
    "fgm": 2.0,
    "fga": -1.0,
    "ftm": 1.0,
    "fta": -1.0,
    "reb": 1.0,
    "ast": 2.0,
    "stl": 4.0,
    "blk": 4.0,
    "tov": -2.0,
}
SCORED_STATS = list(SCORE_WEIGHTS)

# Provider stat ids of season totals, by our column name. Minutes (28) are
# already per game; games (42) are a count.
STAT_IDS = {
    "pts": "0",
    "blk": "1",
    "stl": "2",
    "ast": "3",
    "reb": "6",
    "tov": "9",
    "fgm": "13",
    "fga": "14",
    "ftm": "15",
    "fta": "16",
    "fg3m": "17",
    "fg3a": "18",
}
MINUTES_STAT_ID = "28"
GAMES_STAT_ID = "42"

# Provider position id -> label; any other id is "?".
POSITION_BY_ID = {1: "PG", 2: "SG", 3: "SF", 4: "PF", 5: "C", 6: "SG", 7: "SF", 8: "PF", 9: "C"}

# Position label -> numeric ordinal used as a model feature; others are 3.
POSITION_ORDINAL = {"PG": 1.0, "G": 1.5, "SG": 2.0, "SF": 3.0, "F": 3.5, "PF": 4.0, "C": 5.0}
DEFAULT_POSITION_ORDINAL = 3.0
BOX_POSITIONS = ["PG", "SG", "SF", "PF", "C"]
GUARD_POSITIONS = ["PG", "SG", "G"]

# Player features of the preference model, in model order, and the names of
# their winner-minus-loser differences.
PLAYER_FEATURES = [
    "pts", "reb", "ast", "stl", "blk", "tov", "fg3m", "fg3a", "fgm", "fga",
    "ftm", "fta", "usage", "min", "gp", "pos", "gp_prev_season", "team_win_pct",
]
DELTA_FEATURES = [
    "delta_pts", "delta_reb", "delta_ast", "delta_stl", "delta_blk", "delta_tov",
    "delta_fg3m", "delta_fg3a", "delta_fgm", "delta_fga", "delta_ftm", "delta_fta",
    "delta_usage", "delta_min", "delta_gp", "delta_pos", "delta_gp_prev",
    "delta_team_win_pct",
]

# Draft-pair weight base by the earlier pick's round (1..13); later rounds use
# the last value.
DRAFT_ROUND_BASE = [1.0, 0.85, 0.75, 0.65, 0.55, 0.45, 0.38, 0.30, 0.25, 0.20, 0.15, 0.12, 0.10]
DRAFT_BASE_AFTER = 0.10
DRAFT_MIN_WEIGHT = 0.05
DRAFT_FULL_GAP = 4
DRAFT_MAX_REPS = 5

# Injury statuses by class.
OUT_STATUSES = ["OUT", "INJURED_RESERVE"]
UNCERTAIN_STATUSES = ["QUESTIONABLE", "DAY_TO_DAY", "DOUBTFUL", "PROBABLE"]
HEALTHY_STATUSES = ["ACTIVE", "NORMAL", ""]

# Sizes and thresholds of the ranking, matchup, ingest and report steps.
RANK_MIN_GAMES = 10
RANK_POOL = 60
RANK_CUT = 40
NAMED_RANK_CUT = 60
BLEND_STAT_WEIGHT = 0.65
BLEND_WINS_WEIGHT = 0.35
BIG_MOVE = 3
MATCHUP_MIN_GAMES = 15
MATCHUP_POOL = 100
MATCHUP_BAND = (-20, 19)
INGEST_TOP = 200
EXPORT_TOP = 100
SAMPLE_TOP = 10
RETRAIN_EVERY = 20
MIN_TRAINING_WEIGHT = 10
CONFIDENCE_MEDIUM_AT = 20
CONFIDENCE_HIGH_AT = 40
GUARD_LEAN_SHARE = 0.4
EARLY_ROUNDS = 3
OVERWEIGHT_COEF = 0.5
UNDERWEIGHT_COEF = -0.3
SEASON_RUN_YEARS = (2020, 2027)

# Regression seasons of the statistics report.
REGRESSION_TRAIN_SEASONS = ["2022-23", "2023-24"]
REGRESSION_TEST_SEASON = "2025-26"
