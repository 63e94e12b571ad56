-- Every season year the feeds or the store mention, with its label.
WITH y AS (
  SELECT season_year FROM roster_feed
  UNION SELECT season_year FROM standings_feed
  UNION SELECT season_year FROM draft_feed
  UNION SELECT CAST(substr(season, 1, 4) AS INTEGER) + 1 FROM player_stats
)
SELECT CAST(season_year AS INTEGER) AS season_year,
       CAST(season_year - 1 AS VARCHAR) || '-' || lpad(CAST(season_year % 100 AS VARCHAR), 2, '0') AS season
FROM y WHERE season_year IS NOT NULL
