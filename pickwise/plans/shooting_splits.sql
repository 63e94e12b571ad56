-- Shooting rates (3 dp) and percentages (1 dp), 0 without attempts.
WITH v AS (
  SELECT s.player_id, s.season,
    CASE WHEN coalesce(s.fga, 0) = 0 THEN 0.0 ELSE coalesce(s.fgm, 0) / s.fga END AS fg,
    CASE WHEN coalesce(s.fta, 0) = 0 THEN 0.0 ELSE coalesce(s.ftm, 0) / s.fta END AS ft,
    CASE WHEN coalesce(s.fg3a, 0) = 0 THEN 0.0 ELSE coalesce(s.fg3m, 0) / s.fg3a END AS fg3
  FROM player_stats s JOIN players p USING (player_id)
  JOIN fantasy_scores f ON f.player_id = s.player_id AND f.season = s.season
)
SELECT player_id, season,
  floor(fg * 1000 + 0.5) / 1000 AS fg_rate, floor(ft * 1000 + 0.5) / 1000 AS ft_rate,
  floor(fg3 * 1000 + 0.5) / 1000 AS fg3_rate,
  floor(fg * 100 * 10 + 0.5) / 10 AS fg_pct, floor(ft * 100 * 10 + 0.5) / 10 AS ft_pct,
  floor(fg3 * 100 * 10 + 0.5) / 10 AS fg3_pct
FROM v
