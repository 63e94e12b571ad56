-- Usage per game and per 36 minutes.
WITH v AS (
  SELECT s.*, coalesce(s.fga, 0) + 0.44 * coalesce(s.fta, 0) + coalesce(s.tov, 0) AS usage
  FROM player_stats s JOIN players p USING (player_id)
  JOIN fantasy_scores f ON f.player_id = s.player_id AND f.season = s.season
)
SELECT player_id, season, usage,
       CASE WHEN coalesce(min, 0) = 0 THEN 0.0 ELSE floor(usage / min * 36 * 10 + 0.5) / 10 END AS usage_per36
FROM v
