-- Games of the season whose end year is exactly one less, 0 otherwise.
SELECT c.player_id, c.season, CAST(coalesce(p.gp, 0) AS INTEGER) AS gp_prev_season
FROM player_stats c
LEFT JOIN player_stats p
  ON p.player_id = c.player_id
 AND CAST(substr(p.season, 1, 4) AS INTEGER) + 1 = CAST(substr(c.season, 1, 4) AS INTEGER)
