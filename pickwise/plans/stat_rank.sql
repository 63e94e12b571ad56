-- Per season the pool of players with at least 10 games, by score, cut to 60.
WITH v AS (
  SELECT s.season, s.player_id, s.gp, f.fantasy_ppg
  FROM player_stats s JOIN players p USING (player_id)
  JOIN fantasy_scores f ON f.player_id = s.player_id AND f.season = s.season
  WHERE s.gp >= 10
), r AS (
  SELECT *, row_number() OVER (PARTITION BY season ORDER BY coalesce(fantasy_ppg, 0) DESC, player_id) AS stat_rank FROM v
)
SELECT season, CAST(stat_rank AS INTEGER) AS stat_rank, player_id, fantasy_ppg AS score FROM r WHERE stat_rank <= 60
