-- Top 100 player-seasons by score in every season.
WITH v AS (
  SELECT s.season, s.player_id, f.fantasy_ppg
  FROM player_stats s JOIN players p USING (player_id)
  JOIN fantasy_scores f ON f.player_id = s.player_id AND f.season = s.season
), r AS (
  SELECT *, row_number() OVER (PARTITION BY season ORDER BY fantasy_ppg DESC NULLS LAST, player_id) AS rank FROM v
)
SELECT season, CAST(rank AS INTEGER) AS rank, player_id, fantasy_ppg AS score FROM r WHERE rank <= 100
