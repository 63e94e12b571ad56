-- The ten best scores of the current season.
WITH v AS (
  SELECT s.*, p.name, p.position, p.injury_status, f.fantasy_ppg
  FROM player_stats s JOIN players p USING (player_id)
  JOIN fantasy_scores f ON f.player_id = s.player_id AND f.season = s.season
  WHERE s.season = '2025-26'
), r AS (
  SELECT *, row_number() OVER (ORDER BY fantasy_ppg DESC NULLS LAST, player_id) AS rank FROM v
)
SELECT CAST(rank AS INTEGER) AS rank, player_id, name, position, injury_status, gp, pts, reb, ast, stl,
       blk, tov, fg3m, gp_prev_season, floor(fantasy_ppg * 10 + 0.5) / 10 AS score
FROM r WHERE rank <= 10
