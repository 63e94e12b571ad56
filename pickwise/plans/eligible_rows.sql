-- Which player-seasons ranking, matchups and the regression may use.
WITH v AS (
  SELECT s.*, f.fantasy_ppg
  FROM player_stats s JOIN players p USING (player_id)
  JOIN fantasy_scores f ON f.player_id = s.player_id AND f.season = s.season
)
SELECT 'rank' AS use, player_id, season FROM v WHERE gp >= 10
UNION ALL
SELECT 'matchup', player_id, season FROM v WHERE season = '2025-26' AND gp >= 15
UNION ALL
SELECT 'regression', player_id, season FROM v
WHERE gp >= 10 AND pts IS NOT NULL AND fg3m IS NOT NULL AND fgm IS NOT NULL AND fga IS NOT NULL
  AND ftm IS NOT NULL AND fta IS NOT NULL AND reb IS NOT NULL AND ast IS NOT NULL AND stl IS NOT NULL
  AND blk IS NOT NULL AND tov IS NOT NULL AND fantasy_ppg IS NOT NULL
