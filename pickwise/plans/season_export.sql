-- Each season's top 100 as the twenty-column report.
WITH v AS (
  SELECT s.*, p.name, p.position, p.injury_status, f.fantasy_ppg,
         row_number() OVER (PARTITION BY s.season ORDER BY f.fantasy_ppg DESC NULLS LAST, s.player_id) AS rank
  FROM player_stats s JOIN players p USING (player_id)
  JOIN fantasy_scores f ON f.player_id = s.player_id AND f.season = s.season
)
SELECT season, CAST(rank AS INTEGER) AS rank, name,
  CASE WHEN position IS NULL OR position = '' THEN '?' ELSE position END AS position,
  CASE WHEN injury_status IS NULL OR injury_status = '' THEN 'ACTIVE' ELSE upper(injury_status) END AS injury,
  gp, floor(fantasy_ppg * 10 + 0.5) / 10 AS score,
  floor(pts * 10 + 0.5) / 10 AS pts, floor(reb * 10 + 0.5) / 10 AS reb, floor(ast * 10 + 0.5) / 10 AS ast,
  floor(stl * 10 + 0.5) / 10 AS stl, floor(blk * 10 + 0.5) / 10 AS blk, floor(tov * 10 + 0.5) / 10 AS tov,
  floor(coalesce(fgm, 0) * 10 + 0.5) / 10 AS fgm, floor(coalesce(fga, 0) * 10 + 0.5) / 10 AS fga,
  CASE WHEN coalesce(fga, 0) = 0 THEN 0.0 ELSE floor(coalesce(fgm, 0) / fga * 1000 + 0.5) / 1000 END AS fg_rate,
  floor(coalesce(ftm, 0) * 10 + 0.5) / 10 AS ftm, floor(coalesce(fta, 0) * 10 + 0.5) / 10 AS fta,
  CASE WHEN coalesce(fta, 0) = 0 THEN 0.0 ELSE floor(coalesce(ftm, 0) / fta * 1000 + 0.5) / 1000 END AS ft_rate,
  floor(coalesce(fg3m, 0) * 10 + 0.5) / 10 AS fg3m,
  CASE WHEN gp_prev_season = 0 THEN NULL ELSE gp_prev_season END AS gp_prev_season
FROM v WHERE rank <= 100
