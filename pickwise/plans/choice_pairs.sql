-- Each usable choice as a label-1 row and a mirrored label-0 row.
WITH logged AS (
  SELECT DISTINCT ON (choice_id) choice_id, user_id, winner_id, loser_id FROM choices
  WHERE winner_id IS NOT NULL AND loser_id IS NOT NULL
), f AS (
  SELECT s.player_id,
    coalesce(s.pts, 0) AS pts, coalesce(s.reb, 0) AS reb, coalesce(s.ast, 0) AS ast,
    coalesce(s.stl, 0) AS stl, coalesce(s.blk, 0) AS blk, coalesce(s.tov, 0) AS tov,
    coalesce(s.fg3m, 0) AS fg3m, coalesce(s.fg3a, 0) AS fg3a, coalesce(s.fgm, 0) AS fgm,
    coalesce(s.fga, 0) AS fga, coalesce(s.ftm, 0) AS ftm, coalesce(s.fta, 0) AS fta,
    coalesce(s.fga, 0) + 0.44 * coalesce(s.fta, 0) + coalesce(s.tov, 0) AS usage,
    coalesce(s.min, 0) AS mins, CAST(coalesce(s.gp, 0) AS DOUBLE) AS gp,
    CASE p.position WHEN 'PG' THEN 1.0 WHEN 'G' THEN 1.5 WHEN 'SG' THEN 2.0 WHEN 'SF' THEN 3.0
      WHEN 'F' THEN 3.5 WHEN 'PF' THEN 4.0 WHEN 'C' THEN 5.0 ELSE 3.0 END AS pos,
    CAST(coalesce(s.gp_prev_season, 0) AS DOUBLE) AS gp_prev, coalesce(s.team_win_pct, 0) AS twp
  FROM player_stats s JOIN players p USING (player_id)
  JOIN fantasy_scores fs ON fs.player_id = s.player_id AND fs.season = s.season
  WHERE s.season = '2025-26'
), d AS (
  SELECT l.choice_id, l.user_id,
  w.pts - o.pts AS delta_pts, w.reb - o.reb AS delta_reb, w.ast - o.ast AS delta_ast,
  w.stl - o.stl AS delta_stl, w.blk - o.blk AS delta_blk, w.tov - o.tov AS delta_tov,
  w.fg3m - o.fg3m AS delta_fg3m, w.fg3a - o.fg3a AS delta_fg3a, w.fgm - o.fgm AS delta_fgm,
  w.fga - o.fga AS delta_fga, w.ftm - o.ftm AS delta_ftm, w.fta - o.fta AS delta_fta,
  w.usage - o.usage AS delta_usage, w.mins - o.mins AS delta_min, w.gp - o.gp AS delta_gp,
  w.pos - o.pos AS delta_pos, w.gp_prev - o.gp_prev AS delta_gp_prev, w.twp - o.twp AS delta_team_win_pct
FROM logged l JOIN f w ON w.player_id = l.winner_id JOIN f o ON o.player_id = l.loser_id
WHERE l.winner_id <> 0
)
SELECT user_id, choice_id, 'choice' AS source, label,
  CASE WHEN label = 1 THEN delta_pts ELSE 0.0 - delta_pts END AS delta_pts,
  CASE WHEN label = 1 THEN delta_reb ELSE 0.0 - delta_reb END AS delta_reb,
  CASE WHEN label = 1 THEN delta_ast ELSE 0.0 - delta_ast END AS delta_ast,
  CASE WHEN label = 1 THEN delta_stl ELSE 0.0 - delta_stl END AS delta_stl,
  CASE WHEN label = 1 THEN delta_blk ELSE 0.0 - delta_blk END AS delta_blk,
  CASE WHEN label = 1 THEN delta_tov ELSE 0.0 - delta_tov END AS delta_tov,
  CASE WHEN label = 1 THEN delta_fg3m ELSE 0.0 - delta_fg3m END AS delta_fg3m,
  CASE WHEN label = 1 THEN delta_fg3a ELSE 0.0 - delta_fg3a END AS delta_fg3a,
  CASE WHEN label = 1 THEN delta_fgm ELSE 0.0 - delta_fgm END AS delta_fgm,
  CASE WHEN label = 1 THEN delta_fga ELSE 0.0 - delta_fga END AS delta_fga,
  CASE WHEN label = 1 THEN delta_ftm ELSE 0.0 - delta_ftm END AS delta_ftm,
  CASE WHEN label = 1 THEN delta_fta ELSE 0.0 - delta_fta END AS delta_fta,
  CASE WHEN label = 1 THEN delta_usage ELSE 0.0 - delta_usage END AS delta_usage,
  CASE WHEN label = 1 THEN delta_min ELSE 0.0 - delta_min END AS delta_min,
  CASE WHEN label = 1 THEN delta_gp ELSE 0.0 - delta_gp END AS delta_gp,
  CASE WHEN label = 1 THEN delta_pos ELSE 0.0 - delta_pos END AS delta_pos,
  CASE WHEN label = 1 THEN delta_gp_prev ELSE 0.0 - delta_gp_prev END AS delta_gp_prev,
  CASE WHEN label = 1 THEN delta_team_win_pct ELSE 0.0 - delta_team_win_pct END AS delta_team_win_pct
FROM d, (SELECT unnest([1, 0]) AS label) lab
