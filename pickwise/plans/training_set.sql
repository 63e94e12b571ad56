-- Per user the weighted labelled rows of choices and drafts, flagged trainable at a total weight of 10.
WITH cp AS (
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
), dp AS (
WITH names AS (
  SELECT lower(name) AS k, max(player_id) AS player_id FROM players WHERE name IS NOT NULL GROUP BY 1
), matched AS (
  SELECT d.pick_id, d.user_id, d.league_id, d.season AS draft_season, d.round, n.player_id
  FROM draft_history d JOIN names n ON n.k = lower(d.player_name)
), v AS (
  SELECT s.player_id, s.season,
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
  WHERE s.season IN ('2020-21', '2021-22', '2022-23', '2023-24', '2024-25', '2025-26')
), pick_season AS (
  SELECT m.*, v.season AS stats_season,
         row_number() OVER (PARTITION BY m.pick_id ORDER BY (v.season <> m.draft_season), v.season) AS r
  FROM matched m JOIN v ON v.player_id = m.player_id
), picks AS (
  SELECT ps.pick_id, ps.user_id, ps.league_id, ps.draft_season, ps.round, v.*
  FROM pick_season ps JOIN v ON v.player_id = ps.player_id AND v.season = ps.stats_season
  WHERE ps.r = 1
), pairs AS (
  SELECT a.user_id, a.pick_id AS pick_a, b.pick_id AS pick_b, a.round AS ra, b.round - a.round AS gap,
    a.pts - b.pts AS delta_pts, a.reb - b.reb AS delta_reb, a.ast - b.ast AS delta_ast,
    a.stl - b.stl AS delta_stl, a.blk - b.blk AS delta_blk, a.tov - b.tov AS delta_tov,
    a.fg3m - b.fg3m AS delta_fg3m, a.fg3a - b.fg3a AS delta_fg3a, a.fgm - b.fgm AS delta_fgm,
    a.fga - b.fga AS delta_fga, a.ftm - b.ftm AS delta_ftm, a.fta - b.fta AS delta_fta,
    a.usage - b.usage AS delta_usage, a.mins - b.mins AS delta_min, a.gp - b.gp AS delta_gp,
    a.pos - b.pos AS delta_pos, a.gp_prev - b.gp_prev AS delta_gp_prev, a.twp - b.twp AS delta_team_win_pct
  FROM picks a JOIN picks b
    ON a.user_id = b.user_id AND a.league_id = b.league_id AND a.draft_season = b.draft_season
   AND a.round < b.round
), w AS (
  SELECT *, (CASE WHEN ra BETWEEN 1 AND 13
                  THEN [1.0, 0.85, 0.75, 0.65, 0.55, 0.45, 0.38, 0.30, 0.25, 0.20, 0.15, 0.12, 0.10][ra]
                  ELSE 0.10 END) * least(gap / 4.0, 1.0) AS wt
  FROM pairs
)
SELECT user_id, pick_a, pick_b, CAST(least(greatest(floor(wt * 10), 1), 5) AS INTEGER) AS reps,
  delta_pts, delta_reb, delta_ast, delta_stl, delta_blk, delta_tov, delta_fg3m, delta_fg3a, delta_fgm,
  delta_fga, delta_ftm, delta_fta, delta_usage, delta_min, delta_gp, delta_pos, delta_gp_prev,
  delta_team_win_pct
FROM w WHERE wt >= 0.05
), r AS (
  SELECT user_id, 'choice' AS source, choice_id AS pair_ref, CAST(0 AS BIGINT) AS pick_b, label, 1.0 AS weight,
    delta_pts, delta_reb, delta_ast, delta_stl, delta_blk, delta_tov, delta_fg3m, delta_fg3a, delta_fgm, delta_fga, delta_ftm, delta_fta, delta_usage, delta_min, delta_gp, delta_pos, delta_gp_prev, delta_team_win_pct
  FROM cp
  UNION ALL
  SELECT user_id, 'draft', pick_a, pick_b, lab.label, CAST(reps AS DOUBLE),
    CASE WHEN lab.label = 1 THEN delta_pts ELSE 0.0 - delta_pts END AS delta_pts,
    CASE WHEN lab.label = 1 THEN delta_reb ELSE 0.0 - delta_reb END AS delta_reb,
    CASE WHEN lab.label = 1 THEN delta_ast ELSE 0.0 - delta_ast END AS delta_ast,
    CASE WHEN lab.label = 1 THEN delta_stl ELSE 0.0 - delta_stl END AS delta_stl,
    CASE WHEN lab.label = 1 THEN delta_blk ELSE 0.0 - delta_blk END AS delta_blk,
    CASE WHEN lab.label = 1 THEN delta_tov ELSE 0.0 - delta_tov END AS delta_tov,
    CASE WHEN lab.label = 1 THEN delta_fg3m ELSE 0.0 - delta_fg3m END AS delta_fg3m,
    CASE WHEN lab.label = 1 THEN delta_fg3a ELSE 0.0 - delta_fg3a END AS delta_fg3a,
    CASE WHEN lab.label = 1 THEN delta_fgm ELSE 0.0 - delta_fgm END AS delta_fgm,
    CASE WHEN lab.label = 1 THEN delta_fga ELSE 0.0 - delta_fga END AS delta_fga,
    CASE WHEN lab.label = 1 THEN delta_ftm ELSE 0.0 - delta_ftm END AS delta_ftm,
    CASE WHEN lab.label = 1 THEN delta_fta ELSE 0.0 - delta_fta END AS delta_fta,
    CASE WHEN lab.label = 1 THEN delta_usage ELSE 0.0 - delta_usage END AS delta_usage,
    CASE WHEN lab.label = 1 THEN delta_min ELSE 0.0 - delta_min END AS delta_min,
    CASE WHEN lab.label = 1 THEN delta_gp ELSE 0.0 - delta_gp END AS delta_gp,
    CASE WHEN lab.label = 1 THEN delta_pos ELSE 0.0 - delta_pos END AS delta_pos,
    CASE WHEN lab.label = 1 THEN delta_gp_prev ELSE 0.0 - delta_gp_prev END AS delta_gp_prev,
    CASE WHEN lab.label = 1 THEN delta_team_win_pct ELSE 0.0 - delta_team_win_pct END AS delta_team_win_pct
  FROM dp, (SELECT unnest([1, 0]) AS label) lab
), tot AS (
  SELECT user_id, sum(weight) AS total FROM r GROUP BY user_id
)
SELECT r.user_id, r.source, r.pair_ref, r.pick_b, CAST(r.label AS INTEGER) AS label, r.weight, t.total >= 10 AS trainable,
  r.delta_pts, r.delta_reb, r.delta_ast, r.delta_stl, r.delta_blk, r.delta_tov, r.delta_fg3m, r.delta_fg3a, r.delta_fgm, r.delta_fga, r.delta_ftm, r.delta_fta, r.delta_usage, r.delta_min, r.delta_gp, r.delta_pos, r.delta_gp_prev, r.delta_team_win_pct
FROM r JOIN tot t ON t.user_id = r.user_id
