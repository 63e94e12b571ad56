-- Earlier-round over later-round picks of each draft, with repeats and feature deltas.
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
