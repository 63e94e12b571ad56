-- Each open band candidate scored with the user's latest model.
WITH pool AS (
  SELECT s.player_id,
         row_number() OVER (ORDER BY f.fantasy_ppg DESC NULLS LAST, s.player_id) AS pool_rank
  FROM player_stats s JOIN players p USING (player_id)
  JOIN fantasy_scores f ON f.player_id = s.player_id AND f.season = s.season
  WHERE s.season = '2025-26' AND s.gp >= 15
  QUALIFY pool_rank <= 100
), band AS (
  SELECT a.player_id AS player_a_id, b.player_id AS player_b_id, a.pool_rank AS rank_a, b.pool_rank AS rank_b
  FROM pool a JOIN pool b ON b.pool_rank - a.pool_rank BETWEEN -20 AND 19 AND a.pool_rank <> b.pool_rank
), users AS (
  SELECT DISTINCT user_id FROM choices
), seen AS (
  SELECT DISTINCT user_id, least(winner_id, loser_id) AS lo, greatest(winner_id, loser_id) AS hi
  FROM choices WHERE winner_id <> 0 AND loser_id IS NOT NULL
), cand AS (
  SELECT u.user_id, b.player_a_id, b.player_b_id, CAST(b.rank_a AS INTEGER) AS rank_a, CAST(b.rank_b AS INTEGER) AS rank_b
FROM users u CROSS JOIN band b
WHERE NOT EXISTS (
  SELECT 1 FROM seen s WHERE s.user_id = u.user_id
    AND s.lo = least(b.player_a_id, b.player_b_id) AND s.hi = greatest(b.player_a_id, b.player_b_id)
)
), fv AS (
  SELECT s.player_id, s.gp, f.fantasy_ppg,
    coalesce(s.pts, 0) AS pts, coalesce(s.reb, 0) AS reb, coalesce(s.ast, 0) AS ast,
    coalesce(s.stl, 0) AS stl, coalesce(s.blk, 0) AS blk, coalesce(s.tov, 0) AS tov,
    coalesce(s.fg3m, 0) AS fg3m, coalesce(s.fg3a, 0) AS fg3a, coalesce(s.fgm, 0) AS fgm,
    coalesce(s.fga, 0) AS fga, coalesce(s.ftm, 0) AS ftm, coalesce(s.fta, 0) AS fta,
    coalesce(s.fga, 0) + 0.44 * coalesce(s.fta, 0) + coalesce(s.tov, 0) AS usage,
    coalesce(s.min, 0) AS mins, CAST(coalesce(s.gp, 0) AS DOUBLE) AS gpd,
    CASE p.position WHEN 'PG' THEN 1.0 WHEN 'G' THEN 1.5 WHEN 'SG' THEN 2.0 WHEN 'SF' THEN 3.0
      WHEN 'F' THEN 3.5 WHEN 'PF' THEN 4.0 WHEN 'C' THEN 5.0 ELSE 3.0 END AS pos,
    CAST(coalesce(s.gp_prev_season, 0) AS DOUBLE) AS gp_prev, coalesce(s.team_win_pct, 0) AS twp
  FROM player_stats s JOIN players p USING (player_id)
  JOIN fantasy_scores f ON f.player_id = s.player_id AND f.season = s.season
  WHERE s.season = '2025-26'
), feats AS (
  UNPIVOT (SELECT player_id, pts AS delta_pts, reb AS delta_reb, ast AS delta_ast, stl AS delta_stl,
                  blk AS delta_blk, tov AS delta_tov, fg3m AS delta_fg3m, fg3a AS delta_fg3a, fgm AS delta_fgm,
                  fga AS delta_fga, ftm AS delta_ftm, fta AS delta_fta, usage AS delta_usage, mins AS delta_min,
                  gpd AS delta_gp, pos AS delta_pos, gp_prev AS delta_gp_prev, twp AS delta_team_win_pct
           FROM fv)
  ON COLUMNS(* EXCLUDE (player_id)) INTO NAME feature VALUE x
), newest AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY trained_at DESC, model_id DESC) AS r
  FROM model_registry
), models AS (
  SELECT user_id, intercept, weights FROM newest WHERE r = 1 AND len(weights) = 18
), w AS (
  SELECT user_id, intercept, u.w.feature AS feature, u.w.mean AS mean,
         CASE WHEN u.w.std IS NULL OR u.w.std = 0 THEN 1.0 ELSE u.w.std END AS std, u.w.coef AS coef
  FROM models, LATERAL (SELECT unnest(weights) AS w) u
)
, lg AS (
  SELECT c.user_id, c.player_a_id, c.player_b_id,
         any_value(w.intercept) + sum(w.coef * ((fa.x - fb.x) - w.mean) / w.std) AS logit
  FROM cand c JOIN w ON w.user_id = c.user_id
  JOIN feats fa ON fa.player_id = c.player_a_id AND fa.feature = w.feature
  JOIN feats fb ON fb.player_id = c.player_b_id AND fb.feature = w.feature
  GROUP BY c.user_id, c.player_a_id, c.player_b_id
)
SELECT user_id, player_a_id, player_b_id, 1.0 / (1.0 + exp(-logit)) AS prob_a,
       CASE WHEN logit > 0 THEN 'A' ELSE 'B' END AS pick
FROM lg
