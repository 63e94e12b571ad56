-- Each model on its user's choices until the next training, beside simply picking the higher score.
WITH logged AS (
  SELECT DISTINCT ON (choice_id) choice_id, user_id, winner_id, loser_id, received_at FROM choices
  WHERE winner_id IS NOT NULL AND loser_id IS NOT NULL
), fv AS (
  SELECT s.player_id, f.fantasy_ppg,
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
), usable AS (
  SELECT l.*, w.fantasy_ppg > o.fantasy_ppg AS score_hit
  FROM logged l JOIN fv w ON w.player_id = l.winner_id JOIN fv o ON o.player_id = l.loser_id
  WHERE l.winner_id <> 0 AND l.winner_id <> l.loser_id
), judged AS (
  SELECT u.*, m.model_id, m.intercept, m.weights
  FROM usable u JOIN model_registry m ON m.user_id = u.user_id AND m.trained_at < u.received_at
  QUALIFY row_number() OVER (PARTITION BY u.choice_id ORDER BY m.trained_at DESC, m.model_id DESC) = 1
), w AS (
  SELECT choice_id, model_id, user_id, winner_id, loser_id, score_hit, intercept, unnest(weights) AS w
  FROM judged WHERE len(weights) = 18
), lg AS (
  SELECT w.choice_id, w.model_id, w.user_id, any_value(w.score_hit) AS score_hit,
         any_value(w.winner_id < w.loser_id) AS a_won,
         any_value(w.intercept) + sum(w.w.coef * ((a.x - b.x) - w.w.mean)
           / CASE WHEN w.w.std IS NULL OR w.w.std = 0 THEN 1.0 ELSE w.w.std END) AS logit
  FROM w JOIN feats a ON a.player_id = least(w.winner_id, w.loser_id) AND a.feature = w.w.feature
  JOIN feats b ON b.player_id = greatest(w.winner_id, w.loser_id) AND b.feature = w.w.feature
  GROUP BY w.choice_id, w.model_id, w.user_id
), n AS (
  SELECT model_id, user_id, count(*) AS judged, count(*) FILTER ((logit > 0) = a_won) AS hits,
         count(*) FILTER (score_hit) AS score_hits
  FROM lg GROUP BY model_id, user_id
)
SELECT model_id, user_id, judged, hits, score_hits, hits / judged AS accuracy, score_hits / judged AS score_accuracy
FROM n
