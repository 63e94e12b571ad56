-- Per user the blended ranking of only the current-season players matching the default name queries.
WITH v AS (
  SELECT s.player_id, s.gp, f.fantasy_ppg, p.name, lower(coalesce(p.name, '')) AS n,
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
), q AS (
  SELECT lower(trim(raw)) AS qq FROM (VALUES ('tel'), ('Shu Rily'), ('vt'), ('quinmar'), ('dorgo')) t(raw)
), vm AS (
  SELECT v.* FROM v WHERE EXISTS (
    SELECT 1 FROM q WHERE contains(q.qq, v.n) OR contains(v.n, q.qq)
      OR q.qq = array_to_string(list_transform(list_filter(regexp_split_to_array(replace(v.n, '-', ' '), '\s+'),
                                lambda x: x <> ''), lambda x: substr(x, 1, 1)), '')
      OR (length(q.qq) >= 4 AND contains(replace(v.n, '-', ''), q.qq)))
), pool AS (
  SELECT *, row_number() OVER (ORDER BY coalesce(fantasy_ppg, 0) DESC, player_id) AS stat_rank FROM vm
  QUALIFY stat_rank <= 60
), feats AS (
  UNPIVOT (SELECT player_id, stat_rank, pts AS delta_pts, reb AS delta_reb, ast AS delta_ast, stl AS delta_stl,
                  blk AS delta_blk, tov AS delta_tov, fg3m AS delta_fg3m, fg3a AS delta_fg3a, fgm AS delta_fgm,
                  fga AS delta_fga, ftm AS delta_ftm, fta AS delta_fta, usage AS delta_usage, mins AS delta_min,
                  gpd AS delta_gp, pos AS delta_pos, gp_prev AS delta_gp_prev, twp AS delta_team_win_pct
           FROM pool)
  ON COLUMNS(* EXCLUDE (player_id, stat_rank)) INTO NAME feature VALUE x
), newest AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY trained_at DESC, model_id DESC) AS r
  FROM model_registry
), models AS (
  SELECT user_id, intercept, weights FROM newest WHERE r = 1 AND len(weights) = 18
), w AS (
  SELECT user_id, intercept, u.w.feature AS feature, u.w.mean AS mean,
         CASE WHEN u.w.std IS NULL OR u.w.std = 0 THEN 1.0 ELSE u.w.std END AS std, u.w.coef AS coef
  FROM models, LATERAL (SELECT unnest(weights) AS w) u
), c AS (
  SELECT user_id, any_value(intercept) - sum(coef * mean / std) AS c FROM w GROUP BY user_id
), util AS (
  SELECT w.user_id, f.player_id, f.stat_rank, sum(w.coef * f.x / w.std) AS u
  FROM w JOIN feats f ON f.feature = w.feature GROUP BY w.user_id, f.player_id, f.stat_rank
), pairs AS (
  SELECT a.user_id, a.player_id AS i, b.player_id AS j,
         1.0 / (1.0 + exp(-(c.c + a.u - b.u))) AS p
  FROM util a JOIN util b ON a.user_id = b.user_id AND a.stat_rank < b.stat_rank
  JOIN c ON c.user_id = a.user_id
), gains AS (
  SELECT user_id, i AS player_id, p AS g FROM pairs
  UNION ALL
  SELECT user_id, j, 1.0 - p FROM pairs
), ew AS (
  SELECT u.user_id, u.player_id, coalesce(sum(g.g), 0.0) AS t
  FROM util u LEFT JOIN gains g ON g.user_id = u.user_id AND g.player_id = u.player_id
  GROUP BY u.user_id, u.player_id
), n AS (
  SELECT count(*) AS n FROM pool
), tier AS (
  SELECT user_id, CASE WHEN swipe_count < 20 THEN 'LOW' WHEN swipe_count < 40 THEN 'MEDIUM' ELSE 'HIGH' END AS confidence
  FROM newest WHERE r = 1
), scored AS (
  SELECT e.user_id, e.player_id, p.name, p.stat_rank, p.fantasy_ppg AS score, e.t AS expected_wins,
    floor((0.65 * (1.0 - (p.stat_rank - 1) / CAST(n.n AS DOUBLE))
          + 0.35 * e.t / CASE WHEN max(e.t) OVER (PARTITION BY e.user_id) = 0 THEN 1.0
                              ELSE max(e.t) OVER (PARTITION BY e.user_id) END) * 1e9 + 0.5) / 1e9 AS blend,
    t.confidence
  FROM ew e JOIN pool p ON p.player_id = e.player_id CROSS JOIN n JOIN tier t ON t.user_id = e.user_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY blend DESC, stat_rank) AS final_rank FROM scored
  UNION ALL
  SELECT nm.user_id, p.player_id, p.name, p.stat_rank, p.fantasy_ppg, NULL, NULL, 'NO MODEL', p.stat_rank
  FROM (SELECT DISTINCT user_id FROM model_registry WHERE user_id NOT IN (SELECT user_id FROM models)) nm
  CROSS JOIN pool p
)
SELECT user_id, '2025-26' AS season, CAST(final_rank AS INTEGER) AS final_rank, player_id, name,
  CAST(stat_rank AS INTEGER) AS stat_rank, score, expected_wins, blend,
  CASE WHEN stat_rank - final_rank > 0 THEN '+' || CAST(stat_rank - final_rank AS VARCHAR)
       WHEN stat_rank - final_rank < 0 THEN '-' || CAST(final_rank - stat_rank AS VARCHAR) ELSE '' END AS movement,
  confidence, 'Filter: tel, Shu Rily, vt, quinmar, dorgo' AS filter_label
FROM ranked WHERE final_rank <= 60
