-- For users who exhausted the rank band, every unseen pair of the current top 100.
WITH pool AS (
  SELECT s.player_id,
         row_number() OVER (ORDER BY f.fantasy_ppg DESC NULLS LAST, s.player_id) AS pool_rank
  FROM player_stats s JOIN players p USING (player_id)
  JOIN fantasy_scores f ON f.player_id = s.player_id AND f.season = s.season
  WHERE s.season = '2025-26' AND s.gp >= 15
  QUALIFY pool_rank <= 100
), band AS (
  SELECT a.player_id AS pa, b.player_id AS pb
  FROM pool a JOIN pool b ON b.pool_rank - a.pool_rank BETWEEN -20 AND 19 AND a.pool_rank <> b.pool_rank
), users AS (
  SELECT DISTINCT user_id FROM choices
), seen AS (
  SELECT DISTINCT user_id, least(winner_id, loser_id) AS lo, greatest(winner_id, loser_id) AS hi
  FROM choices WHERE winner_id <> 0 AND loser_id IS NOT NULL
), with_band AS (
  SELECT DISTINCT u.user_id FROM users u CROSS JOIN band b
  WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.user_id = u.user_id AND s.lo = least(b.pa, b.pb) AND s.hi = greatest(b.pa, b.pb))
), done AS (
  SELECT user_id FROM users WHERE user_id NOT IN (SELECT user_id FROM with_band)
)
SELECT d.user_id, a.player_id AS player_a_id, b.player_id AS player_b_id,
  CAST(a.pool_rank AS INTEGER) AS rank_a, CAST(b.pool_rank AS INTEGER) AS rank_b
FROM done d CROSS JOIN pool a JOIN pool b ON a.pool_rank < b.pool_rank
WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.user_id = d.user_id
                  AND s.lo = least(a.player_id, b.player_id) AND s.hi = greatest(a.player_id, b.player_id))
