-- Unseen ordered pairs of the current top 100 within the rank band, per user.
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
)
SELECT u.user_id, b.player_a_id, b.player_b_id, CAST(b.rank_a AS INTEGER) AS rank_a, CAST(b.rank_b AS INTEGER) AS rank_b
FROM users u CROSS JOIN band b
WHERE NOT EXISTS (
  SELECT 1 FROM seen s WHERE s.user_id = u.user_id
    AND s.lo = least(b.player_a_id, b.player_b_id) AND s.hi = greatest(b.player_a_id, b.player_b_id)
)
