-- Distinct unordered compared pairs per user.
SELECT DISTINCT user_id, least(winner_id, loser_id) AS id_low, greatest(winner_id, loser_id) AS id_high
FROM choices WHERE winner_id <> 0 AND loser_id IS NOT NULL
