-- Logged choices and upsets per user.
WITH logged AS (
  SELECT DISTINCT ON (choice_id) choice_id, user_id, winner_id, loser_id FROM choices
  WHERE winner_id IS NOT NULL AND loser_id IS NOT NULL
), cur AS (
  SELECT player_id, fantasy_ppg FROM fantasy_scores WHERE season = '2025-26'
)
SELECT l.user_id, count(*) AS choices,
  CAST(sum(CASE WHEN coalesce(w.fantasy_ppg, 0.0) < coalesce(o.fantasy_ppg, 0.0) THEN 1 ELSE 0 END) AS BIGINT) AS upsets
FROM logged l
LEFT JOIN cur w ON w.player_id = l.winner_id
LEFT JOIN cur o ON o.player_id = l.loser_id
GROUP BY l.user_id
