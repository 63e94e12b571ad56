-- Each logged choice with both current scores and the upset flag.
WITH logged AS (
  SELECT DISTINCT ON (choice_id) choice_id, user_id, winner_id, loser_id FROM choices
  WHERE winner_id IS NOT NULL AND loser_id IS NOT NULL
), cur AS (
  SELECT player_id, fantasy_ppg FROM fantasy_scores WHERE season = '2025-26'
)
SELECT l.choice_id, l.user_id, l.winner_id, l.loser_id,
  coalesce(w.fantasy_ppg, 0.0) AS winner_score, coalesce(o.fantasy_ppg, 0.0) AS loser_score,
  CASE WHEN coalesce(w.fantasy_ppg, 0.0) < coalesce(o.fantasy_ppg, 0.0) THEN 1 ELSE 0 END AS upset
FROM logged l
LEFT JOIN cur w ON w.player_id = l.winner_id
LEFT JOIN cur o ON o.player_id = l.loser_id
