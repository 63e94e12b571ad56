-- Draft picks matched to player ids by lower-cased exact name; largest id wins.
WITH names AS (
  SELECT lower(name) AS k, max(player_id) AS player_id FROM players WHERE name IS NOT NULL GROUP BY 1
)
SELECT d.pick_id, d.user_id, n.player_id
FROM draft_history d JOIN names n ON n.k = lower(d.player_name)
