-- Trust tier per user from the newest model's usable-choice count.
WITH users AS (
  SELECT user_id FROM choices UNION SELECT user_id FROM model_registry
), newest AS (
  SELECT user_id, swipe_count,
         row_number() OVER (PARTITION BY user_id ORDER BY trained_at DESC, model_id DESC) AS r
  FROM model_registry
), c AS (
  SELECT u.user_id, CAST(coalesce(n.swipe_count, 0) AS INTEGER) AS swipe_count
  FROM users u LEFT JOIN newest n ON n.user_id = u.user_id AND n.r = 1
)
SELECT user_id, swipe_count,
  CASE WHEN swipe_count < 20 THEN 'LOW' WHEN swipe_count < 40 THEN 'MEDIUM' ELSE 'HIGH' END AS confidence
FROM c
