-- Newest model per user, kept only with the current 18 features.
WITH newest AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY trained_at DESC, model_id DESC) AS r
  FROM model_registry
)
SELECT user_id, model_id, trained_at, swipe_count, intercept, weights
FROM newest WHERE r = 1 AND len(weights) = 18
