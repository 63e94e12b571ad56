-- One row describing the store.
WITH logged AS (
  SELECT DISTINCT ON (choice_id) choice_id FROM choices
  WHERE winner_id IS NOT NULL AND loser_id IS NOT NULL
), latest AS (
  SELECT model_id, trained_at, swipe_count, test_accuracy FROM model_registry
  ORDER BY trained_at DESC, model_id DESC LIMIT 1
)
SELECT
  (SELECT count(*) FROM players) AS players,
  (SELECT count(*) FROM players WHERE injury_status IS NOT NULL
      AND injury_status NOT IN ('ACTIVE', 'NORMAL', '')) AS injured,
  (SELECT count(*) FROM logged) AS choices,
  (SELECT list(DISTINCT season ORDER BY season) FROM player_stats) AS seasons,
  (SELECT model_id FROM latest) AS model_id,
  (SELECT trained_at FROM latest) AS trained_at,
  (SELECT swipe_count FROM latest) AS swipe_count,
  (SELECT test_accuracy FROM latest) AS test_accuracy
