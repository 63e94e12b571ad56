-- Share of round 1-3 picks at guard positions per user.
WITH a AS (
  SELECT user_id, count(*) FILTER (WHERE round <= 3) AS early,
         count(*) FILTER (WHERE round <= 3 AND position IN ('PG', 'SG', 'G')) AS guards
  FROM draft_history GROUP BY user_id
)
SELECT user_id, early, guards,
  CASE WHEN early = 0 THEN 0.0 ELSE CAST(guards AS DOUBLE) / early END AS share,
  CASE WHEN early = 0 THEN false ELSE CAST(guards AS DOUBLE) / early > 0.4 END AS guard_lean
FROM a
