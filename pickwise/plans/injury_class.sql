-- Normalised injury status, class and short tag per player.
WITH s AS (
  SELECT player_id, CASE WHEN injury_status IS NULL OR injury_status = '' THEN 'ACTIVE'
                         ELSE upper(injury_status) END AS status
  FROM players
)
SELECT player_id, status,
  CASE WHEN status IN ('OUT', 'INJURED_RESERVE') THEN 'OUT'
       WHEN status IN ('QUESTIONABLE', 'DAY_TO_DAY', 'DOUBTFUL', 'PROBABLE') THEN 'UNCERTAIN'
       ELSE 'OK' END AS class,
  CASE WHEN contains(status, 'OUT') THEN 'OUT'
       WHEN contains(status, 'QUEST') OR contains(status, 'DAY') OR contains(status, 'DOUBT') THEN 'Q'
       ELSE '' END AS tag
FROM s
