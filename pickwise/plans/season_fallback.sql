-- Stats season per matched pick: its own configured season if present, else the earliest configured one.
WITH names AS (
  SELECT lower(name) AS k, max(player_id) AS player_id FROM players WHERE name IS NOT NULL GROUP BY 1
), picks AS (
  SELECT d.pick_id, d.season AS own, n.player_id
  FROM draft_history d JOIN names n ON n.k = lower(d.player_name)
), v AS (
  SELECT s.player_id, s.season
  FROM player_stats s JOIN players p USING (player_id)
  JOIN fantasy_scores f ON f.player_id = s.player_id AND f.season = s.season
  WHERE s.season IN ('2020-21', '2021-22', '2022-23', '2023-24', '2024-25', '2025-26')
), c AS (
  SELECT p.pick_id, p.player_id, v.season,
         row_number() OVER (PARTITION BY p.pick_id ORDER BY (v.season <> p.own), v.season) AS r
  FROM picks p JOIN v ON v.player_id = p.player_id
)
SELECT pick_id, player_id, season AS stats_season FROM c WHERE r = 1
