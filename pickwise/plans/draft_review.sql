-- Each pick's score in its season against the mean of its round.
WITH names AS (
  SELECT lower(name) AS k, max(player_id) AS player_id FROM players WHERE name IS NOT NULL GROUP BY 1
), scored AS (
  SELECT h.pick_id, h.user_id, h.league_id, h.season, h.round, n.player_id, s.fantasy_ppg AS season_score
  FROM draft_history h
  LEFT JOIN names n ON n.k = lower(h.player_name)
  LEFT JOIN fantasy_scores s ON s.player_id = n.player_id AND s.season = h.season
), averaged AS (
  SELECT *, avg(season_score) OVER (PARTITION BY season, round) AS round_average FROM scored
)
SELECT *, round(season_score - round_average, 6) AS value FROM averaged
