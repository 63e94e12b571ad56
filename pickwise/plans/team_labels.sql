-- Team record and seed labels per player-season.
SELECT s.player_id, s.season, coalesce(s.team_abbr, '') AS team,
  CASE WHEN coalesce(s.team_abbr, '') <> ''
       THEN CAST(coalesce(s.team_wins, 0) AS VARCHAR) || '-' || CAST(coalesce(s.team_losses, 0) AS VARCHAR)
       ELSE '' END AS record,
  CASE WHEN coalesce(s.team_seed, 0) <> 0
       THEN '#' || CAST(s.team_seed AS VARCHAR) || ' ' || substr(coalesce(s.team_conf, ''), 1, 1)
       ELSE '' END AS seed_label
FROM player_stats s JOIN players p USING (player_id)
JOIN fantasy_scores f ON f.player_id = s.player_id AND f.season = s.season
