-- Stats rows with a player row and a score row.
SELECT s.player_id, s.season, p.name, p.position, p.injury_status, p.team, s.gp, s.min, s.pts,
       s.fg3m, s.fg3a, s.fgm, s.fga, s.ftm, s.fta, s.reb, s.ast, s.stl, s.blk, s.tov,
       s.gp_prev_season, s.team_wins, s.team_losses, s.team_win_pct, s.team_seed, s.team_abbr,
       s.team_conf, f.fantasy_ppg, f.fantasy_total
FROM player_stats s
JOIN players p ON p.player_id = s.player_id
JOIN fantasy_scores f ON f.player_id = s.player_id AND f.season = s.season
