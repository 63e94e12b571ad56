-- Pearson r of every ordered pair of the eleven stats and the score over complete rows.
WITH v AS (
  SELECT s.pts, s.fg3m, s.fgm, s.fga, s.ftm, s.fta, s.reb, s.ast, s.stl, s.blk, s.tov, f.fantasy_ppg
  FROM player_stats s JOIN players p USING (player_id)
  JOIN fantasy_scores f ON f.player_id = s.player_id AND f.season = s.season
  WHERE s.gp >= 10 AND s.pts IS NOT NULL AND s.fg3m IS NOT NULL AND s.fgm IS NOT NULL AND s.fga IS NOT NULL
    AND s.ftm IS NOT NULL AND s.fta IS NOT NULL AND s.reb IS NOT NULL AND s.ast IS NOT NULL
    AND s.stl IS NOT NULL AND s.blk IS NOT NULL AND s.tov IS NOT NULL AND f.fantasy_ppg IS NOT NULL
), l AS (
  UNPIVOT (SELECT row_number() OVER () AS rid, * FROM v)
  ON pts, fg3m, fgm, fga, ftm, fta, reb, ast, stl, blk, tov, fantasy_ppg INTO NAME var VALUE val
)
SELECT a.var AS x, b.var AS y,
  CASE WHEN a.var = b.var THEN CASE WHEN stddev_samp(a.val) > 0 THEN 1.0 END
       WHEN stddev_samp(a.val) > 0 AND stddev_samp(b.val) > 0 THEN corr(a.val, b.val) END AS r
FROM l a JOIN l b ON a.rid = b.rid
GROUP BY a.var, b.var
