-- Box-plot statistics of current-season scores per position.
WITH v AS (
  SELECT p.position, f.fantasy_ppg AS s
  FROM player_stats st JOIN players p USING (player_id)
  JOIN fantasy_scores f ON f.player_id = st.player_id AND f.season = st.season
  WHERE st.season = '2025-26' AND st.gp >= 10 AND f.fantasy_ppg IS NOT NULL
    AND p.position IN ('PG', 'SG', 'SF', 'PF', 'C')
), q AS (
  SELECT position, count(*) AS n, quantile_cont(s, 0.25) AS q1, quantile_cont(s, 0.5) AS median,
         quantile_cont(s, 0.75) AS q3
  FROM v GROUP BY position
)
SELECT q.position, q.n, q.q1, q.median, q.q3,
  min(v.s) FILTER (WHERE v.s >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
  max(v.s) FILTER (WHERE v.s <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
  coalesce(list(v.s ORDER BY v.s) FILTER (WHERE v.s < q.q1 - 1.5 * (q.q3 - q.q1)
                                          OR v.s > q.q3 + 1.5 * (q.q3 - q.q1)), []) AS outliers
FROM q JOIN v USING (position)
GROUP BY q.position, q.n, q.q1, q.median, q.q3
