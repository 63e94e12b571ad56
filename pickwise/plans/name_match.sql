-- Current-season players matching the default name queries, with the first matching query.
WITH q AS (
  SELECT * FROM (VALUES (1, 'tel'), (2, 'Shu Rily'), (3, 'vt'), (4, 'quinmar'), (5, '  '), (6, 'dorgo')) t(i, raw)
), v AS (
  SELECT s.player_id, p.name, lower(coalesce(p.name, '')) AS n
  FROM player_stats s JOIN players p USING (player_id)
  JOIN fantasy_scores f ON f.player_id = s.player_id AND f.season = s.season
  WHERE s.season = '2025-26'
), m AS (
  SELECT v.player_id, v.name, q.i, q.raw, lower(trim(q.raw)) AS qq, v.n,
    array_to_string(list_transform(list_filter(regexp_split_to_array(replace(v.n, '-', ' '), '\s+'), lambda w: w <> ''),
                                   lambda w: substr(w, 1, 1)), '') AS initials
  FROM v CROSS JOIN q
)
SELECT player_id, name, arg_min(raw, i) AS matched_query FROM m
WHERE contains(qq, n) OR contains(n, qq) OR qq = initials OR (length(qq) >= 4 AND contains(replace(n, '-', ''), qq))
GROUP BY player_id, name
