-- One team record per standings document and team; a team's last entry wins.
WITH docs AS (
  SELECT feed_id, season_year, body FROM standings_feed WHERE json_valid(body) AND json_type(body) = 'OBJECT'
), confs AS (
  SELECT feed_id, season_year, unnest(json_extract(body, '$.children[*]')) AS c,
         generate_subscripts(json_extract(body, '$.children[*]'), 1) AS ci
  FROM docs
), entries AS (
  SELECT feed_id, season_year, ci,
         CASE WHEN contains(coalesce(json_extract_string(c, '$.name'), ''), 'East') THEN 'East' ELSE 'West' END AS conf,
         unnest(json_extract(c, '$.standings.entries[*]')) AS e,
         generate_subscripts(json_extract(c, '$.standings.entries[*]'), 1) AS ei
  FROM confs
), teams AS (
  SELECT *, TRY_CAST(json_extract_string(e, '$.team.id') AS INTEGER) AS team_id,
         coalesce(json_extract_string(e, '$.team.abbreviation'), '?') AS abbr,
         row_number() OVER (PARTITION BY feed_id ORDER BY ci, ei) AS pos
  FROM entries
), stats AS (
  SELECT feed_id, pos, unnest(json_extract(e, '$.stats[*]')) AS s,
         generate_subscripts(json_extract(e, '$.stats[*]'), 1) AS si
  FROM teams
), vals AS (
  SELECT feed_id, pos, si, json_extract_string(s, '$.name') AS name,
         coalesce(TRY_CAST(json_extract_string(s, '$.value') AS DOUBLE),
                  TRY_CAST(json_extract_string(s, '$.displayValue') AS DOUBLE)) AS v
  FROM stats
), last AS (
  SELECT feed_id, pos, name, arg_max(v, si) AS v FROM vals WHERE v IS NOT NULL GROUP BY feed_id, pos, name
), rec AS (
  SELECT t.feed_id, t.season_year, t.team_id, t.abbr, t.conf, t.pos,
    CAST(trunc(coalesce(max(l.v) FILTER (WHERE l.name = 'wins'), 0)) AS INTEGER) AS wins,
    CAST(trunc(coalesce(max(l.v) FILTER (WHERE l.name = 'losses'), 0)) AS INTEGER) AS losses,
    coalesce(floor(max(l.v) FILTER (WHERE l.name = 'winPercent') * 1000 + 0.5) / 1000, 0.5) AS win_pct,
    CAST(trunc(coalesce(max(l.v) FILTER (WHERE l.name = 'playoffSeed'), 0)) AS INTEGER) AS seed
  FROM teams t LEFT JOIN last l ON l.feed_id = t.feed_id AND l.pos = t.pos
  WHERE t.team_id IS NOT NULL AND t.team_id <> 0
  GROUP BY t.feed_id, t.season_year, t.team_id, t.abbr, t.conf, t.pos
)
SELECT feed_id, season_year, team_id, abbr, conf, wins, losses, win_pct, seed FROM rec
QUALIFY row_number() OVER (PARTITION BY feed_id, team_id ORDER BY pos DESC) = 1
