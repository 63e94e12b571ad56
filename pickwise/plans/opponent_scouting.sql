-- Points of each fantasy team in each part of the score, against its league's mean.
WITH docs AS (
  SELECT DISTINCT ON (feed_id) feed_id, league_id, season_year, fetched_at, body FROM roster_feed
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND season_year = 2026
), teams AS (
  SELECT feed_id, season_year, unnest(json_extract(body, '$.teams[*]')) AS team,
         generate_subscripts(json_extract(body, '$.teams[*]'), 1) AS ti
  FROM docs
), entries AS (
  SELECT feed_id, season_year, ti, TRY_CAST(json_extract(team, '$.id') AS INTEGER) AS team_id, unnest(json_extract(team, '$.roster.entries[*]')) AS e,
         generate_subscripts(json_extract(team, '$.roster.entries[*]'), 1) AS ei
  FROM teams
), listed AS (
  SELECT feed_id, season_year, team_id, ti, ei, json_extract(e, '$.playerPoolEntry.player') AS p,
         TRY_CAST(json_extract(e, '$.playerPoolEntry.player.id') AS BIGINT) AS player_id
  FROM entries
), firsts AS (
  SELECT *, row_number() OVER (PARTITION BY feed_id, player_id ORDER BY ti, ei) AS occ
  FROM listed WHERE player_id IS NOT NULL AND player_id <> 0
), kept AS (
  SELECT feed_id, season_year, team_id, player_id, p FROM firsts
  WHERE occ = 1 AND coalesce(regexp_replace(json_extract_string(p, '$.fullName'), '^\s+|\s+$', '', 'g'), '') <> ''
), splits AS (
  SELECT feed_id, season_year, player_id, unnest(json_extract(p, '$.stats[*]')) AS st,
         generate_subscripts(json_extract(p, '$.stats[*]'), 1) AS si
  FROM kept
), chosen AS (
  SELECT feed_id, season_year, player_id, json_extract(st, '$.stats') AS m,
         row_number() OVER (PARTITION BY feed_id, player_id ORDER BY si) AS r
  FROM splits
  WHERE TRY_CAST(json_extract(st, '$.statSplitTypeId') AS BIGINT) = 0
    AND TRY_CAST(json_extract(st, '$.statSourceId') AS BIGINT) = 0
    AND TRY_CAST(json_extract(st, '$.scoringPeriodId') AS BIGINT) = 0
), totals AS (
  SELECT k.feed_id, k.season_year, k.team_id, k.player_id, c.m FROM kept k
  LEFT JOIN chosen c ON c.feed_id = k.feed_id AND c.player_id = k.player_id AND c.r = 1
), v AS (
  SELECT feed_id, team_id, player_id,
    CAST(trunc(coalesce(TRY_CAST(json_extract(m, '$."42"') AS DOUBLE), 0)) AS INTEGER) AS gp,
    coalesce(TRY_CAST(json_extract(m, '$."28"') AS DOUBLE), 0) AS mins,
    coalesce(TRY_CAST(json_extract(m, '$."0"') AS DOUBLE), 0) AS pts,
    coalesce(TRY_CAST(json_extract(m, '$."6"') AS DOUBLE), 0) AS reb,
    coalesce(TRY_CAST(json_extract(m, '$."3"') AS DOUBLE), 0) AS ast,
    coalesce(TRY_CAST(json_extract(m, '$."2"') AS DOUBLE), 0) AS stl,
    coalesce(TRY_CAST(json_extract(m, '$."1"') AS DOUBLE), 0) AS blk,
    coalesce(TRY_CAST(json_extract(m, '$."9"') AS DOUBLE), 0) AS tov,
    coalesce(TRY_CAST(json_extract(m, '$."13"') AS DOUBLE), 0) AS fgm,
    coalesce(TRY_CAST(json_extract(m, '$."14"') AS DOUBLE), 0) AS fga,
    coalesce(TRY_CAST(json_extract(m, '$."15"') AS DOUBLE), 0) AS ftm,
    coalesce(TRY_CAST(json_extract(m, '$."16"') AS DOUBLE), 0) AS fta,
    coalesce(TRY_CAST(json_extract(m, '$."17"') AS DOUBLE), 0) AS fg3m,
    coalesce(TRY_CAST(json_extract(m, '$."18"') AS DOUBLE), 0) AS fg3a
  FROM totals
), newest AS (
  SELECT DISTINCT ON (league_id) league_id, feed_id FROM docs
  WHERE feed_id IN (SELECT feed_id FROM listed WHERE player_id <> 0)
  ORDER BY league_id, fetched_at DESC, feed_id DESC
), teams_points AS (
  SELECT league_id, team_id, sum(pts / gp) AS pts, sum(fg3m / gp) AS fg3m, sum((2 * fgm - fga) / gp) AS fg,
         sum((ftm - fta) / gp) AS ft, sum(reb / gp) AS reb, sum(2 * ast / gp) AS ast, sum(4 * stl / gp) AS stl,
         sum(4 * blk / gp) AS blk, sum(-2 * tov / gp) AS tov
  FROM v JOIN newest USING (feed_id) WHERE gp <> 0 AND team_id IS NOT NULL GROUP BY ALL
), parts AS (
  UNPIVOT teams_points ON pts, fg3m, fg, ft, reb, ast, stl, blk, tov INTO NAME stat VALUE points
), gaps AS (
  SELECT *, avg(points) OVER (PARTITION BY league_id, stat) AS league_points FROM parts
), rounded AS (
  SELECT *, floor((points - league_points) * 1000000 + 0.5) / 1000000 AS gap FROM gaps
)
SELECT league_id, team_id, stat, points, league_points, gap,
  CAST(row_number() OVER (PARTITION BY league_id, team_id ORDER BY gap,
    list_position(['pts', 'fg3m', 'fg', 'ft', 'reb', 'ast', 'stl', 'blk', 'tov'], stat)) AS INTEGER) AS weakness
FROM rounded
