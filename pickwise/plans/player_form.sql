-- Score per game between one landed document and the next, per player and season.
WITH docs AS (
  SELECT DISTINCT ON (feed_id) feed_id, season_year, fetched_at, body FROM roster_feed
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
), teams AS (
  SELECT feed_id, season_year, unnest(json_extract(body, '$.teams[*]')) AS team,
         generate_subscripts(json_extract(body, '$.teams[*]'), 1) AS ti
  FROM docs
), entries AS (
  SELECT feed_id, season_year, ti, unnest(json_extract(team, '$.roster.entries[*]')) AS e,
         generate_subscripts(json_extract(team, '$.roster.entries[*]'), 1) AS ei
  FROM teams
), listed AS (
  SELECT feed_id, season_year, ti, ei, json_extract(e, '$.playerPoolEntry.player') AS p,
         TRY_CAST(json_extract(e, '$.playerPoolEntry.player.id') AS BIGINT) AS player_id
  FROM entries
), firsts AS (
  SELECT *, row_number() OVER (PARTITION BY feed_id, player_id ORDER BY ti, ei) AS occ
  FROM listed WHERE player_id IS NOT NULL AND player_id <> 0
), kept AS (
  SELECT feed_id, season_year, player_id, p FROM firsts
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
  SELECT k.feed_id, k.season_year, k.player_id, c.m FROM kept k
  LEFT JOIN chosen c ON c.feed_id = k.feed_id AND c.player_id = k.player_id AND c.r = 1
), v AS (
  SELECT feed_id, season_year, player_id,
    CAST(trunc(coalesce(TRY_CAST(json_extract(m, '$."42"') AS DOUBLE), 0)) AS INTEGER) AS gp,
    coalesce(TRY_CAST(json_extract(m, '$."28"') AS DOUBLE), 0) AS mins,
    TRY_CAST(json_extract(m, '$."0"') AS DOUBLE) AS pts,
    TRY_CAST(json_extract(m, '$."6"') AS DOUBLE) AS reb,
    TRY_CAST(json_extract(m, '$."3"') AS DOUBLE) AS ast,
    TRY_CAST(json_extract(m, '$."2"') AS DOUBLE) AS stl,
    TRY_CAST(json_extract(m, '$."1"') AS DOUBLE) AS blk,
    TRY_CAST(json_extract(m, '$."9"') AS DOUBLE) AS tov,
    TRY_CAST(json_extract(m, '$."13"') AS DOUBLE) AS fgm,
    TRY_CAST(json_extract(m, '$."14"') AS DOUBLE) AS fga,
    TRY_CAST(json_extract(m, '$."15"') AS DOUBLE) AS ftm,
    TRY_CAST(json_extract(m, '$."16"') AS DOUBLE) AS fta,
    TRY_CAST(json_extract(m, '$."17"') AS DOUBLE) AS fg3m,
    coalesce(TRY_CAST(json_extract(m, '$."18"') AS DOUBLE), 0) AS fg3a
  FROM totals
), observed AS (
  SELECT v.*, d.fetched_at, pts + fg3m + fgm * 2.0 - fga + ftm - fta + reb + ast * 2.0 + stl * 4.0 + blk * 4.0 - tov * 2.0 AS points
  FROM v JOIN docs d USING (feed_id) WHERE gp <> 0
), compared AS (
  SELECT *, max(gp) OVER (PARTITION BY player_id, season_year ORDER BY fetched_at, feed_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS most
  FROM observed WHERE points IS NOT NULL
), counted AS (
  SELECT *, lag(gp, 1, 0) OVER w AS gp_before, lag(points, 1, 0.0) OVER w AS points_before
  FROM compared WHERE most IS NULL OR gp > most
  WINDOW w AS (PARTITION BY player_id, season_year ORDER BY fetched_at, feed_id)
)
SELECT player_id, CAST(season_year - 1 AS VARCHAR) || '-' || lpad(CAST(season_year % 100 AS VARCHAR), 2, '0') AS season,
  gp, fetched_at, CAST(gp - gp_before AS INTEGER) AS games, (points - points_before) / (gp - gp_before) AS form,
  floor((pts / gp + fg3m / gp + fgm / gp * 2.0 + fga / gp * -1.0 + ftm / gp + fta / gp * -1.0 + reb / gp
         + ast / gp * 2.0 + stl / gp * 4.0 + blk / gp * 4.0 + tov / gp * -2.0) * 100 + 0.5) / 100 AS season_score
FROM counted
