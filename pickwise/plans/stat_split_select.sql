-- One row per stat of each kept athlete's full-season actual entry.
WITH docs AS (
  SELECT DISTINCT ON (feed_id) feed_id, season_year, body FROM roster_feed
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
), keys AS (
  SELECT feed_id, player_id, m, unnest(json_keys(m)) AS stat_id FROM totals WHERE m IS NOT NULL
)
SELECT feed_id, player_id, stat_id, CAST(json_extract(m, '$."' || stat_id || '"') AS DOUBLE) AS value FROM keys
