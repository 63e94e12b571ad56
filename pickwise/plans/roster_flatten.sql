-- One row per athlete per roster document: first copy of an id wins, then blank names drop.
WITH docs AS (
  SELECT DISTINCT ON (feed_id) feed_id, season_year, fetched_at, body FROM roster_feed
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
), teams AS (
  SELECT feed_id, season_year, fetched_at,
         unnest(json_extract(body, '$.teams[*]')) AS team,
         generate_subscripts(json_extract(body, '$.teams[*]'), 1) AS ti
  FROM docs
), entries AS (
  SELECT feed_id, season_year, fetched_at, ti,
         unnest(json_extract(team, '$.roster.entries[*]')) AS e,
         generate_subscripts(json_extract(team, '$.roster.entries[*]'), 1) AS ei
  FROM teams
), listed AS (
  SELECT feed_id, season_year, fetched_at, ti, ei,
         json_extract(e, '$.playerPoolEntry.player') AS p,
         TRY_CAST(json_extract(e, '$.playerPoolEntry.player.id') AS BIGINT) AS player_id
  FROM entries
), firsts AS (
  SELECT *, row_number() OVER (PARTITION BY feed_id, player_id ORDER BY ti, ei) AS occ
  FROM listed WHERE player_id IS NOT NULL AND player_id <> 0
), kept AS (
  SELECT *, regexp_replace(json_extract_string(p, '$.fullName'), '^\s+|\s+$', '', 'g') AS name
  FROM firsts WHERE occ = 1
)
SELECT feed_id, season_year, fetched_at, player_id, name,
  CASE TRY_CAST(json_extract(p, '$.defaultPositionId') AS BIGINT)
    WHEN 1 THEN 'PG' WHEN 2 THEN 'SG' WHEN 3 THEN 'SF' WHEN 4 THEN 'PF' WHEN 5 THEN 'C'
    WHEN 6 THEN 'SG' WHEN 7 THEN 'SF' WHEN 8 THEN 'PF' WHEN 9 THEN 'C' ELSE '?' END AS position,
  CASE WHEN coalesce(json_extract_string(p, '$.injuryStatus'), '') = '' THEN 'ACTIVE'
       ELSE json_extract_string(p, '$.injuryStatus') END AS injury_status,
  CAST(coalesce(TRY_CAST(json_extract(p, '$.proTeamId') AS BIGINT), 0) AS INTEGER) AS pro_team_id,
  CAST(row_number() OVER (PARTITION BY feed_id ORDER BY ti, ei) AS INTEGER) AS doc_order
FROM kept WHERE coalesce(name, '') <> ''
