-- Per roster document and athlete id: first listed position, occurrences, blank first name.
WITH docs AS (
  SELECT DISTINCT ON (feed_id) feed_id, body FROM roster_feed
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
), teams AS (
  SELECT feed_id, unnest(json_extract(body, '$.teams[*]')) AS team,
         generate_subscripts(json_extract(body, '$.teams[*]'), 1) AS ti
  FROM docs
), entries AS (
  SELECT feed_id, ti, unnest(json_extract(team, '$.roster.entries[*]')) AS e,
         generate_subscripts(json_extract(team, '$.roster.entries[*]'), 1) AS ei
  FROM teams
), listed AS (
  SELECT feed_id, ti, ei, json_extract_string(e, '$.playerPoolEntry.player.fullName') AS full_name,
         TRY_CAST(json_extract(e, '$.playerPoolEntry.player.id') AS BIGINT) AS player_id
  FROM entries
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY feed_id ORDER BY ti, ei) AS listed_order,
         row_number() OVER (PARTITION BY feed_id, player_id ORDER BY ti, ei) AS occ,
         count(*) OVER (PARTITION BY feed_id, player_id) AS occurrences
  FROM listed WHERE player_id IS NOT NULL AND player_id <> 0
)
SELECT feed_id, player_id, CAST(listed_order AS INTEGER) AS first_order, CAST(occurrences AS INTEGER) AS occurrences,
       coalesce(regexp_replace(full_name, '^\s+|\s+$', '', 'g'), '') = '' AS first_name_blank
FROM numbered WHERE occ = 1
