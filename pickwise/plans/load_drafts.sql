-- Draft-history rows from the latest document of each league and season.
WITH latest AS (
  SELECT * FROM draft_feed
  QUALIFY row_number() OVER (PARTITION BY league_id, season_year ORDER BY fetched_at DESC, feed_id DESC) = 1
), docs AS (
  SELECT feed_id, league_id, season_year, my_team_id, body FROM latest
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
), picks AS (
  SELECT feed_id, league_id, season_year, my_team_id, unnest(json_extract(body, '$.draftDetail.picks[*]')) AS p,
         generate_subscripts(json_extract(body, '$.draftDetail.picks[*]'), 1) AS pick_order
  FROM docs
), own AS (
  SELECT feed_id, league_id, season_year, TRY_CAST(json_extract(p, '$.playerId') AS BIGINT) AS player_id,
         CAST(TRY_CAST(json_extract(p, '$.roundId') AS BIGINT) AS INTEGER) AS round,
         CAST(TRY_CAST(json_extract(p, '$.roundPickNumber') AS BIGINT) AS INTEGER) AS pick_number
  FROM picks WHERE TRY_CAST(json_extract(p, '$.teamId') AS BIGINT) = my_team_id
), dir AS (
  SELECT athlete_id,
    regexp_replace(coalesce(first_name, '') || ' ' || coalesce(last_name, ''), '^\s+|\s+$', '', 'g') AS name,
    CASE default_position_id WHEN 1 THEN 'PG' WHEN 2 THEN 'SG' WHEN 3 THEN 'SF' WHEN 4 THEN 'PF' WHEN 5 THEN 'C'
      WHEN 6 THEN 'SG' WHEN 7 THEN 'SF' WHEN 8 THEN 'PF' WHEN 9 THEN 'C' ELSE '?' END AS position
  FROM athlete_directory QUALIFY row_number() OVER (PARTITION BY athlete_id ORDER BY entry_seq DESC) = 1
)
SELECT o.league_id,
  CAST(o.season_year - 1 AS VARCHAR) || '-' || lpad(CAST(o.season_year % 100 AS VARCHAR), 2, '0') AS season,
  o.round, o.pick_number, o.player_id,
  CASE WHEN d.athlete_id IS NULL THEN 'id=' || CAST(o.player_id AS VARCHAR) ELSE d.name END AS player_name,
  CASE WHEN d.athlete_id IS NULL THEN '?' ELSE d.position END AS position,
  0.0 AS fantasy_ppg_that_season
FROM own o LEFT JOIN dir d ON d.athlete_id = o.player_id
