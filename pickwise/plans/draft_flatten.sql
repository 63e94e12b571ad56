-- One row per pick of the league's own team, in document order.
WITH docs AS (
  SELECT feed_id, league_id, season_year, my_team_id, body FROM draft_feed
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
), picks AS (
  SELECT feed_id, league_id, season_year, my_team_id,
         unnest(json_extract(body, '$.draftDetail.picks[*]')) AS p,
         generate_subscripts(json_extract(body, '$.draftDetail.picks[*]'), 1) AS pick_order
  FROM docs
)
SELECT feed_id, league_id, season_year, CAST(pick_order AS INTEGER) AS pick_order,
  TRY_CAST(json_extract(p, '$.playerId') AS BIGINT) AS player_id,
  CAST(TRY_CAST(json_extract(p, '$.teamId') AS BIGINT) AS INTEGER) AS team_id,
  CAST(TRY_CAST(json_extract(p, '$.roundId') AS BIGINT) AS INTEGER) AS round,
  CAST(TRY_CAST(json_extract(p, '$.roundPickNumber') AS BIGINT) AS INTEGER) AS round_pick
FROM picks WHERE TRY_CAST(json_extract(p, '$.teamId') AS BIGINT) = my_team_id
