-- Players refreshed from landed rosters and standings.
WITH docs AS (
  SELECT DISTINCT ON (feed_id) feed_id, season_year, fetched_at, body FROM roster_feed
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
), teams AS (
  SELECT feed_id, season_year, fetched_at, unnest(json_extract(body, '$.teams[*]')) AS team,
         generate_subscripts(json_extract(body, '$.teams[*]'), 1) AS ti
  FROM docs
), entries AS (
  SELECT feed_id, season_year, fetched_at, ti, unnest(json_extract(team, '$.roster.entries[*]')) AS e,
         generate_subscripts(json_extract(team, '$.roster.entries[*]'), 1) AS ei
  FROM teams
), listed AS (
  SELECT feed_id, season_year, fetched_at, ti, ei, json_extract(e, '$.playerPoolEntry.player') AS p,
         TRY_CAST(json_extract(e, '$.playerPoolEntry.player.id') AS BIGINT) AS player_id
  FROM entries
), firsts AS (
  SELECT *, row_number() OVER (PARTITION BY feed_id, player_id ORDER BY ti, ei) AS occ
  FROM listed WHERE player_id IS NOT NULL AND player_id <> 0
), kept AS (
  SELECT *, regexp_replace(json_extract_string(p, '$.fullName'), '^\s+|\s+$', '', 'g') AS name FROM firsts
  WHERE occ = 1 AND coalesce(regexp_replace(json_extract_string(p, '$.fullName'), '^\s+|\s+$', '', 'g'), '') <> ''
), kept2 AS (
  SELECT *, row_number() OVER (PARTITION BY feed_id ORDER BY ti, ei) AS doc_order,
    CASE TRY_CAST(json_extract(p, '$.defaultPositionId') AS BIGINT)
      WHEN 1 THEN 'PG' WHEN 2 THEN 'SG' WHEN 3 THEN 'SF' WHEN 4 THEN 'PF' WHEN 5 THEN 'C'
      WHEN 6 THEN 'SG' WHEN 7 THEN 'SF' WHEN 8 THEN 'PF' WHEN 9 THEN 'C' ELSE '?' END AS position,
    CASE WHEN coalesce(json_extract_string(p, '$.injuryStatus'), '') = '' THEN 'ACTIVE'
         ELSE json_extract_string(p, '$.injuryStatus') END AS injury_status,
    CAST(coalesce(TRY_CAST(json_extract(p, '$.proTeamId') AS BIGINT), 0) AS INTEGER) AS pro_team_id
  FROM kept
), splits AS (
  SELECT feed_id, player_id, unnest(json_extract(p, '$.stats[*]')) AS st,
         generate_subscripts(json_extract(p, '$.stats[*]'), 1) AS si
  FROM kept2
), chosen AS (
  SELECT feed_id, player_id, json_extract(st, '$.stats') AS m,
         row_number() OVER (PARTITION BY feed_id, player_id ORDER BY si) AS r
  FROM splits
  WHERE TRY_CAST(json_extract(st, '$.statSplitTypeId') AS BIGINT) = 0
    AND TRY_CAST(json_extract(st, '$.statSourceId') AS BIGINT) = 0
    AND TRY_CAST(json_extract(st, '$.scoringPeriodId') AS BIGINT) = 0
), totals AS (
  SELECT k.feed_id, k.season_year, k.fetched_at, k.player_id, k.name, k.position, k.injury_status,
         k.pro_team_id, k.doc_order, c.m
  FROM kept2 k LEFT JOIN chosen c ON c.feed_id = k.feed_id AND c.player_id = k.player_id AND c.r = 1
), t AS (
  SELECT * EXCLUDE (m),
    CAST(trunc(coalesce(TRY_CAST(json_extract(m, '$."42"') AS DOUBLE), 0)) AS INTEGER) AS gp,
    coalesce(TRY_CAST(json_extract(m, '$."28"') AS DOUBLE), 0) AS t_min,
    coalesce(TRY_CAST(json_extract(m, '$."0"') AS DOUBLE), 0) AS t_pts,
    coalesce(TRY_CAST(json_extract(m, '$."6"') AS DOUBLE), 0) AS t_reb,
    coalesce(TRY_CAST(json_extract(m, '$."3"') AS DOUBLE), 0) AS t_ast,
    coalesce(TRY_CAST(json_extract(m, '$."2"') AS DOUBLE), 0) AS t_stl,
    coalesce(TRY_CAST(json_extract(m, '$."1"') AS DOUBLE), 0) AS t_blk,
    coalesce(TRY_CAST(json_extract(m, '$."9"') AS DOUBLE), 0) AS t_tov,
    coalesce(TRY_CAST(json_extract(m, '$."13"') AS DOUBLE), 0) AS t_fgm,
    coalesce(TRY_CAST(json_extract(m, '$."14"') AS DOUBLE), 0) AS t_fga,
    coalesce(TRY_CAST(json_extract(m, '$."15"') AS DOUBLE), 0) AS t_ftm,
    coalesce(TRY_CAST(json_extract(m, '$."16"') AS DOUBLE), 0) AS t_fta,
    coalesce(TRY_CAST(json_extract(m, '$."17"') AS DOUBLE), 0) AS t_fg3m,
    coalesce(TRY_CAST(json_extract(m, '$."18"') AS DOUBLE), 0) AS t_fg3a
  FROM totals
), s1 AS (
  SELECT *,
    CAST(season_year - 1 AS VARCHAR) || '-' || lpad(CAST(season_year % 100 AS VARCHAR), 2, '0') AS season,
    floor(t_min * 10 + 0.5) / 10 AS min,
    floor(t_pts / gp * 100 + 0.5) / 100 AS pts, floor(t_reb / gp * 100 + 0.5) / 100 AS reb,
    floor(t_ast / gp * 100 + 0.5) / 100 AS ast, floor(t_stl / gp * 100 + 0.5) / 100 AS stl,
    floor(t_blk / gp * 100 + 0.5) / 100 AS blk, floor(t_tov / gp * 100 + 0.5) / 100 AS tov,
    floor(t_fgm / gp * 100 + 0.5) / 100 AS fgm, floor(t_fga / gp * 100 + 0.5) / 100 AS fga,
    floor(t_ftm / gp * 100 + 0.5) / 100 AS ftm, floor(t_fta / gp * 100 + 0.5) / 100 AS fta,
    floor(t_fg3m / gp * 100 + 0.5) / 100 AS fg3m, floor(t_fg3a / gp * 100 + 0.5) / 100 AS fg3a,
    floor((t_pts / gp + t_fg3m / gp + t_fgm / gp * 2.0 + t_fga / gp * -1.0 + t_ftm / gp + t_fta / gp * -1.0
           + t_reb / gp + t_ast / gp * 2.0 + t_stl / gp * 4.0 + t_blk / gp * 4.0 + t_tov / gp * -2.0) * 100 + 0.5) / 100 AS score
  FROM t WHERE gp <> 0
), scored AS (
  SELECT *, floor(score * gp * 10 + 0.5) / 10 AS total FROM s1
), sdocs AS (
  SELECT feed_id, season_year, body FROM standings_feed WHERE json_valid(body) AND json_type(body) = 'OBJECT'
), sconfs AS (
  SELECT feed_id, season_year, unnest(json_extract(body, '$.children[*]')) AS c,
         generate_subscripts(json_extract(body, '$.children[*]'), 1) AS ci
  FROM sdocs
), sentries AS (
  SELECT feed_id, season_year, ci,
         CASE WHEN contains(coalesce(json_extract_string(c, '$.name'), ''), 'East') THEN 'East' ELSE 'West' END AS conf,
         unnest(json_extract(c, '$.standings.entries[*]')) AS e,
         generate_subscripts(json_extract(c, '$.standings.entries[*]'), 1) AS ei
  FROM sconfs
), steams AS (
  SELECT *, TRY_CAST(json_extract_string(e, '$.team.id') AS INTEGER) AS team_id,
         coalesce(json_extract_string(e, '$.team.abbreviation'), '?') AS abbr,
         row_number() OVER (PARTITION BY feed_id ORDER BY ci, ei) AS pos
  FROM sentries
), sstats AS (
  SELECT feed_id, pos, unnest(json_extract(e, '$.stats[*]')) AS s,
         generate_subscripts(json_extract(e, '$.stats[*]'), 1) AS si
  FROM steams
), vals AS (
  SELECT feed_id, pos, si, json_extract_string(s, '$.name') AS name,
         coalesce(TRY_CAST(json_extract_string(s, '$.value') AS DOUBLE),
                  TRY_CAST(json_extract_string(s, '$.displayValue') AS DOUBLE)) AS v
  FROM sstats
), last AS (
  SELECT feed_id, pos, name, arg_max(v, si) AS v FROM vals WHERE v IS NOT NULL GROUP BY feed_id, pos, name
), rec AS (
  SELECT t.feed_id, t.season_year, t.team_id, t.abbr, t.conf, t.pos,
    CAST(trunc(coalesce(max(l.v) FILTER (WHERE l.name = 'wins'), 0)) AS INTEGER) AS wins,
    CAST(trunc(coalesce(max(l.v) FILTER (WHERE l.name = 'losses'), 0)) AS INTEGER) AS losses,
    coalesce(floor(max(l.v) FILTER (WHERE l.name = 'winPercent') * 1000 + 0.5) / 1000, 0.5) AS win_pct,
    CAST(trunc(coalesce(max(l.v) FILTER (WHERE l.name = 'playoffSeed'), 0)) AS INTEGER) AS seed
  FROM steams t LEFT JOIN last l ON l.feed_id = t.feed_id AND l.pos = t.pos
  WHERE t.team_id IS NOT NULL AND t.team_id <> 0
  GROUP BY t.feed_id, t.season_year, t.team_id, t.abbr, t.conf, t.pos
), stand AS (
  SELECT feed_id, season_year, team_id, abbr, conf, wins, losses, win_pct, seed FROM rec
  QUALIFY row_number() OVER (PARTITION BY feed_id, team_id ORDER BY pos DESC) = 1
), latest_doc AS (
  SELECT feed_id, season_year FROM standings_feed
  QUALIFY row_number() OVER (PARTITION BY season_year ORDER BY fetched_at DESC, feed_id DESC) = 1
), standings AS (
  SELECT s.* FROM stand s JOIN latest_doc d ON d.feed_id = s.feed_id
), enriched AS (
  SELECT r.*, coalesce(s.abbr, '') AS team_abbr, coalesce(s.conf, '') AS team_conf,
    coalesce(s.wins, 0) AS team_wins, coalesce(s.losses, 0) AS team_losses,
    coalesce(s.win_pct, 0.5) AS team_win_pct, coalesce(s.seed, 0) AS team_seed, s.team_id IS NOT NULL AS matched
  FROM scored r LEFT JOIN standings s ON s.season_year = r.season_year AND s.team_id = r.pro_team_id
), latest AS (
  SELECT player_id, name, position,
    CASE WHEN season_year = 2026 THEN injury_status ELSE 'ACTIVE' END AS injury_status
  FROM enriched WHERE gp > 0
  QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY season_year DESC, fetched_at DESC, feed_id DESC) = 1
), team AS (
  SELECT player_id, team_abbr FROM enriched WHERE team_abbr <> '' AND gp > 0
  QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY season_year DESC, fetched_at DESC, feed_id DESC) = 1
)
SELECT coalesce(p.player_id, l.player_id) AS player_id,
  CASE WHEN l.player_id IS NULL THEN p.provider_id ELSE l.player_id END AS provider_id,
  CASE WHEN l.player_id IS NULL THEN p.name ELSE l.name END AS name,
  CASE WHEN l.player_id IS NULL THEN p.team ELSE coalesce(t.team_abbr, p.team, '') END AS team,
  CASE WHEN l.player_id IS NULL THEN p.position ELSE l.position END AS position,
  CASE WHEN l.player_id IS NULL THEN p.injury_status ELSE l.injury_status END AS injury_status
FROM players p FULL OUTER JOIN latest l ON l.player_id = p.player_id
LEFT JOIN team t ON t.player_id = l.player_id
