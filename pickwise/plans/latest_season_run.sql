-- The latest unbroken run of season years with a usable roster document, within 2020-2027.
WITH y AS (
  SELECT DISTINCT season_year FROM roster_feed
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.teams') = 'ARRAY'
    AND season_year BETWEEN 2020 AND 2027
), i AS (
  SELECT season_year, season_year - row_number() OVER (ORDER BY season_year) AS island FROM y
)
SELECT CAST(season_year AS INTEGER) AS season_year,
       CAST(season_year - 1 AS VARCHAR) || '-' || lpad(CAST(season_year % 100 AS VARCHAR), 2, '0') AS season
FROM i WHERE island = (SELECT max(island) FROM i)
