-- Position ids and stored labels with the model ordinal.
WITH ids AS (
  SELECT DISTINCT default_position_id AS id FROM athlete_directory
), rows AS (
  SELECT 'id' AS kind, CAST(id AS VARCHAR) AS code,
    CASE id WHEN 1 THEN 'PG' WHEN 2 THEN 'SG' WHEN 3 THEN 'SF' WHEN 4 THEN 'PF' WHEN 5 THEN 'C'
            WHEN 6 THEN 'SG' WHEN 7 THEN 'SF' WHEN 8 THEN 'PF' WHEN 9 THEN 'C' ELSE '?' END AS label
  FROM ids
  UNION ALL
  SELECT DISTINCT 'label', position, position FROM players WHERE position IS NOT NULL
)
SELECT kind, code, label,
  CASE label WHEN 'PG' THEN 1.0 WHEN 'G' THEN 1.5 WHEN 'SG' THEN 2.0 WHEN 'SF' THEN 3.0
             WHEN 'F' THEN 3.5 WHEN 'PF' THEN 4.0 WHEN 'C' THEN 5.0 ELSE 3.0 END AS ordinal
FROM rows
