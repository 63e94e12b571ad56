-- Athlete id -> name and position from the latest listing.
WITH last AS (
  SELECT *, row_number() OVER (PARTITION BY athlete_id ORDER BY entry_seq DESC) AS r FROM athlete_directory
)
SELECT athlete_id,
  regexp_replace(coalesce(first_name, '') || ' ' || coalesce(last_name, ''), '^\s+|\s+$', '', 'g') AS name,
  CASE default_position_id WHEN 1 THEN 'PG' WHEN 2 THEN 'SG' WHEN 3 THEN 'SF' WHEN 4 THEN 'PF' WHEN 5 THEN 'C'
    WHEN 6 THEN 'SG' WHEN 7 THEN 'SF' WHEN 8 THEN 'PF' WHEN 9 THEN 'C' ELSE '?' END AS position
FROM last WHERE r = 1
