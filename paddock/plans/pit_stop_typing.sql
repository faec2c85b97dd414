-- Every pit stop row with exact seconds and a parse status.
WITH t AS (SELECT *, regexp_replace(duration, '^\s+|\s+$', '', 'g') AS d FROM pit_stops),
v AS (
  SELECT *, CASE WHEN regexp_full_match(d, '[0-9]+(\.[0-9]{1,3})?') THEN TRY_CAST(d AS DECIMAL(9,3))
         WHEN regexp_full_match(d, '[0-9]+:[0-9]{2}(\.[0-9]{1,3})?')
           THEN CAST(CAST(split_part(d, ':', 1) AS DECIMAL(18,0)) * 60 + CAST(split_part(d, ':', 2) AS DECIMAL(9,3)) AS DECIMAL(9,3))
    END AS duration_s FROM t
)
SELECT race_id, driver_id, stop, lap, duration, duration_s,
  CASE WHEN duration IS NULL OR d IN ('', '\N') THEN 'missing' WHEN duration_s IS NOT NULL THEN 'ok' ELSE 'malformed' END AS status
FROM v
