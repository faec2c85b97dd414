-- One lap time per feed row from either field, with its source.
WITH t AS (
  SELECT *, CASE WHEN regexp_full_match(regexp_replace(lap_time, '^\s+|\s+$', '', 'g'), '[0-9]+:[0-9]{2}\.[0-9]{3}')
      THEN CAST(CAST(split_part(trim(lap_time), ':', 1) AS BIGINT) * 60000
              + CAST(split_part(split_part(trim(lap_time), ':', 2), '.', 1) AS BIGINT) * 1000
              + CAST(split_part(trim(lap_time), '.', 2) AS BIGINT) AS INTEGER) END AS txt
  FROM lap_times
)
SELECT race_id, driver_id, lap, received_at, coalesce(milliseconds, txt) AS lap_ms,
  CASE WHEN milliseconds IS NOT NULL THEN 'milliseconds' WHEN txt IS NOT NULL THEN 'text' ELSE 'none' END AS source,
  CASE WHEN milliseconds IS NOT NULL AND txt IS NOT NULL THEN milliseconds = txt END AS agree
FROM t
