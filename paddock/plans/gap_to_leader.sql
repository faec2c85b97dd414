-- Gap in whole milliseconds to the first car across the line on each lap.
WITH l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY race_id, driver_id, lap ORDER BY received_at) AS rn FROM lap_times) WHERE rn = 1
), laps AS (
  SELECT race_id, driver_id, lap, position, recorded_at,
    coalesce(milliseconds, CASE WHEN regexp_full_match(regexp_replace(lap_time, '^\s+|\s+$', '', 'g'), '[0-9]+:[0-9]{2}\.[0-9]{3}')
      THEN CAST(CAST(split_part(trim(lap_time), ':', 1) AS BIGINT) * 60000
              + CAST(split_part(split_part(trim(lap_time), ':', 2), '.', 1) AS BIGINT) * 1000
              + CAST(split_part(trim(lap_time), '.', 2) AS BIGINT) AS INTEGER) END) AS lap_ms
  FROM l
), pits AS (SELECT DISTINCT race_id, driver_id, lap FROM pit_stops WHERE lap IS NOT NULL)
SELECT race_id, driver_id, lap,
  CAST(floor((epoch_us(recorded_at) - epoch_us(min(recorded_at) OVER (PARTITION BY race_id, lap))) / 1000) AS BIGINT) AS gap_ms
FROM laps
