-- Places gained from the grid to the end of lap 1.
WITH l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY race_id, driver_id, lap ORDER BY received_at) AS rn FROM lap_times) WHERE rn = 1
), laps AS (
  SELECT race_id, driver_id, lap, position, recorded_at,
    coalesce(milliseconds, CASE WHEN regexp_full_match(regexp_replace(lap_time, '^\s+|\s+$', '', 'g'), '[0-9]+:[0-9]{2}\.[0-9]{3}')
      THEN CAST(CAST(split_part(trim(lap_time), ':', 1) AS BIGINT) * 60000
              + CAST(split_part(split_part(trim(lap_time), ':', 2), '.', 1) AS BIGINT) * 1000
              + CAST(split_part(trim(lap_time), '.', 2) AS BIGINT) AS INTEGER) END) AS lap_ms
  FROM l
), pits AS (SELECT DISTINCT race_id, driver_id, lap FROM pit_stops WHERE lap IS NOT NULL), cur AS (
  SELECT DISTINCT * FROM results r
  WHERE published_at = (SELECT max(published_at) FROM results x WHERE x.result_id = r.result_id)
)
SELECT c.result_id, c.race_id, c.driver_id, c.grid, l.position AS lap1_position, CAST(c.grid - l.position AS INTEGER) AS gain
FROM cur c JOIN laps l ON l.race_id = c.race_id AND l.driver_id = c.driver_id AND l.lap = 1
WHERE c.grid > 0 AND l.position IS NOT NULL
