-- Pit lap time minus the car's median clean lap.
WITH l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY race_id, driver_id, lap ORDER BY received_at) AS rn FROM lap_times) WHERE rn = 1
), laps AS (
  SELECT race_id, driver_id, lap, position, recorded_at,
    coalesce(milliseconds, CASE WHEN regexp_full_match(regexp_replace(lap_time, '^\s+|\s+$', '', 'g'), '[0-9]+:[0-9]{2}\.[0-9]{3}')
      THEN CAST(CAST(split_part(trim(lap_time), ':', 1) AS BIGINT) * 60000
              + CAST(split_part(split_part(trim(lap_time), ':', 2), '.', 1) AS BIGINT) * 1000
              + CAST(split_part(trim(lap_time), '.', 2) AS BIGINT) AS INTEGER) END) AS lap_ms
  FROM l
), pits AS (SELECT DISTINCT race_id, driver_id, lap FROM pit_stops WHERE lap IS NOT NULL), c AS (
  SELECT * FROM laps WHERE lap <> 1 AND lap_ms IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM pits p WHERE p.race_id = laps.race_id AND p.driver_id = laps.driver_id AND p.lap = laps.lap)
), m AS (SELECT race_id, driver_id, median(lap_ms) AS med FROM c GROUP BY 1, 2),
s AS (SELECT race_id, driver_id, stop, min(lap) AS lap FROM pit_stops WHERE stop IS NOT NULL GROUP BY 1, 2, 3)
SELECT s.race_id, s.driver_id, s.stop, s.lap, CAST(l.lap_ms AS DOUBLE) - m.med AS loss_ms
FROM s LEFT JOIN laps l ON l.race_id = s.race_id AND l.driver_id = s.driver_id AND l.lap = s.lap
LEFT JOIN m ON m.race_id = s.race_id AND m.driver_id = s.driver_id
