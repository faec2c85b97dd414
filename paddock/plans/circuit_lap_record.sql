-- Fastest lap ever at each circuit.
WITH l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY race_id, driver_id, lap ORDER BY received_at) AS rn FROM lap_times) WHERE rn = 1
), laps AS (
  SELECT race_id, driver_id, lap, position, recorded_at,
    coalesce(milliseconds, CASE WHEN regexp_full_match(regexp_replace(lap_time, '^\s+|\s+$', '', 'g'), '[0-9]+:[0-9]{2}\.[0-9]{3}')
      THEN CAST(CAST(split_part(trim(lap_time), ':', 1) AS BIGINT) * 60000
              + CAST(split_part(split_part(trim(lap_time), ':', 2), '.', 1) AS BIGINT) * 1000
              + CAST(split_part(trim(lap_time), '.', 2) AS BIGINT) AS INTEGER) END) AS lap_ms
  FROM l
), pits AS (SELECT DISTINCT race_id, driver_id, lap FROM pit_stops WHERE lap IS NOT NULL), j AS (SELECT laps.*, r.circuit_id, r.year, r.race_date FROM laps JOIN races r ON r.race_id = laps.race_id WHERE lap_ms IS NOT NULL)
SELECT circuit_id, arg_min(race_id, (lap_ms, race_date, race_id, driver_id, lap)) AS race_id,
  arg_min(year, (lap_ms, race_date, race_id, driver_id, lap)) AS year,
  arg_min(driver_id, (lap_ms, race_date, race_id, driver_id, lap)) AS driver_id,
  arg_min(lap, (lap_ms, race_date, race_id, driver_id, lap)) AS lap, min(lap_ms) AS lap_ms
FROM j GROUP BY circuit_id
