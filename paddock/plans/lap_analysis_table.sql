-- Every lap with its race, the car's result and whether it stopped.
WITH laps AS (
  SELECT *, regexp_replace(lap_time, '^\s+|\s+$', '', 'g') AS t FROM lap_times
  QUALIFY row_number() OVER (PARTITION BY race_id, driver_id, lap ORDER BY received_at) = 1
), cur AS (
  SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY published_at DESC) = 1
), cars AS (
  SELECT race_id, driver_id, constructor_id, grid FROM cur QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY result_id) = 1
), pits AS (SELECT DISTINCT race_id, driver_id, lap, true AS stopped FROM pit_stops)
SELECT race_id, driver_id, lap, series, year, circuit_id, constructor_id, grid, position,
  coalesce(milliseconds, CASE WHEN regexp_full_match(t, '[0-9]+:[0-9]{2}\.[0-9]{3}') THEN
    CAST(CAST(split_part(t, ':', 1) AS BIGINT) * 60000 + CAST(replace(split_part(t, ':', 2), '.', '') AS BIGINT) AS INTEGER) END) AS lap_ms,
  coalesce(stopped, false) AS pit_lap, recorded_at
FROM laps LEFT JOIN races USING (race_id) LEFT JOIN cars USING (race_id, driver_id) LEFT JOIN pits USING (race_id, driver_id, lap)
