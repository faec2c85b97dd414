-- Each car's laps and place at every full minute of a race.
WITH laps AS (
  SELECT race_id, driver_id, lap, recorded_at FROM lap_times
  QUALIFY row_number() OVER (PARTITION BY race_id, driver_id, lap ORDER BY received_at) = 1
), spans AS (
  SELECT race_id, time_bucket(INTERVAL 1 MINUTE, min(recorded_at) + INTERVAL 59999999 MICROSECOND) AS first,
    time_bucket(INTERVAL 1 MINUTE, max(recorded_at) + INTERVAL 59999999 MICROSECOND) AS last FROM laps GROUP BY race_id
), frames AS (SELECT race_id, unnest(generate_series(first, last, INTERVAL 1 MINUTE)) AS frame FROM spans),
seen AS (
  SELECT frame, l.* FROM frames f JOIN laps l ON l.race_id = f.race_id AND l.recorded_at <= f.frame
  QUALIFY row_number() OVER (PARTITION BY l.race_id, frame, driver_id ORDER BY lap DESC) = 1
)
SELECT race_id, frame, driver_id, lap AS laps,
  CAST(row_number() OVER (PARTITION BY race_id, frame ORDER BY lap DESC, recorded_at, driver_id) AS INTEGER) AS place
FROM seen
