-- Most recent earlier pit lap and tyre age for every lap.
WITH l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY race_id, driver_id, lap ORDER BY received_at) AS rn FROM lap_times) WHERE rn = 1
), laps AS (
  SELECT race_id, driver_id, lap, position, recorded_at,
    coalesce(milliseconds, CASE WHEN regexp_full_match(regexp_replace(lap_time, '^\s+|\s+$', '', 'g'), '[0-9]+:[0-9]{2}\.[0-9]{3}')
      THEN CAST(CAST(split_part(trim(lap_time), ':', 1) AS BIGINT) * 60000
              + CAST(split_part(split_part(trim(lap_time), ':', 2), '.', 1) AS BIGINT) * 1000
              + CAST(split_part(trim(lap_time), '.', 2) AS BIGINT) AS INTEGER) END) AS lap_ms
  FROM l
), pits AS (SELECT DISTINCT race_id, driver_id, lap FROM pit_stops WHERE lap IS NOT NULL), j AS (
  SELECT l.race_id, l.driver_id, l.lap, max(p.lap) AS last_pit_lap
  FROM laps l LEFT JOIN pits p ON p.race_id = l.race_id AND p.driver_id = l.driver_id AND p.lap < l.lap
  GROUP BY 1, 2, 3
)
SELECT race_id, driver_id, lap, CAST(last_pit_lap AS INTEGER) AS last_pit_lap, CAST(lap - coalesce(last_pit_lap, 0) AS INTEGER) AS tyre_age FROM j
