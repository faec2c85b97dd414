-- Places gained and lost lap by lap per car.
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
  SELECT a.race_id, a.driver_id, b.position - a.position AS ch
  FROM laps a LEFT JOIN laps b ON b.race_id = a.race_id AND b.driver_id = a.driver_id AND b.lap = a.lap - 1
)
SELECT race_id, driver_id, CAST(coalesce(sum(ch) FILTER (WHERE ch > 0), 0) AS BIGINT) AS places_gained,
  CAST(coalesce(-sum(ch) FILTER (WHERE ch < 0), 0) AS BIGINT) AS places_lost
FROM c GROUP BY race_id, driver_id
