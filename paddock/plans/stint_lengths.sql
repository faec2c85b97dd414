-- Stints between pit stops per car.
WITH l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY race_id, driver_id, lap ORDER BY received_at) AS rn FROM lap_times) WHERE rn = 1
), laps AS (
  SELECT race_id, driver_id, lap, position, recorded_at,
    coalesce(milliseconds, CASE WHEN regexp_full_match(regexp_replace(lap_time, '^\s+|\s+$', '', 'g'), '[0-9]+:[0-9]{2}\.[0-9]{3}')
      THEN CAST(CAST(split_part(trim(lap_time), ':', 1) AS BIGINT) * 60000
              + CAST(split_part(split_part(trim(lap_time), ':', 2), '.', 1) AS BIGINT) * 1000
              + CAST(split_part(trim(lap_time), '.', 2) AS BIGINT) AS INTEGER) END) AS lap_ms
  FROM l
), pits AS (SELECT DISTINCT race_id, driver_id, lap FROM pit_stops WHERE lap IS NOT NULL), last AS (SELECT race_id, driver_id, max(lap) AS last_lap FROM laps GROUP BY 1, 2),
b AS (
  SELECT race_id, driver_id, 1 AS first_lap FROM last
  UNION
  SELECT p.race_id, p.driver_id, p.lap + 1 FROM pits p JOIN last l ON l.race_id = p.race_id AND l.driver_id = p.driver_id
  WHERE p.lap < l.last_lap AND p.lap >= 1
), s AS (
  SELECT b.race_id, b.driver_id, CAST(row_number() OVER w AS INTEGER) AS stint, b.first_lap,
    CAST(coalesce(lead(b.first_lap) OVER w - 1, l.last_lap) AS INTEGER) AS last_lap
  FROM b JOIN last l ON l.race_id = b.race_id AND l.driver_id = b.driver_id
  WINDOW w AS (PARTITION BY b.race_id, b.driver_id ORDER BY b.first_lap)
)
SELECT s.race_id, s.driver_id, s.stint, s.first_lap, s.last_lap,
  (SELECT count(*) FROM laps x WHERE x.race_id = s.race_id AND x.driver_id = s.driver_id AND x.lap BETWEEN s.first_lap AND s.last_lap) AS laps
FROM s
