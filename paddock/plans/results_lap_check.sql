-- Results whose lap count disagrees with the timing feed.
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
), f AS (SELECT race_id, driver_id, count(*) AS n, max(lap) AS mx FROM laps GROUP BY 1, 2)
SELECT c.result_id, c.race_id, c.driver_id, c.laps, coalesce(f.n, 0) AS feed_laps, f.mx AS feed_max_lap
FROM cur c LEFT JOIN f ON f.race_id = c.race_id AND f.driver_id = c.driver_id
WHERE NOT (coalesce(c.laps = coalesce(f.n, 0), false) AND coalesce(c.laps = f.mx, false))
