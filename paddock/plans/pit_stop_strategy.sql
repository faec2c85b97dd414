-- Cars per race by number of pit stops.
WITH cur AS (
  SELECT DISTINCT * FROM results r
  WHERE published_at = (SELECT max(published_at) FROM results x WHERE x.result_id = r.result_id)
), cars AS (SELECT DISTINCT race_id, driver_id FROM cur),
s AS (SELECT race_id, driver_id, count(DISTINCT stop) AS n FROM pit_stops GROUP BY 1, 2)
SELECT c.race_id, CAST(coalesce(s.n, 0) AS BIGINT) AS stops, count(*) AS cars
FROM cars c LEFT JOIN s ON s.race_id = c.race_id AND s.driver_id = c.driver_id GROUP BY 1, 2
