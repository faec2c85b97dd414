-- Head-to-head finishes between teammates per team and season.
WITH cur AS (
  SELECT DISTINCT * FROM results r
  WHERE published_at = (SELECT max(published_at) FROM results x WHERE x.result_id = r.result_id)
), cars AS (
  SELECT race_id, constructor_id, driver_id, min(position_order) AS o FROM cur GROUP BY 1, 2, 3
)
SELECT r.year, a.constructor_id, a.driver_id AS driver_a, b.driver_id AS driver_b, count(*) AS races,
  count(*) FILTER (WHERE a.o < b.o) AS a_ahead, count(*) FILTER (WHERE b.o < a.o) AS b_ahead
FROM cars a JOIN cars b ON a.race_id = b.race_id AND a.constructor_id = b.constructor_id AND a.driver_id < b.driver_id
JOIN races r ON r.race_id = a.race_id
GROUP BY r.year, a.constructor_id, a.driver_id, b.driver_id
