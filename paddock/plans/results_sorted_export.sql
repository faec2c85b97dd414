-- Current results by race day (unknown races last), race, finishing order, result.
WITH cur AS (
  SELECT DISTINCT * FROM results r
  WHERE published_at = (SELECT max(published_at) FROM results x WHERE x.result_id = r.result_id)
)
SELECT r.race_date, c.race_id, c.position_order, c.result_id, c.driver_id, c.points
FROM cur c LEFT JOIN races r ON r.race_id = c.race_id
ORDER BY r.race_date NULLS LAST, c.race_id, c.position_order, c.result_id
