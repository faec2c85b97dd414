-- Career totals per known driver with a start.
WITH cur AS (
  SELECT DISTINCT * FROM results r
  WHERE published_at = (SELECT max(published_at) FROM results x WHERE x.result_id = r.result_id)
), st AS (
  SELECT c.race_id, c.driver_id, min(c.position) AS position, min(c.position_order) AS position_order,
         sum(c.points) AS points, any_value(r.year) AS year, any_value(r.race_date) AS race_date
  FROM cur c JOIN races r ON r.race_id = c.race_id GROUP BY c.race_id, c.driver_id
)
SELECT driver_id, count(*) AS starts, count(*) FILTER (WHERE position = 1) AS wins,
  count(*) FILTER (WHERE position BETWEEN 1 AND 3) AS podiums, sum(points) AS points,
  min(year) AS first_year, max(year) AS last_year, min(position) AS best_position
FROM st WHERE driver_id IN (SELECT driver_id FROM drivers) GROUP BY driver_id
