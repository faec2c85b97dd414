-- Each driver's share of their team's season points.
WITH cur AS (
  SELECT DISTINCT * FROM results r
  WHERE published_at = (SELECT max(published_at) FROM results x WHERE x.result_id = r.result_id)
), p AS (
  SELECT r.year, c.constructor_id, c.driver_id, sum(c.points) AS points
  FROM cur c JOIN races r ON r.race_id = c.race_id GROUP BY 1, 2, 3
)
SELECT year, constructor_id, driver_id, points, sum(points) OVER (PARTITION BY year, constructor_id) AS team_points,
  CASE WHEN sum(points) OVER (PARTITION BY year, constructor_id) <> 0 THEN points / sum(points) OVER (PARTITION BY year, constructor_id) END AS share
FROM p
