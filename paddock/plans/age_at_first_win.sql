-- Each known winner's first win and age that day.
WITH cur AS (
  SELECT DISTINCT * FROM results r
  WHERE published_at = (SELECT max(published_at) FROM results x WHERE x.result_id = r.result_id)
), st AS (
  SELECT c.race_id, c.driver_id, min(c.position) AS position, min(c.position_order) AS position_order,
         sum(c.points) AS points, any_value(r.year) AS year, any_value(r.race_date) AS race_date
  FROM cur c JOIN races r ON r.race_id = c.race_id GROUP BY c.race_id, c.driver_id
), w AS (
  SELECT driver_id, arg_min(race_id, (race_date, race_id)) AS race_id, min(race_date) AS race_date
  FROM st WHERE position = 1 GROUP BY driver_id
)
SELECT w.driver_id, w.race_id, w.race_date, CAST(w.race_date - d.dob AS INTEGER) AS age_days, CAST(year(w.race_date) - year(d.dob) - CASE WHEN month(w.race_date) * 100 + day(w.race_date) < month(d.dob) * 100 + day(d.dob) THEN 1 ELSE 0 END AS INTEGER) AS age_years
FROM w JOIN drivers d ON d.driver_id = w.driver_id
