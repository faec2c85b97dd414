-- The ten youngest winners by age in days at their first win.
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
), a AS (
  SELECT w.driver_id, d.forename, d.surname, w.race_id, CAST(w.race_date - d.dob AS INTEGER) AS age_days
  FROM w JOIN drivers d ON d.driver_id = w.driver_id WHERE d.dob IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY age_days, driver_id) AS INTEGER) AS rank, driver_id, forename, surname, race_id, age_days
FROM a ORDER BY age_days, driver_id LIMIT 10
