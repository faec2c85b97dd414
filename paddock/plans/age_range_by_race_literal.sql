-- Age range per race over drivers with a stop there and any result, ages at 2022-01-07 / 365.25.
WITH c AS (
  SELECT DISTINCT p.race_id, p.driver_id FROM pit_stops p
  WHERE p.driver_id IN (SELECT driver_id FROM results)
), a AS (
  SELECT c.race_id, CAST(trunc((DATE '2022-01-07' - d.dob) / 365.25) AS INTEGER) AS age
  FROM c JOIN drivers d ON d.driver_id = c.driver_id WHERE d.dob IS NOT NULL
)
SELECT a.race_id, r.year, r.name, max(age) AS max_age, min(age) AS min_age, max(age) - min(age) AS age_range
FROM a JOIN races r ON r.race_id = a.race_id GROUP BY a.race_id, r.year, r.name
