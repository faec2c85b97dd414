-- Oldest and youngest entrant age per race on race day, and the range.
WITH cur AS (
  SELECT DISTINCT * FROM results r
  WHERE published_at = (SELECT max(published_at) FROM results x WHERE x.result_id = r.result_id)
), e AS (
  SELECT DISTINCT c.race_id, d.driver_id, d.dob FROM cur c JOIN drivers d ON d.driver_id = c.driver_id WHERE d.dob IS NOT NULL
), a AS (
  SELECT e.race_id, r.year, r.name,
    CAST(year(r.race_date) - year(e.dob) - CASE WHEN month(r.race_date) * 100 + day(r.race_date) < month(e.dob) * 100 + day(e.dob) THEN 1 ELSE 0 END AS INTEGER) AS age
  FROM e JOIN races r ON r.race_id = e.race_id
)
SELECT race_id, year, name, max(age) AS max_age, min(age) AS min_age, max(age) - min(age) AS age_range
FROM a GROUP BY race_id, year, name
