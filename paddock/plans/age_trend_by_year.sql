-- Mean entrant age on race day per season and the change from the previous season.
WITH cur AS (
  SELECT DISTINCT * FROM results r
  WHERE published_at = (SELECT max(published_at) FROM results x WHERE x.result_id = r.result_id)
), e AS (
  SELECT DISTINCT c.race_id, c.driver_id FROM cur c
), y AS (
  SELECT r.year, count(*) AS entries, sum(r.race_date - d.dob) / count(*) / 365.25 AS avg_age
  FROM e JOIN races r ON r.race_id = e.race_id JOIN drivers d ON d.driver_id = e.driver_id
  WHERE d.dob IS NOT NULL GROUP BY r.year
)
SELECT year, entries, avg_age, avg_age - lag(avg_age) OVER (ORDER BY year) AS change FROM y
