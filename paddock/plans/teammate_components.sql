-- Connected groups of drivers linked by sharing a team in a race.
WITH RECURSIVE cur AS (
  SELECT DISTINCT * FROM results r
  WHERE published_at = (SELECT max(published_at) FROM results x WHERE x.result_id = r.result_id)
), cars AS (SELECT DISTINCT race_id, constructor_id, driver_id FROM cur),
edges AS (
  SELECT DISTINCT a.driver_id AS src, b.driver_id AS dst
  FROM cars a JOIN cars b ON a.race_id = b.race_id AND a.constructor_id = b.constructor_id
),
reach(src, dst) AS (
  SELECT DISTINCT driver_id, driver_id FROM cars
  UNION
  SELECT r.src, e.dst FROM reach r JOIN edges e ON e.src = r.dst
)
SELECT src AS driver_id, min(dst) AS component_id, count(*) AS component_size FROM reach GROUP BY src
