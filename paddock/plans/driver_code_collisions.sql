-- Filled codes shared by two or more drivers racing in one year.
WITH cur AS (
  SELECT DISTINCT * FROM results r
  WHERE published_at = (SELECT max(published_at) FROM results x WHERE x.result_id = r.result_id)
), y AS (
  SELECT DISTINCT r.year, c.driver_id FROM cur c JOIN races r ON r.race_id = c.race_id
), f AS (
  SELECT driver_id,
    CASE WHEN code IS NULL OR regexp_replace(code, '^\s+|\s+$', '', 'g') IN ('', '\N')
         THEN upper(substring(regexp_replace(surname, '[^\p{L}]', '', 'g'), 1, 3))
         ELSE regexp_replace(code, '^\s+|\s+$', '', 'g') END AS code
  FROM drivers
)
SELECT y.year, f.code, list_sort(list(y.driver_id)) AS driver_ids
FROM y JOIN f ON f.driver_id = y.driver_id GROUP BY y.year, f.code HAVING count(*) >= 2
