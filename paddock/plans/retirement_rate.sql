-- Unclassified share of each constructor's entries per season.
WITH cur AS (
  SELECT DISTINCT * FROM results r
  WHERE published_at = (SELECT max(published_at) FROM results x WHERE x.result_id = r.result_id)
)
SELECT r.year, c.constructor_id, count(*) AS entries, count(*) FILTER (WHERE c.position IS NULL) AS retirements,
  count(*) FILTER (WHERE c.position IS NULL) / count(*) AS rate
FROM cur c JOIN races r ON r.race_id = c.race_id GROUP BY r.year, c.constructor_id
