-- Places gained from grid to finish per driver and season.
WITH cur AS (
  SELECT DISTINCT * FROM results r
  WHERE published_at = (SELECT max(published_at) FROM results x WHERE x.result_id = r.result_id)
)
SELECT r.year, c.driver_id, count(*) AS starts, CAST(sum(c.grid - c.position) AS BIGINT) AS total_gain,
  sum(c.grid - c.position) / count(*) AS avg_gain
FROM cur c JOIN races r ON r.race_id = c.race_id WHERE c.grid > 0 AND c.position IS NOT NULL
GROUP BY r.year, c.driver_id
