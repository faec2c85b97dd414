-- Constructors' table per season.
WITH cur AS (
  SELECT DISTINCT * FROM results r
  WHERE published_at = (SELECT max(published_at) FROM results x WHERE x.result_id = r.result_id)
), a AS (
  SELECT r.year, c.constructor_id, sum(c.points) AS points, count(*) FILTER (WHERE c.position = 1) AS wins, count(*) AS entries
  FROM cur c JOIN races r ON r.race_id = c.race_id GROUP BY r.year, c.constructor_id
)
SELECT a.year, a.constructor_id, k.name, a.points, a.wins, a.entries,
  CAST(row_number() OVER (PARTITION BY a.year ORDER BY a.points DESC, a.wins DESC, a.constructor_id) AS INTEGER) AS season_rank
FROM a LEFT JOIN constructors k ON k.constructor_id = a.constructor_id
