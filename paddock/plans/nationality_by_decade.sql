-- Distinct starting drivers per nationality and decade.
WITH cur AS (
  SELECT DISTINCT * FROM results r
  WHERE published_at = (SELECT max(published_at) FROM results x WHERE x.result_id = r.result_id)
), s AS (
  SELECT DISTINCT coalesce(d.nationality, 'unknown') AS nationality, CAST(floor(r.year / 10) * 10 AS INTEGER) AS decade, d.driver_id
  FROM cur c JOIN races r ON r.race_id = c.race_id JOIN drivers d ON d.driver_id = c.driver_id
)
SELECT nationality,
  count(*) FILTER (WHERE decade = 1980) AS d1980, count(*) FILTER (WHERE decade = 1990) AS d1990,
  count(*) FILTER (WHERE decade = 2000) AS d2000, count(*) FILTER (WHERE decade = 2010) AS d2010,
  count(*) FILTER (WHERE decade = 2020) AS d2020
FROM s GROUP BY nationality
