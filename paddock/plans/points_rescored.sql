-- Season tables on the 25-18-15-12-10-8-6-4-2-1 scale.
WITH cur AS (
  SELECT DISTINCT * FROM results r
  WHERE published_at = (SELECT max(published_at) FROM results x WHERE x.result_id = r.result_id)
), cr AS (
  SELECT c.*, r.series, r.year, r.race_date FROM cur c JOIN races r ON r.race_id = c.race_id WHERE r.round IS NOT NULL
), s AS (
  SELECT series, year, driver_id,
    CAST(sum(CASE position WHEN 1 THEN 25 WHEN 2 THEN 18 WHEN 3 THEN 15 WHEN 4 THEN 12 WHEN 5 THEN 10
                 WHEN 6 THEN 8 WHEN 7 THEN 6 WHEN 8 THEN 4 WHEN 9 THEN 2 WHEN 10 THEN 1 ELSE 0 END) AS BIGINT) AS points,
    count(*) FILTER (WHERE position = 1) AS wins
  FROM cr GROUP BY series, year, driver_id
)
SELECT *, CAST(row_number() OVER (PARTITION BY series, year ORDER BY points DESC, wins DESC, driver_id) AS INTEGER) AS season_rank FROM s
