-- Standings after every championship race rebuilt from current results.
WITH cur AS (
  SELECT DISTINCT * FROM results r
  WHERE published_at = (SELECT max(published_at) FROM results x WHERE x.result_id = r.result_id)
), cr AS (
  SELECT c.*, r.series, r.year, r.race_date FROM cur c JOIN races r ON r.race_id = c.race_id WHERE r.round IS NOT NULL
), pr AS (
  SELECT race_id, driver_id, series, year, any_value(race_date) AS race_date, sum(points) AS p,
    count(*) FILTER (WHERE position = 1) AS w
  FROM cr GROUP BY race_id, driver_id, series, year
), cum AS (
  SELECT race_id, driver_id, series, year,
    sum(p) OVER (PARTITION BY series, year, driver_id ORDER BY race_date, race_id ROWS UNBOUNDED PRECEDING) AS points,
    CAST(sum(w) OVER (PARTITION BY series, year, driver_id ORDER BY race_date, race_id ROWS UNBOUNDED PRECEDING) AS BIGINT) AS wins
  FROM pr
)
SELECT race_id, driver_id, series, year, points, wins,
  CAST(row_number() OVER (PARTITION BY race_id ORDER BY points DESC, wins DESC, driver_id) AS INTEGER) AS position
FROM cum
