-- Running career wins and losses per start, by race day.
WITH cur AS (
  SELECT DISTINCT * FROM results r
  WHERE published_at = (SELECT max(published_at) FROM results x WHERE x.result_id = r.result_id)
), s AS (
  SELECT c.race_id, c.driver_id, max(CASE WHEN c.position_order = 1 THEN 1 ELSE 0 END) AS w, any_value(r.race_date) AS race_date
  FROM cur c JOIN races r ON r.race_id = c.race_id GROUP BY c.race_id, c.driver_id
)
SELECT race_id, driver_id,
  CAST(sum(w) OVER (PARTITION BY driver_id ORDER BY race_date, race_id ROWS UNBOUNDED PRECEDING) AS BIGINT) AS wins,
  CAST(sum(1 - w) OVER (PARTITION BY driver_id ORDER BY race_date, race_id ROWS UNBOUNDED PRECEDING) AS BIGINT) AS losses
FROM s
