-- Mean finishing order over each driver's previous five starts.
WITH cur AS (
  SELECT DISTINCT * FROM results r
  WHERE published_at = (SELECT max(published_at) FROM results x WHERE x.result_id = r.result_id)
), st AS (
  SELECT c.race_id, c.driver_id, min(c.position) AS position, min(c.position_order) AS position_order,
         sum(c.points) AS points, any_value(r.year) AS year, any_value(r.race_date) AS race_date
  FROM cur c JOIN races r ON r.race_id = c.race_id GROUP BY c.race_id, c.driver_id
)
SELECT race_id, driver_id,
  CAST(count(*) OVER w AS INTEGER) AS prev_starts, avg(position_order) OVER w AS form
FROM st WINDOW w AS (PARTITION BY driver_id ORDER BY race_date, race_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
