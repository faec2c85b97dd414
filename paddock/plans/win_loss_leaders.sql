-- Entrant with most career wins and with most career losses per race.
WITH cur AS (
  SELECT DISTINCT * FROM results r
  WHERE published_at = (SELECT max(published_at) FROM results x WHERE x.result_id = r.result_id)
), s AS (
  SELECT c.race_id, c.driver_id, max(CASE WHEN c.position_order = 1 THEN 1 ELSE 0 END) AS w, any_value(r.race_date) AS race_date
  FROM cur c JOIN races r ON r.race_id = c.race_id GROUP BY c.race_id, c.driver_id
), rec AS (
  SELECT race_id, driver_id,
    sum(w) OVER (PARTITION BY driver_id ORDER BY race_date, race_id ROWS UNBOUNDED PRECEDING) AS wins,
    sum(1 - w) OVER (PARTITION BY driver_id ORDER BY race_date, race_id ROWS UNBOUNDED PRECEDING) AS losses
  FROM s
)
SELECT race_id, arg_min(driver_id, (-wins, driver_id)) AS most_wins_driver_id, CAST(max(wins) AS BIGINT) AS most_wins,
  arg_min(driver_id, (-losses, driver_id)) AS most_losses_driver_id, CAST(max(losses) AS BIGINT) AS most_losses
FROM rec GROUP BY race_id
