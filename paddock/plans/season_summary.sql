-- Races, drivers, teams and distinct winners per year.
WITH cur AS (
  SELECT DISTINCT * FROM results r
  WHERE published_at = (SELECT max(published_at) FROM results x WHERE x.result_id = r.result_id)
), h AS (SELECT year, count(*) AS races FROM races GROUP BY year),
t AS (
  SELECT r.year, count(DISTINCT c.driver_id) AS drivers, count(DISTINCT c.constructor_id) AS teams,
    count(DISTINCT c.driver_id) FILTER (WHERE c.position = 1) AS winners
  FROM cur c JOIN races r ON r.race_id = c.race_id GROUP BY r.year
)
SELECT h.year, h.races, coalesce(t.drivers, 0) AS drivers, coalesce(t.teams, 0) AS teams, coalesce(t.winners, 0) AS winners
FROM h LEFT JOIN t ON t.year = h.year
