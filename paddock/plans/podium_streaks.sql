-- Longest run of consecutive top-three starts per driver, earliest run on ties.
WITH cur AS (
  SELECT DISTINCT * FROM results r
  WHERE published_at = (SELECT max(published_at) FROM results x WHERE x.result_id = r.result_id)
), st AS (
  SELECT c.race_id, c.driver_id, min(c.position) AS position, min(c.position_order) AS position_order,
         sum(c.points) AS points, any_value(r.year) AS year, any_value(r.race_date) AS race_date
  FROM cur c JOIN races r ON r.race_id = c.race_id GROUP BY c.race_id, c.driver_id
), n AS (
  SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY race_date, race_id) AS n FROM st
), p AS (
  SELECT *, n - row_number() OVER (PARTITION BY driver_id ORDER BY race_date, race_id) AS island
  FROM n WHERE position BETWEEN 1 AND 3
), runs AS (
  SELECT driver_id, island, count(*) AS len, min(n) AS first_n,
         arg_min(race_id, n) AS first_race, arg_max(race_id, n) AS last_race
  FROM p GROUP BY driver_id, island
)
SELECT driver_id, CAST(len AS BIGINT) AS longest_streak, first_race AS streak_first_race_id, last_race AS streak_last_race_id
FROM (SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY len DESC, first_n) AS rk FROM runs) WHERE rk = 1
