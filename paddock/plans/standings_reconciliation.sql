-- Published standings against standings rebuilt from results.
WITH cur AS (
  SELECT DISTINCT * FROM results r
  WHERE published_at = (SELECT max(published_at) FROM results x WHERE x.result_id = r.result_id)
), cr AS (
  SELECT c.*, r.series, r.year, r.race_date FROM cur c JOIN races r ON r.race_id = c.race_id WHERE r.round IS NOT NULL
), pr AS (
  SELECT race_id, driver_id, series, year, any_value(race_date) AS race_date, sum(points) AS p,
    count(*) FILTER (WHERE position = 1) AS w
  FROM cr GROUP BY race_id, driver_id, series, year
), der AS (
  SELECT race_id, driver_id,
    sum(p) OVER (PARTITION BY series, year, driver_id ORDER BY race_date, race_id ROWS UNBOUNDED PRECEDING) AS points,
    CAST(sum(w) OVER (PARTITION BY series, year, driver_id ORDER BY race_date, race_id ROWS UNBOUNDED PRECEDING) AS BIGINT) AS wins
  FROM pr
), giv AS (SELECT DISTINCT race_id, driver_id, points, wins FROM (SELECT DISTINCT * FROM driver_standings)),
j AS (
  SELECT coalesce(g.race_id, d.race_id) AS race_id, coalesce(g.driver_id, d.driver_id) AS driver_id,
    g.points AS given_points, d.points AS derived_points, g.wins AS given_wins, d.wins AS derived_wins,
    g.race_id IS NOT NULL AS hg, d.race_id IS NOT NULL AS hd
  FROM giv g FULL JOIN der d ON g.race_id = d.race_id AND g.driver_id = d.driver_id
)
SELECT race_id, driver_id,
  CASE WHEN NOT hd THEN 'missing_derived' WHEN NOT hg THEN 'missing_given' ELSE 'mismatch' END AS issue,
  given_points, derived_points, given_wins, derived_wins
FROM j
WHERE NOT hd OR NOT hg OR abs(given_points - derived_points) > 1e-6 OR given_wins IS NULL OR given_wins <> derived_wins
