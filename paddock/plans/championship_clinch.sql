-- Race at which each season's title was decided, and the champion.
WITH cur AS (
  SELECT DISTINCT * FROM results r
  WHERE published_at = (SELECT max(published_at) FROM results x WHERE x.result_id = r.result_id)
), sr AS (
  SELECT race_id, series, year, race_date,
    row_number() OVER (PARTITION BY series, year ORDER BY race_date, race_id) AS k,
    count(*) OVER (PARTITION BY series, year) AS n
  FROM races WHERE round IS NOT NULL
), c AS (SELECT c.*, sr.series, sr.year, sr.k, sr.n FROM cur c JOIN sr ON sr.race_id = c.race_id),
mr AS (SELECT series, year, max(points) AS max_race FROM c GROUP BY 1, 2),
pr AS (SELECT series, year, driver_id, k, sum(points) AS p, count(*) FILTER (WHERE position = 1) AS w FROM c GROUP BY 1, 2, 3, 4),
fs AS (SELECT series, year, driver_id, min(k) AS first FROM pr GROUP BY 1, 2, 3),
g AS (
  SELECT fs.series, fs.year, fs.driver_id, sr.race_id, sr.k, sr.n, coalesce(pr.p, 0) AS p, coalesce(pr.w, 0) AS w
  FROM fs JOIN sr ON sr.series = fs.series AND sr.year = fs.year AND sr.k >= fs.first
  LEFT JOIN pr ON pr.series = fs.series AND pr.year = fs.year AND pr.driver_id = fs.driver_id AND pr.k = sr.k
), t AS (
  SELECT series, year, race_id, k, n, driver_id,
    sum(p) OVER (PARTITION BY series, year, driver_id ORDER BY k ROWS UNBOUNDED PRECEDING) AS pts,
    sum(w) OVER (PARTITION BY series, year, driver_id ORDER BY k ROWS UNBOUNDED PRECEDING) AS wins
  FROM g
), rk AS (
  SELECT *, row_number() OVER (PARTITION BY series, year, k ORDER BY pts DESC, wins DESC, driver_id) AS r FROM t
), af AS (
  SELECT series, year, race_id, k, n,
    max(pts) FILTER (WHERE r = 1) AS lead_pts, coalesce(max(pts) FILTER (WHERE r = 2), 0) AS second_pts,
    max(driver_id) FILTER (WHERE r = 1) AS leader
  FROM rk WHERE r <= 2 GROUP BY series, year, race_id, k, n
), d AS (
  SELECT af.*, n - k AS remaining FROM af JOIN mr USING (series, year)
  WHERE lead_pts - second_pts > max_race * (n - k) OR n = k
), cl AS (
  SELECT series, year, arg_min(race_id, k) AS clinch_race_id, CAST(arg_min(remaining, k) AS INTEGER) AS races_remaining FROM d GROUP BY 1, 2
)
SELECT cl.series, cl.year, cl.clinch_race_id, cl.races_remaining, af.leader AS champion_driver_id, af.lead_pts AS champion_points
FROM cl JOIN af ON af.series = cl.series AND af.year = cl.year AND af.k = af.n
