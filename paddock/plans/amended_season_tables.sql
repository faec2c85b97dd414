-- Drivers whose points or rank in the season's table differ between first and latest published results.
WITH first_rows AS (
  SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY published_at) = 1
), last_rows AS (
  SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY published_at DESC) = 1
), provisional AS (
  SELECT series, year, driver_id, sum(points) AS points,
    row_number() OVER (PARTITION BY series, year ORDER BY sum(points) DESC, count(*) FILTER (position = 1) DESC, driver_id) AS rank
  FROM first_rows JOIN races USING (race_id) WHERE round IS NOT NULL GROUP BY series, year, driver_id
), final AS (
  SELECT series, year, driver_id, sum(points) AS points,
    row_number() OVER (PARTITION BY series, year ORDER BY sum(points) DESC, count(*) FILTER (position = 1) DESC, driver_id) AS rank
  FROM last_rows JOIN races USING (race_id) WHERE round IS NOT NULL GROUP BY series, year, driver_id
)
SELECT series, year, driver_id, p.points AS provisional_points, f.points AS final_points,
  CAST(p.rank AS INTEGER) AS provisional_rank, CAST(f.rank AS INTEGER) AS final_rank
FROM provisional p FULL JOIN final f USING (series, year, driver_id)
WHERE p.rank IS DISTINCT FROM f.rank OR coalesce(abs(p.points - f.points) > 1e-6, true)
