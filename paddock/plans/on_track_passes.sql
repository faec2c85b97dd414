-- Passes made and suffered on laps without pit stops, by comparing every pair of cars.
WITH laps AS (
  SELECT race_id, driver_id, lap, position FROM lap_times
  QUALIFY row_number() OVER (PARTITION BY race_id, driver_id, lap ORDER BY received_at) = 1
), on_track AS (
  SELECT * FROM laps ANTI JOIN pit_stops USING (race_id, driver_id, lap) WHERE position IS NOT NULL
), places AS (
  SELECT n.race_id, n.driver_id, n.lap, p.position AS before, n.position AS now
  FROM on_track n JOIN on_track p ON p.race_id = n.race_id AND p.driver_id = n.driver_id AND p.lap = n.lap - 1
), passes AS (
  SELECT a.race_id, a.driver_id AS passer, b.driver_id AS passed
  FROM places a JOIN places b ON a.race_id = b.race_id AND a.lap = b.lap AND a.before > b.before AND a.now < b.now
), counted AS (
  SELECT race_id, passer AS driver_id, 1 AS made, 0 AS suffered FROM passes
  UNION ALL SELECT race_id, passed, 0, 1 FROM passes
  UNION ALL SELECT DISTINCT race_id, driver_id, 0, 0 FROM laps
)
SELECT race_id, driver_id, CAST(sum(made) AS BIGINT) AS passes_made, CAST(sum(suffered) AS BIGINT) AS passes_suffered
FROM counted GROUP BY race_id, driver_id
