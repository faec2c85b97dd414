-- Rows accepted and quarantined per report table, by first failing reason.
WITH rs AS (SELECT DISTINCT race_id FROM races WHERE race_id IS NOT NULL),
ds AS (SELECT DISTINCT driver_id FROM drivers WHERE driver_id IS NOT NULL),
u_pit_stops AS (SELECT DISTINCT * FROM pit_stops),
u_results AS (SELECT DISTINCT * FROM results),
u_driver_standings AS (SELECT DISTINCT * FROM driver_standings),
u_drivers AS (SELECT DISTINCT * FROM drivers),
u_races AS (SELECT DISTINCT * FROM races),
o AS (
SELECT 'pit_stops' AS table_name, CASE WHEN race_id IS NULL OR race_id NOT IN (SELECT race_id FROM rs) THEN 'unknown_race' WHEN driver_id IS NULL OR driver_id NOT IN (SELECT driver_id FROM ds) THEN 'unknown_driver' WHEN NOT (duration IS NULL OR regexp_replace(duration, '^\s+|\s+$', '', 'g') IN ('', '\N') OR regexp_full_match(regexp_replace(duration, '^\s+|\s+$', '', 'g'), '[0-9]+(\.[0-9]{1,3})?') OR regexp_full_match(regexp_replace(duration, '^\s+|\s+$', '', 'g'), '[0-9]+:[0-9]{2}(\.[0-9]{1,3})?')) THEN 'bad_value' ELSE 'accepted' END AS outcome FROM u_pit_stops
UNION ALL
SELECT 'results' AS table_name, CASE WHEN race_id IS NULL OR race_id NOT IN (SELECT race_id FROM rs) THEN 'unknown_race' WHEN driver_id IS NULL OR driver_id NOT IN (SELECT driver_id FROM ds) THEN 'unknown_driver' ELSE 'accepted' END AS outcome FROM u_results
UNION ALL
SELECT 'driver_standings' AS table_name, CASE WHEN race_id IS NULL OR race_id NOT IN (SELECT race_id FROM rs) THEN 'unknown_race' WHEN driver_id IS NULL OR driver_id NOT IN (SELECT driver_id FROM ds) THEN 'unknown_driver' ELSE 'accepted' END AS outcome FROM u_driver_standings
UNION ALL
SELECT 'drivers' AS table_name, 'accepted' AS outcome FROM u_drivers
UNION ALL
SELECT 'races' AS table_name, 'accepted' AS outcome FROM u_races
),
counted AS (
  SELECT table_name, outcome, count(*) AS rows FROM o GROUP BY 1, 2
  UNION ALL
SELECT 'pit_stops' AS table_name, 'repeat' AS outcome, (SELECT count(*) FROM pit_stops) - (SELECT count(*) FROM u_pit_stops) AS rows
UNION ALL
SELECT 'results' AS table_name, 'repeat' AS outcome, (SELECT count(*) FROM results) - (SELECT count(*) FROM u_results) AS rows
UNION ALL
SELECT 'driver_standings' AS table_name, 'repeat' AS outcome, (SELECT count(*) FROM driver_standings) - (SELECT count(*) FROM u_driver_standings) AS rows
UNION ALL
SELECT 'drivers' AS table_name, 'repeat' AS outcome, (SELECT count(*) FROM drivers) - (SELECT count(*) FROM u_drivers) AS rows
UNION ALL
SELECT 'races' AS table_name, 'repeat' AS outcome, (SELECT count(*) FROM races) - (SELECT count(*) FROM u_races) AS rows
)
SELECT table_name, outcome, rows FROM counted WHERE rows > 0
