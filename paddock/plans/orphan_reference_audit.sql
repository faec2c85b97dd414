-- Referenced ids missing from their parent table.
WITH refs AS (
  SELECT 'results' AS table_name, 'race_id' AS column_name, race_id AS id FROM results WHERE race_id NOT IN (SELECT race_id FROM races WHERE race_id IS NOT NULL)
  UNION ALL SELECT 'results', 'driver_id', driver_id FROM results WHERE driver_id NOT IN (SELECT driver_id FROM drivers WHERE driver_id IS NOT NULL)
  UNION ALL SELECT 'results', 'constructor_id', constructor_id FROM results WHERE constructor_id NOT IN (SELECT constructor_id FROM constructors WHERE constructor_id IS NOT NULL)
  UNION ALL SELECT 'results', 'status_id', status_id FROM results WHERE status_id NOT IN (SELECT status_id FROM result_status WHERE status_id IS NOT NULL)
  UNION ALL SELECT 'pit_stops', 'race_id', race_id FROM pit_stops WHERE race_id NOT IN (SELECT race_id FROM races WHERE race_id IS NOT NULL)
  UNION ALL SELECT 'pit_stops', 'driver_id', driver_id FROM pit_stops WHERE driver_id NOT IN (SELECT driver_id FROM drivers WHERE driver_id IS NOT NULL)
  UNION ALL SELECT 'lap_times', 'race_id', race_id FROM lap_times WHERE race_id NOT IN (SELECT race_id FROM races WHERE race_id IS NOT NULL)
  UNION ALL SELECT 'lap_times', 'driver_id', driver_id FROM lap_times WHERE driver_id NOT IN (SELECT driver_id FROM drivers WHERE driver_id IS NOT NULL)
  UNION ALL SELECT 'driver_standings', 'race_id', race_id FROM driver_standings WHERE race_id NOT IN (SELECT race_id FROM races WHERE race_id IS NOT NULL)
  UNION ALL SELECT 'driver_standings', 'driver_id', driver_id FROM driver_standings WHERE driver_id NOT IN (SELECT driver_id FROM drivers WHERE driver_id IS NOT NULL)
  UNION ALL SELECT 'qualifying', 'race_id', race_id FROM qualifying WHERE race_id NOT IN (SELECT race_id FROM races WHERE race_id IS NOT NULL)
  UNION ALL SELECT 'qualifying', 'driver_id', driver_id FROM qualifying WHERE driver_id NOT IN (SELECT driver_id FROM drivers WHERE driver_id IS NOT NULL)
  UNION ALL SELECT 'qualifying', 'constructor_id', constructor_id FROM qualifying WHERE constructor_id NOT IN (SELECT constructor_id FROM constructors WHERE constructor_id IS NOT NULL)
  UNION ALL SELECT 'races', 'circuit_id', circuit_id FROM races WHERE circuit_id NOT IN (SELECT circuit_id FROM circuits WHERE circuit_id IS NOT NULL)
)
SELECT table_name, column_name, id AS missing_id, count(*) AS rows FROM refs WHERE id IS NOT NULL GROUP BY 1, 2, 3
